"""Data sources and sinks: Parquet directories, CSV reports, JSON manifests and databases."""
