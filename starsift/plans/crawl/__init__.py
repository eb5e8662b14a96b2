"""Crawl management: planning what to fetch, and tracking and validating the fetched pages."""
