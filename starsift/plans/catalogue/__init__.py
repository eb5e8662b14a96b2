"""Catalogue data quality: entity resolution and change history for product listings."""
