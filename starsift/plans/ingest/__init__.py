"""Ingest visits and feeds into the category, product and review tables.

Every job writes categories, then products, then reviews. Each write is idempotent, so a job that is
interrupted at any point can safely be rerun.
"""
