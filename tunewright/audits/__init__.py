"""Read-only audits of catalog data quality and migration progress."""
