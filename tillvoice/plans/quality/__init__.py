"""Data quality audits for rows that cleaning and lookups drop, fail to match or duplicate."""
