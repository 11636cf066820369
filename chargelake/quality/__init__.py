"""Data quality audits and cleansing transformations."""
