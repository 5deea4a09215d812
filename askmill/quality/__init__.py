"""Data quality checks and audits. They report their findings rather than failing on bad data."""
