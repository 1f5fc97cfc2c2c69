"""Data quality checks on the sources, and audits of what the bills drop or double-count."""
