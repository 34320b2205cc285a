"""Data quality checks, cart validation, audits and column profiling."""
