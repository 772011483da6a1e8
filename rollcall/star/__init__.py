"""Star schema construction from raw records, and reconciliation of rejected records."""
