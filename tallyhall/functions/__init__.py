"""Column-level helpers for JSON fields, time arithmetic and exact decimal amounts."""
