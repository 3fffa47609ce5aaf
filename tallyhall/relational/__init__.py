"""Skew-tolerant DataFrame operations, independent of the brokerage domain."""
