"""Readers and writers for input tables, text files, keyed JSON logs and committed batches."""
