"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and an output directory and returns the running
query. The corresponding ``*_stream`` function runs archived tables through that job and returns its
final output. Order-independent jobs stream the tables in place. For other jobs, the tables are
replayed in seq order, and the query is stopped and restarted during the replay.
"""
