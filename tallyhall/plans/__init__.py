"""Batch jobs. Each takes a session and the folder of input tables and returns its result.

Jobs that write also take ``out``, the folder to write under. Without it they use a new folder in
the cluster's shared checkpoint folder. A module named ``*_sql`` states the results of the module
beside it in DuckDB SQL, which the tests compare with.
"""
