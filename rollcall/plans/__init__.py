"""Multi-step jobs that modify stored tables: refreshes, loads, merges and exports.

Each step visible to readers commits one `TableStore` version, so jobs can safely fail or be rerun.
"""
