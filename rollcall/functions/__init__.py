"""Column expressions for text, dates, clock times, statuses and exact rounding.

All are built-in Spark expressions. None raises on dirty input or depends on the session time zone.
"""
