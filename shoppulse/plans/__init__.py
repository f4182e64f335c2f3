"""Batch queries over the raw tables, one function per question.

Every query takes ``(spark, tables_dir)`` and optional parameters, and returns
a DataFrame; nothing is collected to the driver.
"""

# Day used by the dashboard queries when the caller gives none.
DEFAULT_DATE = "2025-06-07"
