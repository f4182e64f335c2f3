"""Real-time shop metrics on Spark.

App launch and event messages plus a database change feed become deduplicated,
date-partitioned tables (daily active devices, orders, order lines, users, sale
detail), and the dashboard's questions are answered as DataFrame plans over
them: active and new devices, order turnover, hourly series for a day against
the day before, regional sales and product-sale search.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
