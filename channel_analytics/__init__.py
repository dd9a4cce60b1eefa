"""Channel analytics on Spark.

Turns landed video-API responses into validated video tables, keeps a current
snapshot next to a run-by-run history, accounts for API quota use and answers
ranking, engagement, trend and quality reports for one channel or many.

Every job is a composition of built-in DataFrame operations, so Catalyst plans
it and the work runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
