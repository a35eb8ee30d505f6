"""daybook: a Spark-native daily warehouse for an online shop.

Raw inputs (a row-change feed of the shop database, the app clickstream and
catalogue snapshots) are turned into dimensions, atomic facts, daily,
trailing and lifetime summaries, and reports.  Every transformation is a
plain ``DataFrame -> DataFrame`` function; I/O stays at the edges
(``daybook.sources``) and the day-by-day orchestration lives in
``daybook.plans.pipeline``.
"""

__all__ = ["config"]
