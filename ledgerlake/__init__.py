"""ledgerlake: a Spark-native retail-bank warehouse.

Feeds land as text, are checked against declarative business rules, failing rows are
quarantined with their reasons, and the rest is loaded into a month-partitioned star
schema with surrogate keys, repeatable batch, incremental and streaming loads, an
audit log and reports. Everything runs on Spark's DataFrame, SQL and Structured
Streaming APIs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
