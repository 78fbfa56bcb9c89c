"""tallyhouse: a Spark-native retail order lake.

Order records arrive as CSV exports or as JSON messages on a topic. They are
refined through Bronze (raw JSON lines), Silver (typed, enriched, filtered
Parquet by order month) and Gold (one-minute KPIs per category, country and
payment method), registered as catalog tables, and reported on.
"""

__version__ = "0.1.0"
