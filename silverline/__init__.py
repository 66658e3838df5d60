"""silverline: raw extracts to trustworthy analytics tables on Apache Spark.

Typed ingestion of text extracts and landed files (with schema evolution and
rescue of malformed values), severity-aware quality rules with quarantine,
change-data capture into current-state and history tables, a gold customer
summary, data contracts, health checks and reports over the run log.
"""

__version__ = "0.1.0"
