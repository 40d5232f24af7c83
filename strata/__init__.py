"""strata: a PySpark engine that lands e-commerce exports and API pages in a raw zone,
cleans them into typed tables and builds curated dimensions, facts and reports.

Layers:
  bronze  raw objects, byte for byte, under timestamped snapshot folders with a manifest
  silver  typed, cleaned, deduplicated and validated tables, with quarantined rejects
  gold    dimensions, facts and sales summaries, exposed to SQL and loaded over JDBC

Every operator is a function over DataFrames; the work runs on Spark.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
