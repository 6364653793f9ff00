"""cloudspend: cloud cost ingestion and reporting on Apache Spark.

The package turns raw landed cloud billing feeds (AWS billing CSV exports, AWS daily
cost responses, Azure usage exports and Azure price sheets) into typed cost tables,
keeps partitioned history tables of them, and consolidates every feed into one cost
report per engagement. Every step is a DataFrame transformation built from Spark's
own functions, so Catalyst plans it and the work spreads over the cluster.
"""

DEFAULT_AS_OF = "2024-12-18"
DEFAULT_MONTHS = 2
