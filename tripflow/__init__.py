"""tripflow: trip ingestion and analytics on Spark.

Loads trip CSV files in batches or as they arrive, parses coordinate text into
points, tags both trip ends with their nearest place through a distributed
grid join, stores the result as Parquet tables, and answers the weekly,
route and datasource questions asked of those tables, all with built-in
DataFrame, SQL and Structured Streaming operations.
"""

__version__ = "0.1.0"
