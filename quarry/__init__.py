"""quarry: batch analytics jobs on Spark.

Relational queries with SQL quantifier semantics, dependency and key discovery,
table normalisation, text statistics, cleaning and profiling, extraction of
typed rows from stored web pages and API responses, classification pipelines
and small streaming upserts, all written against the DataFrame, Spark SQL,
Structured Streaming and MLlib APIs.
"""

__version__ = "0.1.0"
