"""Weekly ranked-chart analytics on Spark.

Landed chart documents, stored chart pages, a stored chart archive and stored
track-search responses become typed DataFrames; reports, a number-one star
schema, archive upserts and streaming ingest are built from them with the
DataFrame API. Every operator takes and returns DataFrames; the caller owns the
SparkSession.
"""

__all__ = [
    "functions",
    "operators",
    "plans",
    "sinks",
    "sources",
    "streaming",
]
