"""Reports with bounded-error estimates for very large archives.

Distinct counts use HyperLogLog++ sketches (approx_count_distinct), whose
per-group state is fixed-size, so the aggregation never holds a group's values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches. At 1% the
# estimate is within 5% of the exact count far more often than 95% of runs.
DISTINCT_RSD = 0.01


def _song_key():
    # One value per (song, artist) pair; a struct keeps the pair exact before hashing.
    return F.struct("song", "artist")


def approx_dataset_overview(entries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """As dataset_overview, with estimated unique_songs and unique_artists."""
    return entries.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("chart_date").alias("earliest"),
        F.max("chart_date").alias("latest"),
        F.approx_count_distinct(_song_key(), rsd).alias("unique_songs"),
        F.approx_count_distinct("artist", rsd).alias("unique_artists"),
        F.count_if(F.col("this_week") == 1).alias("number_one_rows"),
    )


def approx_unique_songs_by_year(entries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (song, artist) pairs per non-null year, in year order."""
    return (
        entries.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct(_song_key(), rsd).alias("unique_songs"))
        .orderBy("year")
    )


def approx_top_artists(entries: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter artists: every artist with more than `share` of all rows.

    One pass over the table: per-partition partial counts are combined by
    artist (a map-side combine, so each partition ships at most one row per
    artist), and the threshold is applied against the total row count, summed
    from the same per-artist counts (Spark reuses their shuffle for it).
    Counts are exact, which is within any error bound.
    """
    counts = entries.groupBy("artist").agg(F.count(F.lit(1)).alias("appearances"))
    total = counts.agg(F.sum("appearances")).scalar()
    return counts.where(F.col("appearances") > total * F.lit(share))
