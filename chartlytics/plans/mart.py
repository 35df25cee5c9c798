"""Queries of the number-one mart over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from chartlytics.operators import collaborations
from chartlytics.operators import mart as ops
from chartlytics.session import checkpoint_root
from chartlytics.sources import tracks
from chartlytics.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_files")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_responses")


def weekly_number_ones(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekly_number_ones(_files(spark, root))


def distinct_number_ones(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_number_ones(_files(spark, root))


def track_search_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.track_search_requests(ops.distinct_number_ones(_files(spark, root)))


def parse_track_responses(spark: SparkSession, root: str) -> DataFrame:
    return tracks.parse_track_responses(_responses(spark, root))


def enrich_tracks(spark: SparkSession, root: str) -> DataFrame:
    songs = ops.distinct_number_ones(_files(spark, root))
    return ops.enrich_tracks(songs, _responses(spark, root))


def track_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct number-one song with the track link of its latest usable response.

    One search request is formed per distinct song (not per week), and the
    stored responses are reduced to one per search key before they are joined
    to the requests.
    """
    return ops.enrich_tracks(track_search_requests(spark, root), _responses(spark, root))


def pending_track_searches(spark: SparkSession, root: str) -> DataFrame:
    return ops.pending_track_searches(track_search_requests(spark, root), _responses(spark, root))


def artist_collaboration_groups(spark: SparkSession, root: str) -> DataFrame:
    return collaborations.artist_collaboration_groups(parse_track_responses(spark, root))


def song_dimension(spark: SparkSession, root: str) -> DataFrame:
    return ops.song_dimension(enrich_tracks(spark, root))


def saved_weekly_number_ones(spark: SparkSession, root: str) -> DataFrame:
    """Weekly number ones with order keys, checkpointed: one row per chart week.

    Several steps read it; the checkpoint parses the landed files once and
    cuts the lineage the numbering steps would otherwise recompute.
    """
    checkpoint_root(spark)
    return ops.weekly_number_ones_ordered(_files(spark, root)).checkpoint(eager=True)


def weekly_and_dimension(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    weekly = saved_weekly_number_ones(spark, root)
    songs = ops.first_spellings(weekly)
    dimension = ops.song_dimension(ops.enrich_tracks(songs, _responses(spark, root)))
    return weekly, dimension


def resolve_song_ids(spark: SparkSession, root: str) -> DataFrame:
    weekly, dimension = weekly_and_dimension(spark, root)
    return ops.resolve_song_ids(weekly, dimension).select("chart", "date", "songId")


def number_one_facts(spark: SparkSession, root: str) -> DataFrame:
    weekly, dimension = weekly_and_dimension(spark, root)
    return ops.number_one_facts(ops.resolve_song_ids(weekly, dimension))


def lost_number_one_weeks(spark: SparkSession, root: str) -> DataFrame:
    weekly, dimension = weekly_and_dimension(spark, root)
    return ops.lost_number_one_weeks(
        weekly.select("chart", "date", "song", "artist"), dimension
    )


def number_one_statistics(spark: SparkSession, root: str) -> DataFrame:
    weekly = saved_weekly_number_ones(spark, root)
    enriched = ops.enrich_tracks(ops.first_spellings(weekly), _responses(spark, root))
    return ops.number_one_statistics(weekly, enriched)


def number_one_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.number_one_history(
        read_table(spark, root, "hot_ones"), read_table(spark, root, "artist_songs")
    )


def number_one_on_date(spark: SparkSession, root: str, day: str = "1977-06-22") -> DataFrame:
    return ops.number_one_on_date(
        read_table(spark, root, "hot_ones"), read_table(spark, root, "artist_songs"), day
    )


def number_one_on_lookup_days(spark: SparkSession, root: str) -> DataFrame:
    return ops.number_one_on_lookup_days(
        read_table(spark, root, "day_lookups"),
        read_table(spark, root, "hot_ones"),
        read_table(spark, root, "artist_songs"),
    )


def number_one_streaks(spark: SparkSession, root: str) -> DataFrame:
    return ops.number_one_streaks(ops.weekly_number_ones(_files(spark, root)))
