"""Stored answers of a track search service, parsed into catalog rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlytics.functions.json import keep_last_of_repeated_keys, parse_single_object

_FIRST = "$.tracks.items[0]"


def with_response_items(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON object with a tracks.items array.

    Adds `_body` (VARIANT) and `n_items` (length of tracks.items).
    """
    keep_last_of_repeated_keys(responses.sparkSession)
    items = F.try_variant_get(F.col("_body"), "$.tracks.items", "array<variant>")
    return (
        responses.where(F.col("status") == 200)
        .withColumn("_body", parse_single_object(F.col("body")))
        .withColumn("n_items", F.size(items))
        .where(items.isNotNull())
    )


def first_hit_track_id(parsed: DataFrame) -> Column:
    """The track link (external_urls.spotify) of the first item, null when there is none."""
    return F.try_variant_get(F.col("_body"), f"{_FIRST}.external_urls.spotify", "string")


def parse_track_responses(responses: DataFrame) -> DataFrame:
    """One catalog row per usable response with at least one hit, from its first item.

    Columns: response_id, song, artist, requested_at, trackId, track_ref, name,
    artists (names in order), album, release_date (as text), popularity.
    """
    hits = with_response_items(responses).where(F.col("n_items") > 0)

    def field(path: str, kind: str = "string") -> Column:
        return F.try_variant_get(F.col("_body"), f"{_FIRST}.{path}", kind)

    return hits.select(
        "response_id",
        "song",
        "artist",
        "requested_at",
        first_hit_track_id(hits).alias("trackId"),
        field("id").alias("track_ref"),
        field("name").alias("name"),
        F.transform(field("artists", "array<struct<name:string>>"), lambda a: a["name"]).alias(
            "artists"
        ),
        field("album.name").alias("album"),
        field("album.release_date").alias("release_date"),
        field("popularity", "int").alias("popularity"),
    )
