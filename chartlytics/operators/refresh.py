"""Bringing a stored number-one star up to date without renumbering what it holds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlytics.functions import normalized_key, parse_chart_date
from chartlytics.operators.numbering import sequence_ids


def _greatest(rows: DataFrame, column: str) -> int:
    return rows.agg(F.max(column)).first()[0] or 0


def _same_song(a: DataFrame, b: DataFrame) -> Column:
    return (normalized_key(a["song"]) == normalized_key(b["song"])) & (normalized_key(a["artist"]) == normalized_key(b["artist"]))


def refreshed_songs(stored: DataFrame, facts: DataFrame, enriched: DataFrame) -> DataFrame:
    """The stored songs with their ids, then the songs of `enriched` that are new.

    A song is new when no stored one equals it, ignoring case and outer white
    space. New ids follow the greatest id that the songs or the facts have
    ever used, in artist, song order. A stored song without a track link takes
    that of the row with exactly its names. Columns: id, artist, song, trackId.
    """
    links = enriched.where("trackId is not null").select("artist", "song", F.col("trackId").alias("_link"))
    kept = stored.join(links, ["artist", "song"], "left").select("id", "artist", "song", F.coalesce("trackId", "_link").alias("trackId"))
    new = enriched.join(stored.select("artist", "song"), _same_song(enriched, stored), "left_anti").select("artist", "song", "trackId")
    used = max(_greatest(stored, "id"), _greatest(facts, "songId"))
    numbered = sequence_ids(new, ["artist", "song"], "id").withColumn("id", F.col("id") + F.lit(used))
    return kept.unionByName(numbered)


def refreshed_facts(stored: DataFrame, songs: DataFrame, weekly: DataFrame) -> DataFrame:
    """The stored facts with their ids and current songs, then the chart weeks that are new.

    `weekly` holds weekly number ones with their date folder (week). Those
    with a real date and exactly the names of a song count; the least id is
    taken if several songs have these names, the latest folder if several
    documents claim one date. New ids follow the greatest stored one, in date,
    chart order. Columns: id, chart, date, songId.
    """
    by_name = songs.groupBy("artist", "song").agg(F.min("id").alias("_song_id"))
    day = F.date_format(parse_chart_date(F.col("date")), "yyyy-MM-dd")
    current = (
        weekly.withColumn("date", day)
        .where("date is not null")
        .join(by_name, ["artist", "song"])
        .groupBy("chart", "date")
        .agg(F.max_by("_song_id", F.struct("week", "source_file")).alias("_song_id"))
    )
    kept = stored.join(current, ["chart", "date"], "left").select("id", "chart", "date", F.coalesce("_song_id", "songId").alias("songId"))
    new = current.join(stored.select("chart", "date"), ["chart", "date"], "left_anti").select("chart", "date", F.col("_song_id").alias("songId"))
    numbered = sequence_ids(new, ["date", "chart"], "id").withColumn("id", F.col("id") + F.lit(_greatest(stored, "id")))
    return kept.unionByName(numbered)
