"""Songs under one id and spelling, and every version that a chart week has had."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.functions import clean_name, date_folder, json_int, json_value_text, parse_chart_date
from chartlytics.operators.entries import explode_entries
from chartlytics.operators.numbering import sequence_ids
from chartlytics.schemas import RANK_FIELDS
from chartlytics.sources.chart_files import date_text, valid_documents


def _song_key() -> list[Column]:
    return [F.lower("song").alias("_song"), F.lower("artist").alias("_artist")]


def song_spellings(entries: DataFrame) -> DataFrame:
    """Every exact spelling of a song, with its number of entries and the place of its first.

    Entries come with their pos; the first is the earliest by date folder,
    chart, path and place. Columns: song, artist, entries, first.
    """
    place = F.struct(date_folder(F.col("source_file")).alias("week"), "chart", "source_file", "pos")
    return entries.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("entries"), F.min(place).alias("first"))


def song_master(spellings: DataFrame) -> DataFrame:
    """Each song once, under its first spelling, numbered from 1 in artist, song order.

    Spellings are the same song when song and artist match in lower case.
    Columns: song_id, artist, song.
    """
    main = F.min_by(F.struct("artist", "song"), "first").alias("_main")
    return sequence_ids(spellings.groupBy(*_song_key()).agg(main).select("_main.*"), ["artist", "song"], "song_id")


def with_song_ids(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Rows that name a song and artist in any spelling, with song_id, main_song and main_artist."""
    main = master.select(*_song_key(), "song_id", F.col("song").alias("main_song"), F.col("artist").alias("main_artist"))
    keyed = rows.select("*", *_song_key())
    return keyed.join(main, ["_song", "_artist"]).drop("_song", "_artist")


def chart_version_history(files: DataFrame) -> DataFrame:
    """Every entry that a chart week has had, with the span of time in which it stood.

    Captures of one chart and date follow each other by landing time, then
    path, and each replaces the one before whole, also an empty one. An entry
    is its cleaned names and four ranks; it has one row for every unbroken run
    of captures that hold it. valid_to is null while it stands.
    Columns: chart, chart_week, song, artist, the ranks, valid_from, valid_to.
    """
    week = ["chart", "chart_week"]
    in_order = Window.partitionBy(*week).orderBy("landed_at", "source_file")
    captures = (
        valid_documents(files)
        .withColumn("chart_week", parse_chart_date(date_text(F.col("date_value"))))
        .where("chart_week is not null")
        .withColumn("capture", F.row_number().over(in_order))
        .withColumn("replaced_at", F.lead("landed_at").over(in_order))
    )
    entry = ["song", "artist", *RANK_FIELDS]
    held = explode_entries(captures).select(
        *week,
        *(clean_name(json_value_text(F.col(f"e.{name}"))).alias(name) for name in ("song", "artist")),
        *(json_int(F.col(f"e.{rank}")).alias(rank) for rank in RANK_FIELDS),
        "capture",
        "landed_at",
        "replaced_at",
    ).distinct()
    place = F.row_number().over(Window.partitionBy(*week, *entry).orderBy("capture"))
    return (
        held.withColumn("run", F.col("capture") - place)
        .groupBy(*week, *entry, "run")
        .agg(F.min("landed_at").alias("valid_from"), F.max(F.struct("capture", "replaced_at")).alias("last"))
        .select(*week, *entry, "valid_from", F.col("last.replaced_at").alias("valid_to"))
    )
