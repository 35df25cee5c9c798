"""From landed documents to the flat, clean entries table.

The pipeline is narrow apart from one shuffle: choosing the current capture of
each chart week partitions the documents by (chart, week). Everything before it
is a per-file projection, everything after it a per-document explode, so the
table streams through whole-stage code generation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.functions import (
    clean_name,
    json_int,
    json_text,
    json_value_text,
    parse_chart_date,
)
from chartlytics.schemas import ENTRIES_COLUMNS, RANK_FIELDS
from chartlytics.sources.chart_files import date_text, landed_documents, valid_documents


def newest_captures(documents: DataFrame) -> DataFrame:
    """Per chart and date folder, the document with the greatest landed_at, then path.

    Spark plans the row_number filter as a group limit that also runs before
    the shuffle, so repeated captures within a partition are dropped map-side.
    """
    newest_first = Window.partitionBy("chart", "week").orderBy(
        F.col("landed_at").desc(), F.col("source_file").desc()
    )
    return (
        documents.withColumn("_capture", F.row_number().over(newest_first))
        .where(F.col("_capture") == 1)
        .drop("_capture")
    )


def current_documents(files: DataFrame) -> DataFrame:
    """The current capture of each chart week.

    Per chart and date folder, the valid document with the greatest landed_at,
    then the greatest path. A re-delivery or a late correction therefore
    replaces the earlier capture whole.
    """
    return newest_captures(valid_documents(files))


def explode_entries(documents: DataFrame) -> DataFrame:
    """One row per element of each document's data, with its zero-based pos."""
    return documents.select("*", F.posexplode("entries").alias("pos", "e")).drop("entries")


def flatten_entries(files: DataFrame) -> DataFrame:
    """One raw record per entry of every valid document, all captures, uncleaned.

    song and artist are the field's text ('' when missing, null when JSON null,
    numbers as text); the ranks are the JSON text of the value (a string keeps
    its quotes), null when missing or null.
    Columns: source_file, pos, chart, chart_date, song, artist, this_week,
    last_week, peak_position, weeks_on_chart (all text but pos).
    """
    flat = explode_entries(valid_documents(files))
    names = [
        F.when(F.col(f"e.{n}").isNull(), F.lit(""))
        .otherwise(json_value_text(F.col(f"e.{n}")))
        .alias(n)
        for n in ("song", "artist")
    ]
    ranks = [json_text(F.col(f"e.{r}")).alias(r) for r in RANK_FIELDS]
    return flat.select(
        "source_file",
        F.col("pos").cast("int").alias("pos"),
        "chart",
        date_text(F.col("date_value")).alias("chart_date"),
        *names,
        *ranks,
    )


def clean_names(files: DataFrame) -> DataFrame:
    """Names of every flattened entry, defaulted and stripped.

    Columns: source_file, pos, song, artist.
    """
    flat = flatten_entries(files)
    return flat.select(
        "source_file",
        "pos",
        clean_name(F.col("song")).alias("song"),
        clean_name(F.col("artist")).alias("artist"),
    )


def coerce_ranks(files: DataFrame) -> DataFrame:
    """The four ranks of every flattened entry as lenient 32-bit integers.

    Columns: source_file, pos, this_week, last_week, peak_position, weeks_on_chart.
    """
    flat = explode_entries(valid_documents(files))
    return flat.select(
        "source_file",
        F.col("pos").cast("int").alias("pos"),
        *[json_int(F.col(f"e.{r}")).alias(r) for r in RANK_FIELDS],
    )


def derive_date_parts(files: DataFrame) -> DataFrame:
    """Each valid document's date text with its year and month (null when not a real date).

    Columns: source_file, chart_date, year, month.
    """
    docs = valid_documents(files).select(
        "source_file", date_text(F.col("date_value")).alias("chart_date")
    )
    parsed = parse_chart_date(F.col("chart_date"))
    return docs.select(
        "source_file",
        "chart_date",
        F.year(parsed).alias("year"),
        F.month(parsed).alias("month"),
    )


def _typed_fields(entry: Column) -> list[Column]:
    """Clean names and integer ranks of an entry whose fields are JSON values."""
    names = [clean_name(json_value_text(entry[n])).alias(n) for n in ("song", "artist")]
    return names + [json_int(entry[r]).alias(r) for r in RANK_FIELDS]


def current_typed_documents(files: DataFrame) -> DataFrame:
    """The current capture of each chart week, its entries with clean names and integer ranks.

    These take a fraction of the memory of the JSON values, so they are made
    before the documents are sorted and shuffled.
    """
    typed = F.transform("entries", lambda e: F.struct(*_typed_fields(e)))
    return newest_captures(valid_documents(files).withColumn("entries", typed))


def typed_entries(documents: DataFrame, with_pos: bool = False, typed: bool = False) -> DataFrame:
    """Clean, typed entries of the given documents, keeping rows with a rank and a date.

    The date is parsed once per document, before the explode. With `with_pos`,
    pos is each entry's zero-based place in its document. `typed` documents
    come from current_typed_documents.
    """
    dated = documents.select(
        "chart",
        "source_file",
        date_text(F.col("date_value")).alias("chart_date"),
        "entries",
    ).withColumn("_day", parse_chart_date(F.col("chart_date")))
    flat = explode_entries(dated.where(F.col("_day").isNotNull()))
    fields = ["e.*"] if typed else _typed_fields(F.col("e"))
    rows = flat.select("chart", "source_file", "chart_date", *fields, F.year("_day").alias("year"), F.month("_day").alias("month"), "pos")
    return rows.where(F.col("this_week").isNotNull()).select(*ENTRIES_COLUMNS, *(["pos"] if with_pos else []))


def filter_valid_entries(files: DataFrame) -> DataFrame:
    """Cleaned entries of every capture, keeping rows with a rank and a parsed date.

    Ranks 0, negative or above 100 are kept; duplicates are kept.
    """
    return typed_entries(valid_documents(files))


def entries_table(files: DataFrame) -> DataFrame:
    """The clean, typed entries table of the current capture of each chart week.

    Columns: chart, source_file, chart_date, song, artist, this_week,
    last_week, peak_position, weeks_on_chart, year, month.
    """
    return typed_entries(current_typed_documents(files), typed=True)


def entries_from_archive(archive: DataFrame) -> DataFrame:
    """The entries table rebuilt from a stored archive (one row per chart week as saved).

    Every stored row counts, duplicates of a chart week included; names and
    ranks are cleaned and filtered as for landed documents.
    """
    day = parse_chart_date(F.col("date"))
    flat = (
        archive.select(
            "chart",
            F.col("source_path").alias("source_file"),
            F.col("date").alias("chart_date"),
            day.alias("_day"),
            "data",
        )
        .where(F.col("_day").isNotNull())
        .select("*", F.explode("data").alias("e"))
    )
    return flat.select(
        "chart",
        "source_file",
        "chart_date",
        clean_name(F.col("e.song")).alias("song"),
        clean_name(F.col("e.artist")).alias("artist"),
        *[F.col(f"e.{r}").alias(r) for r in RANK_FIELDS],
        F.year("_day").alias("year"),
        F.month("_day").alias("month"),
    ).where(F.col("this_week").isNotNull())


def kept_entries() -> Column:
    """How many entries of a document have a readable rank and a real date; documents as landed_documents gives them."""
    dated = parse_chart_date(date_text(F.col("date_value"))).isNotNull()
    ranked = F.filter("entries", lambda e: json_int(e["this_week"]).isNotNull())
    return F.when(dated, F.size(ranked)).otherwise(0)


def ingest_metrics() -> list:
    """Aggregates over landed_documents rows giving files, parsed_records, cleaned_records.

    files counts '.json' files, including those that fail to parse;
    parsed_records counts entries of valid documents; cleaned_records counts
    those with a readable rank in a document with a real date. No explode is
    needed: each document contributes the sizes of its entry lists.
    """
    return [
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.size("entries"))), F.lit(0))
        .cast("bigint")
        .alias("parsed_records"),
        F.coalesce(F.sum(F.when(F.col("valid"), kept_entries())), F.lit(0))
        .cast("bigint")
        .alias("cleaned_records"),
    ]


def ingest_counts(files: DataFrame) -> DataFrame:
    """Files read, raw records parsed and records kept, all captures, in one pass."""
    return landed_documents(files).agg(*ingest_metrics())


def _raw_name(v):
    # A name as delivered: the field's text, '' when missing, null when JSON null.
    return F.when(v.isNull(), F.lit("")).otherwise(json_value_text(v))


def chart_corrections(files: DataFrame) -> DataFrame:
    """Chart weeks captured more than once: how many captures, how many versions.

    Two captures carry the same version when their entry lists match in order,
    comparing song and artist as delivered (the raw record text) and the four
    ranks after lenient integer coercion; extra fields are ignored. Each list
    is reduced to a SHA-256 digest before grouping, so only digests are shuffled.
    Columns: chart, week, captures, versions, first_landed, last_landed.
    """
    version = F.sha2(
        F.to_json(
            F.transform(
                "entries",
                lambda e: F.struct(
                    _raw_name(e["song"]).alias("s"),
                    _raw_name(e["artist"]).alias("a"),
                    *[json_int(e[r]).alias(r) for r in RANK_FIELDS],
                ),
            ),
            {"ignoreNullFields": "false"},
        ),
        256,
    )
    return (
        valid_documents(files)
        .select("chart", "week", "landed_at", version.alias("version"))
        .groupBy("chart", "week")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.count_distinct("version").alias("versions"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("captures") > 1)
    )
