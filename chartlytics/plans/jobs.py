"""End-to-end jobs: analytics, the number-one mart and page ingest.

Each job materializes its main table once and reads the saved copy back for
everything downstream, so the landed documents are parsed a single time and
lineage is cut at the write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlytics.operators import archive as archive_ops
from chartlytics.operators import entries as entry_ops
from chartlytics.operators import mart as mart_ops
from chartlytics.operators import credits, history, refresh, reports, schema_gate, versions
from chartlytics.schemas import DOCUMENT_DDL, ENTRIES
from chartlytics.session import work_path
from chartlytics.sinks import files as sinks
from chartlytics.sinks.envelopes import export_distinct_number_ones, export_number_ones
from chartlytics.sources import pages as page_src
from chartlytics.sources.chart_files import landed_documents, scan_chart_files
from chartlytics.sources.landing import read_landing_folder
from chartlytics.sources.tables import read_table

DOCUMENT_SCHEMA = DOCUMENT_DDL
# Archive rows as the merge writes them: partitioned by chart, whose type is not inferred.
ARCHIVE_ROWS = f"chart string, {DOCUMENT_DDL}, source_path string"


def run_chart_analytics(spark: SparkSession, files: DataFrame, out: str) -> dict[str, DataFrame]:
    """Load, clean, report and save.

    Writes <out>/parquet (entries, overwritten), <out>/csv (one file with a
    header), <out>/summary (summary statistics, one CSV file) and the five
    standard reports under <out>/reports/. Returns the saved entries and the
    reports. With no '.json' file among the landed files nothing is written
    and the entries are empty.

    The entries are saved first and every report reads the saved Parquet.
    The ingest counts need every capture, so they read the landed files in a
    job of their own, run alongside the entries write; the outputs after the
    write are independent and also run as concurrent Spark jobs.
    """
    if scan_chart_files(files).select("source_file").isEmpty():
        return {"entries": spark.createDataFrame([], ENTRIES)}

    def save(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{out}/reports/{name}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        pending = [pool.submit(save, "ingest_counts", entry_ops.ingest_counts(files))]
        sinks.write_parquet(entry_ops.entries_table(files), f"{out}/parquet")
        entries = spark.read.parquet(f"{out}/parquet")
        standard = {
            "dataset_overview": reports.dataset_overview(entries),
            "top_artists": reports.top_artists(entries),
            "longest_running_songs": reports.longest_running_songs(entries),
            "number_ones_by_decade": reports.number_ones_by_decade(entries),
        }
        pending += [
            pool.submit(sinks.write_csv, entries, f"{out}/csv"),
            pool.submit(sinks.write_csv, reports.summary_statistics(entries), f"{out}/summary"),
        ] + [pool.submit(save, name, df) for name, df in standard.items()]
        for done in pending:
            done.result()
    names = ["ingest_counts", *standard]
    return {"entries": entries, **{n: spark.read.parquet(f"{out}/reports/{n}") for n in names}}


def chart_analytics_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The analytics job over the landed files under `root`; returns the saved entries."""
    out = out or work_path(spark, "chart-analytics")
    return run_chart_analytics(spark, read_table(spark, root, "chart_files"), out)["entries"]


VERSION = (
    "chart_week date, song string, artist string, this_week int, last_week int, peak_position int, weeks_on_chart int, "
    "valid_from timestamp, valid_to timestamp"
)
CHECKED_FILE = "source_file string, chart string, content string, faults array<struct<pos int, field string, found string>>"
YEAR_END_SONG = "position int, song string, artist string, points bigint, weeks bigint, best_position int"


def run_year_end_charts(spark: SparkSession, entries: DataFrame, out: str) -> DataFrame:
    """Save one year-end chart per chart and year, a JSON document with its songs in order of position.

    A rerun replaces all of them. Returns their songs, read back from `out`.
    """
    song = F.struct("position", "song", "artist", "points", "weeks", "best_position")
    charts = history.year_end_charts(entries).groupBy("chart", "year").agg(F.array_sort(F.collect_list(song)).alias("data"))
    charts.write.mode("overwrite").options(**sinks.JSON_OPTIONS).partitionBy("chart", "year").json(out)
    saved = spark.read.schema(f"chart string, year int, data array<struct<{YEAR_END_SONG}>>").json(out)
    return saved.select("chart", "year", F.inline("data"))


def year_end_charts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The year-end charts of the landed files under `root`."""
    entries = entry_ops.entries_table(read_table(spark, root, "chart_files"))
    return run_year_end_charts(spark, entries, out or work_path(spark, "year-end-charts"))


def run_chart_schema_gate(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Let only landed files through that keep the published schema, and list each fault of the others.

    Writes all files once, their texts unchanged: clean ones under
    <out>/verdict=accepted, the others under <out>/verdict=quarantined.
    Returns one row per fault: source_file, pos, field, chart, found.
    """
    checked = schema_gate.checked_files(files)
    verdict = F.when(F.size("faults") == 0, "accepted").otherwise("quarantined")
    checked.withColumn("verdict", verdict).write.mode("overwrite").partitionBy("verdict").parquet(out)
    saved = spark.read.schema(f"{CHECKED_FILE}, verdict string").parquet(out).where("verdict = 'quarantined'")
    return saved.select("source_file", "chart", F.inline("faults")).select("source_file", "pos", "field", "chart", "found")


def chart_schema_gate_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The faults of the landed files under `root`."""
    return run_chart_schema_gate(spark, read_table(spark, root, "chart_files"), out or work_path(spark, "chart-schema-gate"))


def run_artist_credits(spark: SparkSession, entries: DataFrame, out: str) -> DataFrame:
    """Resolve joint credits into single artists and count each one's entries as lead and as guest.

    Writes <out>/credits, each credit with its entries and songs, and
    <out>/roles, which artists each credit stands for and whether they lead it.
    """
    credits.credit_totals(entries).write.mode("overwrite").parquet(f"{out}/credits")
    totals = spark.read.parquet(f"{out}/credits")
    credits.credit_roles(totals).write.mode("overwrite").parquet(f"{out}/roles")
    return credits.artist_credits(totals, spark.read.parquet(f"{out}/roles"))


def artist_credits_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The artists behind the credits of the landed files under `root`."""
    entries = entry_ops.entries_table(read_table(spark, root, "chart_files"))
    return run_artist_credits(spark, entries, out or work_path(spark, "artist-credits"))


def run_song_master(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Give every charted song one id and one spelling across all charts.

    Writes <out>/songs (song_id, artist, song) and <out>/entries, the entries
    table with song_id, replacing earlier ones. Returns every spelling with
    its song and its number of entries.
    """
    spelled = entry_ops.typed_entries(entry_ops.current_typed_documents(files), with_pos=True, typed=True)
    spelled.write.mode("overwrite").parquet(f"{out}/spelled")
    entries = spark.read.parquet(f"{out}/spelled")
    versions.song_spellings(entries).write.mode("overwrite").parquet(f"{out}/spellings")
    spellings = spark.read.parquet(f"{out}/spellings")
    versions.song_master(spellings).write.mode("overwrite").parquet(f"{out}/songs")
    songs = spark.read.parquet(f"{out}/songs")
    identified = versions.with_song_ids(entries.drop("pos"), songs).drop("main_song", "main_artist")
    identified.write.mode("overwrite").parquet(f"{out}/entries")
    return versions.with_song_ids(spellings, songs).select("song", "artist", "song_id", "main_song", "main_artist", "entries")


def song_master_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The spellings of all songs in the landed files under `root`."""
    return run_song_master(spark, read_table(spark, root, "chart_files"), out or work_path(spark, "song-master"))


def chart_version_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save every version of every chart week under `root`; a rerun on the same files saves the same rows."""
    out = out or work_path(spark, "chart-versions")
    versions.chart_version_history(read_table(spark, root, "chart_files")).write.mode("overwrite").partitionBy("chart").parquet(out)
    saved = spark.read.schema("chart string, " + VERSION).parquet(out)
    return saved.select("chart", *[c for c in saved.columns if c != "chart"])


EXTENDED_REPORTS = [
    "longest_running_songs",
    "multi_decade_number_ones",
    "top_number_one_artists",
    "unique_songs_by_year",
    "average_position_by_decade",
    "cross_period_artists",
    "biggest_jumps",
    "debuts_and_reentries_by_year",
    "song_chart_runs",
    "chart_turnover",
    "missing_chart_weeks",
]


def run_extended_reports(spark: SparkSession, entries: DataFrame, out: str) -> dict[str, DataFrame]:
    """The further reports over one saved entries table, written under <out>/<report>.

    The reports are independent aggregations of the same table, so they run
    as concurrent Spark jobs. Returns the saved reports.
    """
    frames = {name: getattr(reports, name)(entries) for name in EXTENDED_REPORTS}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        pending = [
            pool.submit(lambda n=name, df=df: df.write.mode("overwrite").parquet(f"{out}/{n}"))
            for name, df in frames.items()
        ]
        for done in pending:
            done.result()
    return {name: spark.read.parquet(f"{out}/{name}") for name in EXTENDED_REPORTS}


def extended_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load and save the entries once, then run the further reports on the saved table.

    Returns one row per report with its name and row count.
    """
    out = out or work_path(spark, "extended-reports")
    sinks.write_parquet(entry_ops.entries_table(read_table(spark, root, "chart_files")), f"{out}/entries")
    saved = run_extended_reports(spark, spark.read.parquet(f"{out}/entries"), f"{out}/reports")
    counts = [(name, df.count()) for name, df in saved.items()]
    return spark.createDataFrame(counts, "report string, rows bigint")


def run_number_one_mart(
    spark: SparkSession, files: DataFrame, responses: DataFrame, out: str
) -> dict[str, DataFrame]:
    """Build and save the number-one star and its two exports.

    The weekly number ones are found once and saved (<out>/number_one_weeks);
    everything else reads that small table. Writes <out>/artist_songs (song
    dimension) and <out>/hot_ones (facts), both replaced on a rerun, plus the
    envelopes <out>/number_ones and <out>/distinct_number_ones. Returns the
    saved tables.
    """
    mart_ops.weekly_number_ones_ordered(files).write.mode("overwrite").parquet(
        f"{out}/number_one_weeks"
    )
    weekly = spark.read.parquet(f"{out}/number_one_weeks")
    songs = mart_ops.first_spellings(weekly)
    enriched = mart_ops.enrich_tracks(songs, responses)
    dimension = mart_ops.song_dimension(enriched)
    dimension.write.mode("overwrite").parquet(f"{out}/artist_songs")
    dimension = spark.read.parquet(f"{out}/artist_songs")
    facts = mart_ops.number_one_facts(mart_ops.resolve_song_ids(weekly, dimension))
    facts.write.mode("overwrite").parquet(f"{out}/hot_ones")
    facts = spark.read.parquet(f"{out}/hot_ones")

    links = songs.join(dimension.select("song", "artist", "trackId"), ["song", "artist"], "left")
    stats = mart_ops.number_one_statistics(weekly, links).first()
    export_number_ones(weekly, stats["total_chart_weeks"], f"{out}/number_ones")
    export_distinct_number_ones(links, stats, f"{out}/distinct_number_ones")
    return {"artist_songs": dimension, "hot_ones": facts}


def number_one_mart_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The mart job over the tables under `root`; returns the saved facts."""
    out = out or work_path(spark, "number-one-mart")
    result = run_number_one_mart(
        spark,
        read_table(spark, root, "chart_files"),
        read_table(spark, root, "track_responses"),
        out,
    )
    return result["hot_ones"]


def run_number_one_mart_refresh(
    spark: SparkSession, files: DataFrame, responses: DataFrame, songs: DataFrame, facts: DataFrame, out: str
) -> dict[str, DataFrame]:
    """Bring a stored star up to date; every id that it has given out stays.

    `songs` and `facts` are the stored tables. The refreshed ones are saved as
    <out>/artist_songs and <out>/hot_ones, so `out` must not be the folder that
    the stored ones are read from: a run that fails leaves them as they were.
    Refreshing the result with the same files and responses changes nothing.
    Returns the saved tables.
    """
    mart_ops.weekly_number_ones_ordered(files).write.mode("overwrite").parquet(f"{out}/number_one_weeks")
    weekly = spark.read.parquet(f"{out}/number_one_weeks")
    enriched = mart_ops.enrich_tracks(mart_ops.first_spellings(weekly), responses)
    refresh.refreshed_songs(songs, facts, enriched).write.mode("overwrite").parquet(f"{out}/artist_songs")
    songs = spark.read.parquet(f"{out}/artist_songs")
    refresh.refreshed_facts(facts, songs, weekly).write.mode("overwrite").parquet(f"{out}/hot_ones")
    return {"artist_songs": songs, "hot_ones": spark.read.parquet(f"{out}/hot_ones")}


def number_one_mart_refresh_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The refreshed facts of the star stored under `root`, each with its song (null names when that is missing)."""
    tables = (read_table(spark, root, name) for name in ("chart_files", "track_responses", "artist_songs", "hot_ones"))
    star = run_number_one_mart_refresh(spark, *tables, out or work_path(spark, "number-one-mart-refresh"))
    songs = star["artist_songs"].withColumnRenamed("id", "songId")
    return star["hot_ones"].join(songs, "songId", "left").select("id", "chart", "date", "songId", "artist", "song", "trackId")


def run_landing_folder_ingest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Take in all '.json' files of a landing folder (<folder>/<chart>/<week>/<file>), each accounted for.

    The folder is read once, into <out>/landed. Writes <out>/entries, the valid
    entries of all accepted files, <out>/quarantine, path and unchanged text of
    every file that holds no valid document, and <out>/files, one row for every
    file, those of zero bytes included: source_file (its path from the landing
    folder on), chart, length, valid, n_entries and kept_entries (both null
    when invalid). Returns the last.
    """
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    below = F.concat(F.lit(name + "/"), F.substring_index("path", "/", -3))
    read_landing_folder(spark, folder, with_empty=True).withColumn("path", below).write.mode("overwrite").parquet(f"{out}/landed")
    landed = spark.read.parquet(f"{out}/landed")
    n_entries, kept = (F.when(F.col("valid"), size) for size in (F.size("entries"), entry_ops.kept_entries()))
    report = landed_documents(landed).select("source_file", "chart", "length", "valid", n_entries.alias("n_entries"), kept.alias("kept_entries"))
    report.write.mode("overwrite").parquet(f"{out}/files")
    report = spark.read.parquet(f"{out}/files")
    sinks.write_parquet(entry_ops.filter_valid_entries(landed), f"{out}/entries")
    refused = scan_chart_files(landed).join(report.where(~F.col("valid")).select("source_file"), "source_file", "left_semi")
    refused.write.mode("overwrite").parquet(f"{out}/quarantine")
    return report


def run_page_ingest(spark: SparkSession, pages: DataFrame, archive: DataFrame, out: str) -> DataFrame:
    """Turn stored pages into documents and merge them into the archive.

    Per chart and week the page fetched last (then the greatest page_id)
    replaces the stored week whole, even when it holds no rows. Writes the
    merged archive (<out>/archive), one document per week and the latest
    chart per chart (<out>/documents), and the date index (<out>/index).
    Returns the saved archive: chart, date, data.
    """
    docs = page_src.page_documents(pages)
    newest = Window.partitionBy("chart", "date").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc()
    )
    incoming = (
        docs.withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") == 1)
        .select(
            "chart",
            "date",
            "data",
            F.concat(F.lit("page:"), F.col("page_id").cast("string")).alias("source_path"),
            F.col("fetched_at").alias("landed_at"),
        )
    )
    merged = archive_ops.merge_captures(archive, incoming)
    sinks.write_archive_weeks(merged, f"{out}/archive")
    saved = spark.read.schema(ARCHIVE_ROWS).parquet(f"{out}/archive").select("chart", "date", "data")
    sinks.write_chart_documents(saved, f"{out}/documents")
    sinks.export_date_index(saved, f"{out}/index")
    return saved


def chart_page_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The page ingest job over the tables under `root`; returns the merged archive."""
    out = out or work_path(spark, "chart-page-ingest")
    return run_page_ingest(
        spark,
        read_table(spark, root, "chart_pages"),
        read_table(spark, root, "chart_archive"),
        out,
    )
