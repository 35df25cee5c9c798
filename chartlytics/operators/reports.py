"""Standard reports over the entries table.

Each report is one aggregation with partial (map-side) combination; top-k
reports end in a sort-and-limit that Spark runs as TakeOrderedAndProject, so
only k rows per partition reach the final task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.functions import decade


def number_one_rows(entries: DataFrame) -> DataFrame:
    """Every entry at rank 1, duplicates kept."""
    return entries.where(F.col("this_week") == 1)


def with_decade(entries: DataFrame) -> DataFrame:
    """Entries plus decade = year - year mod 10 (null when year is null)."""
    return entries.withColumn("decade", decade(F.col("year")))


def artists_in_period(entries: DataFrame, first: int = 1960, last: int = 1969) -> DataFrame:
    """Distinct artist texts with an entry in the inclusive year range."""
    return entries.where(F.col("year").between(first, last)).select("artist").distinct()


def cross_period_artists(
    entries: DataFrame,
    period_a: tuple[int, int] = (1960, 1969),
    period_b: tuple[int, int] = (2000, 2009),
) -> DataFrame:
    """Artists with entries in both inclusive year ranges, ascending.

    Planned as one scan: each artist's rows are tagged with the periods they
    fall in and the artist is kept when both tags occur.
    """
    in_a = F.col("year").between(*period_a)
    in_b = F.col("year").between(*period_b)
    return (
        entries.where(in_a | in_b)
        .groupBy("artist")
        .agg(F.max(in_a.cast("int")).alias("_a"), F.max(in_b.cast("int")).alias("_b"))
        .where((F.col("_a") == 1) & (F.col("_b") == 1))
        .select("artist")
        .orderBy("artist")
    )


def chart_climbs(entries: DataFrame) -> DataFrame:
    """Every one-week climb: jump = last_week - this_week where both are non-zero and jump > 0."""
    jump = F.col("last_week") - F.col("this_week")
    return (
        entries.where(
            F.col("last_week").isNotNull()
            & F.col("this_week").isNotNull()
            & (F.col("last_week") != 0)
            & (F.col("this_week") != 0)
        )
        .select(jump.alias("jump"), "song", "artist", "chart", "chart_date")
        .where(F.col("jump") > 0)
    )


def biggest_jumps(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k largest climbs; ties broken by chart_date, song, artist, chart ascending."""
    return (
        chart_climbs(entries)
        .orderBy(F.col("jump").desc(), "chart_date", "song", "artist", "chart")
        .limit(k)
    )


def dataset_overview(entries: DataFrame) -> DataFrame:
    """One row: total_records, earliest, latest (text order), unique_songs, unique_artists, number_one_rows."""
    return entries.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("chart_date").alias("earliest"),
        F.max("chart_date").alias("latest"),
        F.count_distinct("song", "artist").alias("unique_songs"),
        F.count_distinct("artist").alias("unique_artists"),
        F.count_if(F.col("this_week") == 1).alias("number_one_rows"),
    )


def top_artists(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with the most chart rows; ties by artist ascending."""
    return (
        entries.groupBy("artist")
        .agg(F.count(F.lit(1)).alias("appearances"))
        .orderBy(F.col("appearances").desc(), "artist")
        .limit(k)
    )


def longest_running_songs(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with the greatest reported weeks_on_chart (nulls last); ties by song, artist."""
    return (
        entries.groupBy("song", "artist")
        .agg(F.max("weeks_on_chart").alias("max_weeks_on_chart"))
        .orderBy(F.col("max_weeks_on_chart").desc_nulls_last(), "song", "artist")
        .limit(k)
    )


def number_ones_by_decade(entries: DataFrame) -> DataFrame:
    """Weeks at number one per decade (rows, not songs), ascending."""
    return (
        number_one_rows(entries)
        .groupBy(decade(F.col("year")).alias("decade"))
        .agg(F.count(F.lit(1)).alias("number_one_hits"))
        .orderBy("decade")
    )


def multi_decade_number_ones(entries: DataFrame) -> DataFrame:
    """Songs at number one in two or more decades, with the ascending list of decades.

    The decades are first reduced to distinct (song, artist, decade) triples,
    so no song's rows are ever gathered into one list.
    """
    triples = (
        number_one_rows(entries)
        .select("song", "artist", decade(F.col("year")).alias("decade"))
        .distinct()
    )
    return (
        triples.groupBy("song", "artist")
        .agg(F.array_sort(F.collect_list("decade")).alias("decades"))
        .where(F.size("decades") >= 2)
    )


def top_number_one_artists(entries: DataFrame, k: int = 15) -> DataFrame:
    """The k artists with the most weeks at number one; ties by artist ascending."""
    return (
        number_one_rows(entries)
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("number_one_hits"))
        .orderBy(F.col("number_one_hits").desc(), "artist")
        .limit(k)
    )


def unique_songs_by_year(entries: DataFrame) -> DataFrame:
    """Distinct (song, artist) pairs per non-null year, in year order."""
    return (
        entries.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count_distinct("song", "artist").alias("unique_songs"))
        .orderBy("year")
    )


def average_position_by_decade(entries: DataFrame) -> DataFrame:
    """Mean this_week per decade over rows with a year and a non-zero rank, unrounded."""
    return (
        entries.where(F.col("year").isNotNull() & (F.col("this_week") != 0))
        .groupBy(decade(F.col("year")).alias("decade"))
        .agg(F.avg("this_week").alias("avg_position"))
        .orderBy("decade")
    )


def summary_statistics(entries: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of every column, as text.

    Text columns average the values that read as numbers; min and max compare
    text. One aggregation over the table; the five-row result is built from it.
    """
    return entries.describe()


def preview_entries(entries: DataFrame, n: int = 20) -> DataFrame:
    """The first n entries by chart_date, this_week, chart, source_file, song, artist."""
    return entries.orderBy(
        "chart_date", "this_week", "chart", "source_file", "song", "artist"
    ).limit(n)


def debuts_and_reentries_by_year(entries: DataFrame) -> DataFrame:
    """Per year, entries new to the chart (debuts) and returning ones (re-entries).

    Only rows with no last week count: weeks_on_chart 1 is a debut, above 1 a
    re-entry; other rows count in neither.
    """
    return (
        entries.where(F.col("last_week").isNull() & F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count_if(F.col("weeks_on_chart") == 1).alias("debuts"),
            F.count_if(F.col("weeks_on_chart") > 1).alias("reentries"),
        )
        .orderBy("year")
    )


def _chart_days(entries: DataFrame) -> DataFrame:
    # The parsed chart day of each entry row; every row has a real date.
    return entries.withColumn("_day", F.try_to_date("chart_date", "yyyy-M-d"))


def song_chart_runs(entries: DataFrame) -> DataFrame:
    """Each song's longest run of consecutive chart weeks on each chart.

    A run is a stretch of chart weeks seven days apart in which the song is on
    the chart; it is computed from the weeks present, not from the printed
    weeks_on_chart, so a missing capture breaks a run. Runs are found with the
    gaps-and-islands method over the song's weeks on one chart (a group
    bounded by the chart's calendar). Ties keep the earliest run.
    Columns: chart, song, artist, longest_run, run_start, run_end.
    """
    weeks = _chart_days(entries).select("chart", "song", "artist", "_day").distinct()
    in_order = Window.partitionBy("chart", "song", "artist").orderBy("_day")
    island = F.date_sub(F.col("_day"), (F.row_number().over(in_order) * 7).cast("int"))
    runs = (
        weeks.withColumn("_island", island)
        .groupBy("chart", "song", "artist", "_island")
        .agg(
            F.count(F.lit(1)).alias("longest_run"),
            F.min("_day").alias("_start"),
            F.max("_day").alias("_end"),
        )
    )
    best = F.max_by(
        F.struct("longest_run", "_start", "_end"),
        F.struct(F.col("longest_run"), F.date_diff(F.lit("9999-12-31"), F.col("_start"))),
    )
    return (
        runs.groupBy("chart", "song", "artist")
        .agg(best.alias("_best"))
        .select(
            "chart",
            "song",
            "artist",
            F.col("_best.longest_run").alias("longest_run"),
            F.date_format("_best._start", "yyyy-MM-dd").alias("run_start"),
            F.date_format("_best._end", "yyyy-MM-dd").alias("run_end"),
        )
    )


def missing_chart_weeks(entries: DataFrame) -> DataFrame:
    """Chart weeks absent between each chart's first and last week, for re-fetching.

    The expected weeks of a chart are every seventh day from its first chart
    week to its last; a week is missing when no current capture has entries
    for it. The weeks of a chart are bounded by the calendar, so they fit one row.
    Columns: chart, date (yyyy-MM-dd).
    """
    present = _chart_days(entries).groupBy("chart").agg(F.collect_set("_day").alias("_days"))
    expected = F.sequence(F.array_min("_days"), F.array_max("_days"), F.expr("INTERVAL 7 DAYS"))
    missing = present.select("chart", F.explode(F.array_except(expected, "_days")).alias("_day"))
    return missing.select("chart", F.date_format("_day", "yyyy-MM-dd").alias("date"))


def chart_turnover(entries: DataFrame) -> DataFrame:
    """Per chart week, how the chart changed since its previous week in the data.

    debuts: songs on the chart for the first time; reentries: songs back after
    an absence (not on the previous week, but on some earlier one); dropouts:
    songs on the previous week that are gone. Songs are exact (song, artist)
    pairs; the previous week is the chart's preceding week present in the
    entries, whatever the gap. Each song's previous and next appearance (a
    window over one song's weeks on one chart, bounded by the calendar) is
    compared with the chart's previous and next week, so one join with the
    small per-chart calendar suffices. Columns: chart, date, debuts,
    reentries, dropouts.
    """
    weeks = _chart_days(entries).select("chart", "song", "artist", "_day").distinct()
    by_day = Window.partitionBy("chart").orderBy("_day")
    calendar = (
        weeks.select("chart", "_day")
        .distinct()
        .select(
            "chart",
            "_day",
            F.lag("_day").over(by_day).alias("_prev"),
            F.lead("_day").over(by_day).alias("_next"),
        )
    )
    by_song = Window.partitionBy("chart", "song", "artist").orderBy("_day")
    rows = weeks.join(calendar, ["chart", "_day"]).select(
        "chart",
        "_day",
        "_prev",
        "_next",
        F.lag("_day").over(by_song).alias("_song_prev"),
        F.lead("_day").over(by_song).alias("_song_next"),
    )
    arrivals = rows.groupBy("chart", "_day").agg(
        F.count_if(F.col("_song_prev").isNull()).alias("debuts"),
        F.count_if(
            F.col("_song_prev").isNotNull() & ~F.col("_song_prev").eqNullSafe(F.col("_prev"))
        ).alias("reentries"),
    )
    departures = (
        rows.where(
            F.col("_next").isNotNull() & ~F.col("_song_next").eqNullSafe(F.col("_next"))
        )
        .groupBy("chart", F.col("_next").alias("_day"))
        .agg(F.count(F.lit(1)).alias("dropouts"))
    )
    return arrivals.join(departures, ["chart", "_day"], "left").select(
        "chart",
        F.date_format("_day", "yyyy-MM-dd").alias("date"),
        "debuts",
        "reentries",
        F.coalesce(F.col("dropouts"), F.lit(0)).cast("bigint").alias("dropouts"),
    )
