"""Reports on a chart's own history: year-end charts, careers, survival, and counters that contradict it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.functions import decade, parse_chart_date

_SONG = ["song", "artist"]


def _with_week(entries: DataFrame) -> DataFrame:
    return entries.withColumn("week", parse_chart_date(F.col("chart_date")))


def year_end_charts(entries: DataFrame) -> DataFrame:
    """Every song of each chart's year, ranked by the points of its weekly positions.

    In a document of n entries, rank r from 1 to n earns n + 1 - r points and
    any other rank none. A song (exact song and artist) earns once a document,
    by its best entry. Equal points are ordered by song, then artist.
    Columns: chart, year, position, song, artist, points, weeks, best_position.
    """
    # A document has a few hundred entries; sorted, the best entry of a song is the first.
    song = ["chart", "year", *_SONG]
    documents = entries.groupBy("source_file").agg(F.sort_array(F.collect_list(F.struct(*song, "this_week"))).alias("all"))
    ranked = documents.select(F.size("all").alias("length"), F.filter("all", lambda e: e["this_week"].between(1, F.size("all"))).alias("e"))
    first = F.filter("e", lambda e, i: (i == 0) | ~F.get("e", i - 1).dropFields("this_week").eqNullSafe(e.dropFields("this_week")))
    yearly = ranked.select("length", F.inline(first)).groupBy(*song).agg(
        F.sum(F.col("length") + 1 - F.col("this_week")).cast("bigint").alias("points"),
        F.count(F.lit(1)).alias("weeks"),
        F.min("this_week").alias("best_position"),
    )
    # A chart has some thousand songs a year at most.
    order = Window.partitionBy("chart", "year").orderBy(F.desc("points"), *_SONG)
    return yearly.select("chart", "year", F.row_number().over(order).alias("position"), *_SONG, "points", "weeks", "best_position")


def artist_longevity(entries: DataFrame) -> DataFrame:
    """How long each artist credit has been charting, all charts together.

    weeks counts distinct chart weeks and songs distinct titles; gaps don't
    count. Columns: artist, first_week, last_week, weeks, songs.
    """
    return _with_week(entries).groupBy("artist").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count_distinct("week").alias("weeks"),
        F.count_distinct("song").alias("songs"),
    )


def printed_counter_audit(entries: DataFrame) -> DataFrame:
    """Entries whose printed last week, peak or weeks on chart can't be true, going by the chart's own weeks.

    Songs are compared ignoring case. last_week must be one of the song's ranks
    seven days earlier, if the chart has that week, and null if it had none;
    peak_position can't be worse than the best rank so far; weeks_on_chart
    can't be below the weeks seen so far. found is what the history says.
    Columns: chart, source_file, chart_date, song, artist, rule, printed, found.
    """
    ranked = _with_week(entries.where("this_week > 0"))
    after_a_week = ranked.select("chart", F.date_add("week", 7).alias("week"), F.lit(True).alias("follows")).distinct()
    song = Window.partitionBy("chart", F.lower("song"), F.lower("artist")).orderBy(F.unix_date("week"))
    before, so_far = song.rangeBetween(-7, -7), song.rangeBetween(Window.unboundedPreceding, 0)
    seen = (
        ranked.withColumn("ranks", F.collect_set("this_week").over(before))
        .withColumn("best", F.min("this_week").over(so_far))
        .withColumn("weeks", F.dense_rank().over(song))
        .join(after_a_week, ["chart", "week"], "left")
    )
    wrong_last = F.when(F.col("last_week").isNull(), F.size("ranks") > 0).otherwise(~F.array_contains("ranks", F.col("last_week")))
    checks = [
        ("last_week", F.col("follows") & wrong_last, F.array_min("ranks")),
        ("peak_position", F.col("peak_position") > F.col("best"), F.col("best")),
        ("weeks_on_chart", F.col("weeks_on_chart") < F.col("weeks"), F.col("weeks")),
    ]
    broken = F.array(*(F.when(wrong, F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("printed"), found.alias("found"))) for rule, wrong, found in checks))
    return seen.select("chart", "source_file", "chart_date", *_SONG, F.inline(F.array_compact(broken)))


def song_survival_by_decade(entries: DataFrame) -> DataFrame:
    """The estimated share of songs that last longer than so many weeks, by chart and decade of debut.

    A song's life is its greatest printed weeks_on_chart. Songs in the chart's
    latest week are still running: they count as at risk, but not as ended.
    Columns: chart, decade, weeks, at_risk, ended, survival.
    """
    dated = _with_week(entries)
    latest = dated.groupBy("chart").agg(F.max("week").alias("latest"))
    songs = (
        dated.groupBy("chart", *_SONG)
        .agg(F.max("weeks_on_chart").alias("weeks"), F.min("week").alias("debut"), F.max("week").alias("last"))
        .where("weeks > 0")
        .join(latest, "chart")
    )
    lives = songs.groupBy("chart", decade(F.year("debut")).alias("decade"), "weeks").agg(
        F.count(F.lit(1)).alias("songs"), F.count_if(F.col("last") < F.col("latest")).alias("ended")
    )
    by_weeks = Window.partitionBy("chart", "decade").orderBy("weeks")
    longer = by_weeks.rowsBetween(0, Window.unboundedFollowing)
    at_risk = lives.withColumn("at_risk", F.sum("songs").over(longer))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_weeks)
    return at_risk.select("chart", "decade", "weeks", "at_risk", "ended", survival.alias("survival"))
