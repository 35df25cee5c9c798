"""Where a song will stand next week, learned from how songs moved before.

How far a song moves depends on how long it has charted, on its last move and
on its place. The model is the median move of each combination of these, in
shares of the chart's length so that it fits charts of any size. It is a small
table: a few hundred rows, whatever the history.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.functions import parse_chart_date

#: Where one group of songs ends and the next begins: weeks on chart, last move and place (both in shares of the chart).
AGES = [2, 3, 4, 6, 9, 13, 21]
MOVES = [-0.2, -0.1, -0.05, -0.02, 0.0001, 0.02, 0.05, 0.1, 0.2]
PLACES = [k / 10 for k in range(1, 10)]
NO_MOVE = -1
#: Combinations seen less often go by the age alone.
LEAST_SEEN = 10

_GROUP = ["age", "move", "place"]


def _group_of(value: Column, edges: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(value >= edge).cast("int") for edge in edges])


def with_moves(entries: DataFrame) -> DataFrame:
    """Ranked entries with their week, their groups and the song's rank seven days later (actual_rank).

    actual_rank is the least rank of the exact song and artist on the same
    chart, null when the chart or the song is missing that week.
    """
    ranked = entries.where("this_week > 0").withColumn("week", parse_chart_date(F.col("chart_date")))
    length = F.count(F.lit(1)).over(Window.partitionBy("chart", "week"))
    song_weeks = Window.partitionBy("chart", "song", "artist").orderBy(F.unix_date("week"))
    moved = (F.col("last_week") - F.col("this_week")) / F.col("length")
    return (
        ranked.withColumn("length", length)
        .withColumn("actual_rank", F.min("this_week").over(song_weeks.rangeBetween(7, 7)))
        .withColumn("age", _group_of(F.coalesce("weeks_on_chart", F.lit(1)), AGES))
        .withColumn("move", F.when(F.col("last_week") > 0, _group_of(moved, MOVES)).otherwise(NO_MOVE))
        .withColumn("place", _group_of(F.col("this_week") / F.col("length"), PLACES))
    )


def first_held_out_week(moves: DataFrame, share: float = 0.2):
    """The first of the last `share` of all distinct weeks, rounded up; None without weeks."""
    weeks = moves.select("week").distinct()
    held_out = -int(-weeks.count() * share // 1)
    return weeks.orderBy(F.desc("week")).limit(held_out).agg(F.min("week")).first()[0]


def learn_moves(moves: DataFrame) -> DataFrame:
    """The median move of each group, and of each age (move and place null), from rows with a known next rank."""
    known = moves.where("actual_rank is not null").withColumn("_change", (F.col("actual_rank") - F.col("this_week")) / F.col("length"))
    change = F.percentile_approx("_change", 0.5, 10_000).alias("change")
    by_group = known.groupBy(*_GROUP).agg(change, F.count(F.lit(1)).alias("seen"))
    by_age = known.groupBy("age").agg(change, F.count(F.lit(1)).alias("seen"))
    none = F.lit(None).cast("int")
    return by_group.where(F.col("seen") >= LEAST_SEEN).unionByName(by_age.withColumns({"move": none, "place": none}))


def forecast_ranks(moves: DataFrame, model: DataFrame) -> DataFrame:
    """Each row with predicted_rank, its rank moved by the median of its group; an unknown group stays where it is."""
    by_group = model.where("move is not null").select(*_GROUP, F.col("change").alias("_near"))
    by_age = model.where("move is null").select("age", F.col("change").alias("_far"))
    change = F.coalesce("_near", "_far", F.lit(0.0))
    # The model has at most one row for each group, so it is small by construction.
    return (
        moves.join(F.broadcast(by_group), _GROUP, "left")
        .join(F.broadcast(by_age), "age", "left")
        .withColumn("predicted_rank", F.greatest(F.lit(1.0), F.col("this_week") + change * F.col("length")))
        .drop("_near", "_far")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean absolute error of predicted_rank and that of repeating this_week, where the rank is known."""
    return forecasts.where("actual_rank is not null").agg(
        F.count(F.lit(1)).alias("known"),
        F.avg(F.abs(F.col("predicted_rank") - F.col("actual_rank"))).alias("forecast_error"),
        F.avg(F.abs(F.col("this_week") - F.col("actual_rank"))).alias("repeat_error"),
    )
