"""The number-one mart: weekly number ones, distinct songs, track links and a star schema.

Every step is a DataFrame over the chart documents; ordering that a row-by-row
program would take from file order is carried as columns (week folder, chart,
path) until ids are assigned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.functions import (
    form_encode,
    is_json_string,
    json_value_text,
    normalized_key,
    parse_strict_day,
)
from chartlytics.operators.entries import current_documents
from chartlytics.operators.numbering import sequence_ids
from chartlytics.sources.tracks import first_hit_track_id, with_response_items

DOCUMENT_ORDER = ["week", "chart", "source_file"]


def is_rank_one(rank: Column) -> Column:
    """A JSON number equal to 1, or true; the text "1" does not count."""
    return (F.try_variant_get(rank, "$", "double") == F.lit(1.0)) & ~is_json_string(rank)


def first_rank_one(entries: Column) -> Column:
    """The first entry of a document whose this_week is rank one; null when there is none."""
    return F.get(F.filter(entries, lambda e: is_rank_one(e["this_week"])), 0)


def weekly_number_ones_ordered(files: DataFrame) -> DataFrame:
    """Weekly number ones with their document order keys (week, source_file)."""
    docs = current_documents(files)
    first = first_rank_one(F.col("entries"))
    return (
        docs.select(
            "chart",
            "week",
            "source_file",
            json_value_text(F.col("date_value")).alias("date"),
            first.alias("_one"),
        )
        .where(F.col("_one").isNotNull())
        .select(
            "chart",
            "date",
            json_value_text(F.col("_one.song")).alias("song"),
            json_value_text(F.col("_one.artist")).alias("artist"),
            "week",
            "source_file",
        )
    )


def weekly_number_ones(files: DataFrame) -> DataFrame:
    """The first rank-1 entry of each current chart document, texts as delivered.

    date, song and artist are the fields' texts: null when missing or JSON
    null, numbers as their text. Columns: chart, date, song, artist.
    """
    return weekly_number_ones_ordered(files).select("chart", "date", "song", "artist")


def first_spellings(weekly: DataFrame) -> DataFrame:
    """Distinct number-one songs from weekly number ones that carry their order keys.

    Names that are null or empty are dropped first. Two weeks are the same
    song when their lower-cased, outer-space-trimmed song and artist match;
    per group the spelling of the earliest week (then chart, then path) is
    kept, via a min_by aggregate that combines map-side, so a popular song
    never gathers its weeks in one task.
    Columns: song, artist, chart, date, week, source_file.
    """
    named = weekly.where(
        F.col("song").isNotNull()
        & (F.col("song") != "")
        & F.col("artist").isNotNull()
        & (F.col("artist") != "")
    )
    first = F.min_by(
        F.struct("song", "artist", "chart", "date", "week", "source_file"),
        F.struct("week", "chart", "source_file"),
    )
    return (
        named.groupBy(
            normalized_key(F.col("song")).alias("_song_key"),
            normalized_key(F.col("artist")).alias("_artist_key"),
        )
        .agg(first.alias("_first"))
        .select("_first.*")
    )


def distinct_number_ones_ordered(files: DataFrame) -> DataFrame:
    """Distinct number-one songs with the order keys of their first appearance."""
    return first_spellings(weekly_number_ones_ordered(files))


def distinct_number_ones(files: DataFrame) -> DataFrame:
    """Distinct number-one songs ignoring case and outer white space, first spelling kept.

    Columns: song, artist, chart, date.
    """
    return distinct_number_ones_ordered(files).select("song", "artist", "chart", "date")


def track_search_requests(songs: DataFrame) -> DataFrame:
    """One search request per song: q = track:"SONG" artist:"ARTIST", encoded once.

    Columns: song, artist, q, q_encoded, type, limit, market.
    """
    q = F.format_string('track:"%s" artist:"%s"', F.col("song"), F.col("artist"))
    return songs.select(
        "song",
        "artist",
        q.alias("q"),
        form_encode(q).alias("q_encoded"),
        F.lit("track").alias("type"),
        F.lit(1).alias("limit"),
        F.lit("US").alias("market"),
    )


def pending_track_searches(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Search requests that no stored response answers yet, with what became of the attempts.

    An answer has status 200 and a JSON object with a tracks.items array, even
    an empty one. attempts counts the responses to exactly the request's song
    and artist; last_status and last_requested_at are those of the newest.
    Columns: song, artist, q_encoded, attempts, last_status, last_requested_at.
    """
    keys = ["song", "artist"]
    newest = F.max_by(F.struct("status", "requested_at"), F.struct("requested_at", "response_id"))
    tried = responses.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), newest.alias("_last"))
    answered = with_response_items(responses).select(*keys)
    return (
        requests.select(*keys, "q_encoded")
        .join(answered, keys, "left_anti")
        .join(tried, keys, "left")
        .select(
            *keys,
            "q_encoded",
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.col("_last.status").alias("last_status"),
            F.col("_last.requested_at").alias("last_requested_at"),
        )
    )


def latest_track_links(responses: DataFrame) -> DataFrame:
    """One track link per exact (song, artist) search key, from its latest usable response.

    A usable response has status 200 and a JSON object body with a
    tracks.items array; the one with greatest requested_at, then
    response_id, wins, and its first item's link is taken (null when empty).
    """
    usable = with_response_items(responses)
    return usable.groupBy("song", "artist").agg(
        F.max_by(first_hit_track_id(usable), F.struct("requested_at", "response_id")).alias(
            "trackId"
        )
    )


def enrich_tracks(songs: DataFrame, responses: DataFrame) -> DataFrame:
    """Left lookup of songs in the stored responses: every song once, trackId null on a miss.

    Columns: song, artist, trackId.
    """
    links = latest_track_links(responses)
    return songs.select("song", "artist").join(links, ["song", "artist"], "left")


def song_dimension(enriched: DataFrame) -> DataFrame:
    """Number songs 1..N by artist, then song, in binary (code point) order.

    Columns: id, artist, song, trackId.
    """
    rows = enriched.select("artist", "song", "trackId")
    return sequence_ids(rows, ["artist", "song"], "id")


def resolve_song_ids(weekly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Weekly number ones joined to the dimension on exact artist and song; misses dropped.

    Keeps the weekly order columns when present. Columns: chart, date, songId, ...
    """
    dim = dimension.select(
        F.col("id").alias("songId"), F.col("artist").alias("_a"), F.col("song").alias("_s")
    )
    joined = weekly.join(
        dim, (weekly["artist"] == dim["_a"]) & (weekly["song"] == dim["_s"]), "inner"
    )
    keep = [c for c in weekly.columns if c not in ("song", "artist")]
    return joined.select(*keep, "songId")


def lost_number_one_weeks(weekly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Weekly number ones with no exact (artist, song) match in the dimension, null names included."""
    dim = dimension.select(F.col("artist").alias("_a"), F.col("song").alias("_s"))
    return weekly.join(
        dim, (weekly["artist"] == dim["_a"]) & (weekly["song"] == dim["_s"]), "left_anti"
    )


def number_one_facts(resolved: DataFrame) -> DataFrame:
    """Number resolved weeks 1..M in order of week folder, chart, path; dropped weeks leave no gap.

    Columns: id, chart, date, songId.
    """
    rows = resolved.select("chart", "date", "songId", "week", "source_file")
    numbered = sequence_ids(rows, DOCUMENT_ORDER, "id")
    return numbered.select("id", "chart", "date", "songId")


def number_one_statistics(weekly: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row of mart counts: weeks, distinct songs, track matches and two ratios.

    `enriched` has one row per distinct song with its trackId. The ratios are
    unrounded and null when there are no songs.
    """
    weeks = weekly.agg(F.count(F.lit(1))).scalar()
    songs = enriched.agg(
        F.count(F.lit(1)).alias("total_unique_songs"),
        F.count_if(F.col("trackId").isNotNull() & (F.col("trackId") != "")).alias("track_matches"),
    )
    return songs.select(
        weeks.alias("total_chart_weeks"),
        "total_unique_songs",
        "track_matches",
        F.try_divide(F.col("track_matches") * F.lit(100.0), F.col("total_unique_songs")).alias(
            "match_pct"
        ),
        F.try_divide(weeks.cast("double"), F.col("total_unique_songs")).alias("avg_weeks_per_song"),
    )


def number_one_history(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every fact with its song; facts whose song row is missing keep null names.

    Columns: chart, date, artist, song, trackId.
    """
    dim = dimension.select(F.col("id").alias("_id"), "artist", "song", "trackId")
    return facts.join(dim, facts["songId"] == dim["_id"], "left").select(
        "chart", "date", "artist", "song", "trackId"
    )


def number_one_on_date(facts: DataFrame, dimension: DataFrame, day: str = "1977-06-22") -> DataFrame:
    """Facts whose week [D, D + 6 days] holds the given day, with their songs.

    Dates are text, padded or not, that begins with the year; a range of years
    reaches the scan and leaves few rows to parse.
    Columns: chart, date, artist, song, trackId.
    """
    d = parse_strict_day(F.col("date"))
    target = F.to_date(F.lit(day))
    first_year, last_year = (F.substring(c.cast("string"), 1, 4) for c in (F.date_sub(target, 6), target))
    in_years = F.col("date").between(first_year, F.concat(last_year, F.lit("-~")))
    covering = facts.where(in_years & (d <= target) & (target <= F.date_add(d, 6)))
    return number_one_history(covering, dimension)


def number_one_on_lookup_days(
    lookups: DataFrame, facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Answer a table of requested days: each chart week covering each valid day.

    A day D' is covered by a fact of the same chart dated D when
    D <= D' <= D + 6. Each fact is expanded to the seven days that it covers
    (lookups, which can be far more, are not), turning the interval test into an equi-join on
    (chart, day) that Spark can hash-partition; no range or cartesian join
    is planned. Invalid day texts give no row.
    Columns: lookup_id, chart, day, date, artist, song, trackId.
    """
    days = lookups.select(
        "lookup_id", "chart", parse_strict_day(F.col("day")).alias("day")
    ).where(F.col("day").isNotNull())
    dated = facts.select("chart", "date", "songId", parse_strict_day(F.col("date")).alias("_first")).where(
        F.col("_first").isNotNull()
    )
    covered = dated.select(
        F.col("chart").alias("_chart"),
        "date",
        "songId",
        F.explode(F.sequence(F.col("_first"), F.date_add("_first", 6))).alias("_day"),
    )
    matched = days.join(
        covered, (days["chart"] == covered["_chart"]) & (days["day"] == covered["_day"])
    ).select("lookup_id", "chart", "day", "date", "songId")
    dim = dimension.select(F.col("id").alias("_id"), "artist", "song", "trackId")
    return matched.join(dim, matched["songId"] == dim["_id"], "left").select(
        "lookup_id", "chart", "day", "date", "artist", "song", "trackId"
    )


def number_one_streaks(weekly: DataFrame) -> DataFrame:
    """Runs of consecutive chart weeks at number one, per chart and song.

    `weekly` holds weekly number ones (chart, date, song, artist). Weeks with
    a real date count; a run is a stretch of weeks seven days apart with the
    same song and artist (exact names) at number one. Runs are found with the
    gaps-and-islands method over one song's weeks on one chart, a group
    bounded by the calendar. Columns: chart, song, artist, weeks, first_week,
    last_week.
    """
    days = (
        weekly.select("chart", "song", "artist", parse_strict_day(F.col("date")).alias("_day"))
        .where(F.col("_day").isNotNull())
        .distinct()
    )
    in_order = Window.partitionBy("chart", "song", "artist").orderBy("_day")
    island = F.date_sub(F.col("_day"), (F.row_number().over(in_order) * 7).cast("int"))
    return (
        days.withColumn("_island", island)
        .groupBy("chart", "song", "artist", "_island")
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            F.date_format(F.min("_day"), "yyyy-MM-dd").alias("first_week"),
            F.date_format(F.max("_day"), "yyyy-MM-dd").alias("last_week"),
        )
        .drop("_island")
    )
