"""Artists who made tracks together, and the groups that such tracks connect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.operators.components import linked_groups


def artist_collaboration_groups(tracks: DataFrame) -> DataFrame:
    """One row per artist of the catalog's tracks, with the group that joint tracks connect it to.

    `tracks` has `artists`, the names on each track; null and empty names are
    left out. collaborators counts the other artists that share a track with
    this one. A group holds all artists in reach through a chain of joint
    tracks of any length; group_name is its least name (code points) and
    group_size its number of artists.
    Columns: artist, group_name, group_size, collaborators.
    """
    named = F.filter("artists", lambda name: name.isNotNull() & (name != ""))
    credits = tracks.select(F.array_sort(F.array_distinct(named)).alias("names")).where(F.size("names") > 0).distinct()
    members = credits.select(F.explode("names").alias("artist"), "names")
    counted = (
        members.select("artist", F.explode("names").alias("other"))
        .distinct()
        .groupBy("artist")
        .agg((F.count(F.lit(1)) - 1).alias("collaborators"))  # an artist is always among its own names
    )
    # Linking all names of a track to its first is enough to connect them.
    groups = linked_groups(members.select(F.col("names")[0].alias("first"), "artist"))
    named_groups = counted.join(groups, counted["artist"] == groups["name"], "left").select(
        "artist", F.coalesce("group_name", "artist").alias("group_name"), "collaborators"
    )
    sizes = named_groups.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    return named_groups.join(sizes, "group_name").select("artist", "group_name", "group_size", "collaborators")
