"""Who stands behind a joint credit, and how often each artist charts as lead and as guest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands between the lead and each guest, and between artists who may share a piece; in any case.
GUEST_SEPARATORS = r"(?i) featuring | feat\. "
JOINT_SEPARATORS = r"(?i), | & | and | x | with "


def credit_totals(entries: DataFrame) -> DataFrame:
    """One row per artist text, here called credit, with its number of entries and of distinct songs.

    Rows without an artist are left out.
    """
    songs = entries.where(F.col("artist").isNotNull()).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("entries"))
    return songs.groupBy(F.col("artist").alias("credit")).agg(
        F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("songs")
    )


def credit_roles(credits: DataFrame) -> DataFrame:
    """The single artists behind each distinct `credit`, and whether each leads (`is_lead`) or is only a guest.

    The text before the first ' Featuring ' or ' Feat. ' leads. A piece with
    further separators, such as ' & ', is cut at all of them only if each part
    is a credit of its own; so the name of a duo that charts only together
    stays whole. Empty names give no artist.
    """
    pieces = credits.select("credit", F.posexplode(F.split("credit", GUEST_SEPARATORS)).alias("place", "piece"))
    pieces = pieces.withColumn("parts", F.split("piece", JOINT_SEPARATORS))
    joint = pieces.where(F.size("parts") > 1).select("piece", "parts").distinct()
    whole = (
        joint.select("piece", F.explode("parts").alias("part"))
        .join(credits.select(F.col("credit").alias("part")), "part", "left_anti")
        .select("piece", F.lit(True).alias("whole"))
        .distinct()
    )
    artists = F.when(F.col("whole"), F.array("piece")).otherwise(F.col("parts"))
    return (
        pieces.join(whole, "piece", "left")
        .select("credit", F.explode(artists).alias("artist"), "place")
        .where("artist <> ''")
        .groupBy("credit", "artist")
        .agg((F.min("place") == 0).alias("is_lead"))
    )


def artist_credits(credits: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per single artist: lead_entries, guest_entries and songs, from the results of the two steps above.

    songs counts distinct pairs of song and credit.
    """
    as_role = (F.sum(F.when(lead, F.col("entries")).otherwise(0)) for lead in (F.col("is_lead"), ~F.col("is_lead")))
    lead_entries, guest_entries = as_role
    return (
        roles.join(credits, "credit")
        .groupBy("artist")
        .agg(lead_entries.alias("lead_entries"), guest_entries.alias("guest_entries"), F.sum("songs").alias("songs"))
    )
