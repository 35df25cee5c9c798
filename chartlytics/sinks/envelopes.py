"""The two number-one exports: weekly number ones and distinct number ones, as envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartlytics.sinks.files import write_envelope

NUMBER_ONES_DESCRIPTION = "Number-one song of each chart week, in chart-week order"
DISTINCT_DESCRIPTION = (
    "Distinct number-one songs, first spelling kept, with track links where found"
)
NUMBER_ONES_ENVELOPE = (
    "total_entries bigint, description string, "
    "data array<struct<chart:string,date:string,song:string,artist:string>>"
)
DISTINCT_ENVELOPE = (
    "total_unique_songs bigint, total_chart_weeks bigint, spotify_matches bigint, "
    "description string, data array<struct<song:string,artist:string,trackId:string>>"
)
# Rows are exported in the order their documents landed in the archive: week, chart, path.
ORDER = ["week", "chart", "source_file"]


def export_number_ones(weekly: DataFrame, total: int, out: str) -> None:
    """Write weekly number ones (with their order keys) as {total_entries, description, data}."""
    write_envelope(
        weekly,
        ORDER,
        out,
        {"total_entries": total, "description": NUMBER_ONES_DESCRIPTION},
        ["chart", "date", "song", "artist"],
    )


def export_distinct_number_ones(linked: DataFrame, stats, out: str) -> None:
    """Write distinct songs with their track links and the mart counts.

    `linked` has song, artist, trackId and the order keys of each song's
    first week; `stats` is a number_one_statistics row.
    """
    write_envelope(
        linked,
        ORDER,
        out,
        {
            "total_unique_songs": stats["total_unique_songs"],
            "total_chart_weeks": stats["total_chart_weeks"],
            "spotify_matches": stats["track_matches"],
            "description": DISTINCT_DESCRIPTION,
        },
        ["song", "artist", "trackId"],
    )
