"""Reference SQL, in DuckDB's dialect, stating what queries return.

Each `sql/<name>.sql` computes the query of that name over the stored tables
registered as views under their table names. A file may read the relations
that other files define (landed_documents, flatten_entries, chart_entries, entries_table,
current_documents, number_one_weeks, first_number_ones, track_links,
song_dimension, number_one_facts); `statement(name)` returns the file with
every relation it reads defined as a common table expression, in dependency
order. The tests run each statement with DuckDB and compare it with the
Spark query of the same name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

RELATIONS = [
    "landed_documents",
    "flatten_entries",
    "chart_entries",
    "entries_table",
    "current_documents",
    "number_one_weeks",
    "first_number_ones",
    "track_links",
    "song_dimension",
    "number_one_facts",
]

QUERIES = [
    "scan_chart_files",
    "parse_chart_documents",
    "rejected_chart_files",
    "flatten_entries",
    "clean_names",
    "coerce_ranks",
    "derive_date_parts",
    "filter_valid_entries",
    "entries_table",
    "entries_from_archive",
    "ingest_counts",
    "chart_corrections",
    "number_one_rows",
    "with_decade",
    "artists_in_period",
    "cross_period_artists",
    "chart_climbs",
    "biggest_jumps",
    "dataset_overview",
    "top_artists",
    "longest_running_songs",
    "number_ones_by_decade",
    "multi_decade_number_ones",
    "top_number_one_artists",
    "unique_songs_by_year",
    "average_position_by_decade",
    "preview_entries",
    "debuts_and_reentries_by_year",
    "song_chart_runs",
    "missing_chart_weeks",
    "chart_turnover",
    "artist_credits_job",
    "weekly_number_ones",
    "distinct_number_ones",
    "parse_track_responses",
    "enrich_tracks",
    "track_enrichment_job",
    "song_dimension",
    "resolve_song_ids",
    "number_one_facts",
    "lost_number_one_weeks",
    "number_one_streaks",
    "number_one_statistics",
    "number_one_history",
    "number_one_on_date",
    "number_one_on_lookup_days",
    "valid_dates",
]

# Queries whose rows hold arrays of structs; their SQL is compared by the tests only.
NESTED_QUERIES = ["upsert_charts", "latest_chart"]


@cache
def text(name: str) -> str:
    """The SQL file `name`, without its leading comment lines."""
    raw = (files("chartlytics.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in raw.splitlines() if not line.startswith("--")).strip()


def _reads(sql: str) -> list[str]:
    return [r for r in RELATIONS if re.search(rf"\b{r}\b", sql)]


def _needed(name: str) -> list[str]:
    order: list[str] = []

    def visit(relation: str) -> None:
        for dep in _reads(text(relation)):
            if dep != relation and dep not in order:
                visit(dep)
        if relation not in order:
            order.append(relation)

    for dep in _reads(text(name)):
        if dep != name:
            visit(dep)
    return order


def statement(name: str) -> str:
    """The full SQL statement for query `name`."""
    body = text(name)
    ctes = [f"{r} AS (\n{text(r)}\n)" for r in _needed(name)]
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def statements() -> dict[str, str]:
    """Reference SQL for every query with flat rows."""
    return {name: statement(name) for name in QUERIES}
