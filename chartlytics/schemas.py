"""Schemas shared by the chart operators."""

from pyspark.sql import types as T

# One chart entry as stored in an archive document.
ENTRY = T.StructType(
    [
        T.StructField("song", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("this_week", T.IntegerType()),
        T.StructField("last_week", T.IntegerType()),
        T.StructField("peak_position", T.IntegerType()),
        T.StructField("weeks_on_chart", T.IntegerType()),
    ]
)
ENTRY_FIELDS = [f.name for f in ENTRY.fields]
RANK_FIELDS = ["this_week", "last_week", "peak_position", "weeks_on_chart"]
NAME_FIELDS = ["song", "artist"]

ENTRIES_ARRAY = T.ArrayType(ENTRY)

# A chart document: one chart week with its entries in rank order.
DOCUMENT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("data", ENTRIES_ARRAY),
    ]
)

# DDL forms, for readers that take a schema string.
ENTRY_DDL = (
    "struct<song:string,artist:string,this_week:int,last_week:int,"
    "peak_position:int,weeks_on_chart:int>"
)
DOCUMENT_DDL = f"date string, data array<{ENTRY_DDL}>"

# The clean entries table, in column order.
ENTRIES_COLUMNS = [
    "chart",
    "source_file",
    "chart_date",
    "song",
    "artist",
    "this_week",
    "last_week",
    "peak_position",
    "weeks_on_chart",
    "year",
    "month",
]

ENTRIES = T.StructType(
    [
        T.StructField("chart", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("chart_date", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("this_week", T.IntegerType()),
        T.StructField("last_week", T.IntegerType()),
        T.StructField("peak_position", T.IntegerType()),
        T.StructField("weeks_on_chart", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

# A landed file record: one row per file that arrived in the landing area.
CHART_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("chart", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

# The stored archive: one row per chart week as saved.
CHART_ARCHIVE = T.StructType(
    [
        T.StructField("chart", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("data", ENTRIES_ARRAY),
        T.StructField("source_path", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

# Song dimension and number-one fact of the number-one star schema.
SONG_DIMENSION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("artist", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("trackId", T.StringType()),
    ]
)
NUMBER_ONE_FACT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("chart", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("songId", T.LongType()),
    ]
)
