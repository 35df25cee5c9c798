"""Ready-to-run queries and jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(chart_files, chart_pages, chart_archive, track_responses, artist_songs,
hot_ones, day_lookups) and returns a DataFrame. Jobs also write their outputs
under the session's shared checkpoint folder unless given an output folder.
"""
