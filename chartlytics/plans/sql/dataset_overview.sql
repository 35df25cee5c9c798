-- One-row overview: rows, least and greatest date text, distinct songs and artists, rank-1 rows.
SELECT
  count(*) AS total_records,
  min(chart_date) AS earliest,
  max(chart_date) AS latest,
  (SELECT count(*) FROM (SELECT DISTINCT song, artist FROM entries_table) s) AS unique_songs,
  count(DISTINCT artist) AS unique_artists,
  count(*) FILTER (WHERE this_week = 1) AS number_one_rows
FROM entries_table
