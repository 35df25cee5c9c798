-- The first twenty entries by chart_date, this_week, chart, source_file, song, artist.
SELECT * FROM entries_table
ORDER BY chart_date, this_week, chart, source_file, song, artist
LIMIT 20
