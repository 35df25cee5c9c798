-- Clean entries of every capture, keeping rows with a rank and a parsed date.
SELECT chart, source_file, chart_date, song, artist, this_week, last_week, peak_position, weeks_on_chart, year, month
FROM chart_entries
