-- The clean entries table: entries of the current capture of each chart week.
SELECT chart, source_file, chart_date, song, artist, this_week, last_week, peak_position, weeks_on_chart, year, month
FROM chart_entries
WHERE capture = 1
