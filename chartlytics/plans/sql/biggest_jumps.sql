-- The ten largest climbs; ties by chart_date, song, artist, chart.
SELECT last_week - this_week AS jump, song, artist, chart, chart_date
FROM entries_table
WHERE last_week IS NOT NULL AND last_week <> 0 AND this_week <> 0 AND last_week - this_week > 0
ORDER BY jump DESC, chart_date, song, artist, chart
LIMIT 10
