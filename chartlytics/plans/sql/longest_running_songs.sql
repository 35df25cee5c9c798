-- The ten songs with the greatest reported weeks on chart, nulls last; ties by song, artist.
SELECT song, artist, max(weeks_on_chart) AS max_weeks_on_chart
FROM entries_table
GROUP BY song, artist
ORDER BY max_weeks_on_chart DESC NULLS LAST, song, artist
LIMIT 10
