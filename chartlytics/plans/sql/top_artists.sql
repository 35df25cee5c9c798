-- The ten artists with the most chart rows; ties by artist.
SELECT artist, count(*) AS appearances
FROM entries_table
GROUP BY artist
ORDER BY appearances DESC, artist
LIMIT 10
