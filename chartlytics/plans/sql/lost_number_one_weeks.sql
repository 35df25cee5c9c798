-- Weekly number ones with no exact (artist, song) match in the dimension, null names included.
SELECT w.chart, w.date, w.song, w.artist
FROM number_one_weeks w
WHERE NOT EXISTS (SELECT 1 FROM song_dimension s WHERE s.artist = w.artist AND s.song = w.song)
