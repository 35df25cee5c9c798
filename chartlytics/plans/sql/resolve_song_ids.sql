-- Weekly number ones with the dimension id of their exact (artist, song); misses dropped.
SELECT w.chart, w.date, s.id AS songId
FROM number_one_weeks w
JOIN song_dimension s ON w.artist = s.artist AND w.song = s.song
