-- The number-one entry of each current chart document, names as delivered.
SELECT chart, date, song, artist FROM number_one_weeks
