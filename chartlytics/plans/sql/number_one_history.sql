-- Every stored number-one fact with its song; facts whose song row is missing keep null names.
SELECT h.chart, h.date, s.artist, s.song, s.trackId
FROM hot_ones h
LEFT JOIN artist_songs s ON h.songId = s.id
