-- Facts whose week [D, D + 6 days] holds 1977-06-22, with their songs.
SELECT h.chart, h.date, s.artist, s.song, s.trackId
FROM hot_ones h
LEFT JOIN artist_songs s ON h.songId = s.id
WHERE regexp_full_match(h.date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND try_strptime(h.date, '%Y-%m-%d')::DATE <= DATE '1977-06-22'
  AND DATE '1977-06-22' <= try_strptime(h.date, '%Y-%m-%d')::DATE + INTERVAL 6 DAY
