-- Each valid requested day with every fact of the same chart whose week [D, D + 6 days] holds it.
WITH days AS (
  SELECT lookup_id, chart,
    CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(day, '%Y-%m-%d')::DATE END AS day
  FROM day_lookups
), facts AS (
  SELECT chart, date, songId,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
  FROM hot_ones
)
SELECT l.lookup_id, l.chart, l.day, f.date, s.artist, s.song, s.trackId
FROM days l
JOIN facts f ON f.chart = l.chart AND f.d <= l.day AND l.day <= f.d + INTERVAL 6 DAY
LEFT JOIN artist_songs s ON f.songId = s.id
WHERE l.day IS NOT NULL AND year(l.day) >= 1
