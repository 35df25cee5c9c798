-- Resolved weekly number ones numbered 1..M by date folder, chart and path.
SELECT row_number() OVER (ORDER BY w.week, w.chart, w.source_file) AS id, w.chart, w.date, s.id AS songId
FROM number_one_weeks w
JOIN song_dimension s ON w.artist = s.artist AND w.song = s.song
