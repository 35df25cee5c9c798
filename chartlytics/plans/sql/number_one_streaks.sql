-- Runs of consecutive chart weeks (seven days apart) at number one, per chart and exact song.
WITH days AS (
  SELECT DISTINCT chart, song, artist,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
  FROM number_one_weeks
), islands AS (
  SELECT *, day - CAST(7 * row_number() OVER (PARTITION BY chart, song, artist ORDER BY day) AS INTEGER) AS island
  FROM days
  WHERE day IS NOT NULL AND year(day) >= 1
)
SELECT chart, song, artist, count(*) AS weeks,
  strftime(min(day), '%Y-%m-%d') AS first_week, strftime(max(day), '%Y-%m-%d') AS last_week
FROM islands
GROUP BY chart, song, artist, island
