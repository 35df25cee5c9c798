-- Per chart week: songs on the chart for the first time, songs back after an absence, and songs
-- of the chart's previous week in the data that are gone.
WITH weeks AS (
  SELECT DISTINCT chart, song, artist, try_strptime(chart_date, '%Y-%m-%d')::DATE AS day
  FROM entries_table
), calendar AS (
  SELECT chart, day, lag(day) OVER (PARTITION BY chart ORDER BY day) AS prev_day
  FROM (SELECT DISTINCT chart, day FROM weeks) d
), firsts AS (
  SELECT chart, song, artist, min(day) AS first_day FROM weeks GROUP BY chart, song, artist
), arrivals AS (
  SELECT w.chart, w.day,
    count(*) FILTER (WHERE f.first_day = w.day) AS debuts,
    count(*) FILTER (WHERE f.first_day < w.day AND p.song IS NULL) AS reentries
  FROM weeks w
  JOIN calendar c ON c.chart = w.chart AND c.day = w.day
  JOIN firsts f ON f.chart = w.chart AND f.song = w.song AND f.artist = w.artist
  LEFT JOIN weeks p ON p.chart = w.chart AND p.song = w.song AND p.artist = w.artist AND p.day = c.prev_day
  GROUP BY w.chart, w.day
), departures AS (
  SELECT c.chart, c.day, count(*) AS dropouts
  FROM calendar c
  JOIN weeks p ON p.chart = c.chart AND p.day = c.prev_day
  LEFT JOIN weeks w ON w.chart = c.chart AND w.day = c.day AND w.song = p.song AND w.artist = p.artist
  WHERE w.song IS NULL
  GROUP BY c.chart, c.day
)
SELECT a.chart, strftime(a.day, '%Y-%m-%d') AS date, a.debuts, a.reentries,
  coalesce(d.dropouts, 0) AS dropouts
FROM arrivals a
LEFT JOIN departures d ON d.chart = a.chart AND d.day = a.day
