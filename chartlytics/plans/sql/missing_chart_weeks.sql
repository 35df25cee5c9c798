-- Every seventh day from each chart's first to its last chart week with no entries that week.
WITH present AS (
  SELECT DISTINCT chart, try_strptime(chart_date, '%Y-%m-%d')::DATE AS day
  FROM entries_table
), spans AS (
  SELECT chart, min(day) AS first_day, max(day) AS last_day FROM present GROUP BY chart
), expected AS (
  SELECT chart, unnest(generate_series(first_day, last_day, INTERVAL 7 DAY))::DATE AS day
  FROM spans
)
SELECT e.chart, strftime(e.day, '%Y-%m-%d') AS date
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.chart = e.chart AND p.day = e.day)
