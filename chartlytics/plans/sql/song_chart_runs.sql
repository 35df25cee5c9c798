-- Each song's longest run of consecutive chart weeks (seven days apart) on each chart; ties keep
-- the earliest run.
WITH weeks AS (
  SELECT DISTINCT chart, song, artist, try_strptime(chart_date, '%Y-%m-%d')::DATE AS day
  FROM entries_table
), islands AS (
  SELECT *, day - CAST(7 * row_number() OVER (PARTITION BY chart, song, artist ORDER BY day) AS INTEGER) AS island
  FROM weeks
), runs AS (
  SELECT chart, song, artist, count(*) AS longest_run, min(day) AS run_start, max(day) AS run_end
  FROM islands
  GROUP BY chart, song, artist, island
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chart, song, artist ORDER BY longest_run DESC, run_start) AS r
  FROM runs
)
SELECT chart, song, artist, longest_run,
  strftime(run_start, '%Y-%m-%d') AS run_start, strftime(run_end, '%Y-%m-%d') AS run_end
FROM ranked
WHERE r = 1
