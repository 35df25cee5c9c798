-- Per chart, the stored row with the greatest date, then saved_at, then source_path.
SELECT chart, date, data
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY chart ORDER BY date DESC, saved_at DESC, source_path DESC) AS r
  FROM chart_archive
) a
WHERE r = 1
