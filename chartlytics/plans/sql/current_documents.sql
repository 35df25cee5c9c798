-- The current capture of each chart week: per chart and date folder, the valid document with the
-- greatest landed_at, then the greatest path.
SELECT chart, source_file, week, landed_at, content
FROM (
  SELECT *, row_number() OVER (PARTITION BY chart, week ORDER BY landed_at DESC, source_file DESC) AS capture
  FROM landed_documents
  WHERE valid
) d
WHERE capture = 1
