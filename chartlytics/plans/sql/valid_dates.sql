-- The date index: distinct (chart, date) over stored weeks and the real dates of valid landed
-- documents, written yyyy-MM-dd.
WITH landed_days AS (
  SELECT chart,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(date_text, '%Y-%m-%d')::DATE END AS day
  FROM (
    SELECT chart, CASE WHEN json_type(content, '$.date') = 'VARCHAR' THEN content ->> '$.date' END AS date_text
    FROM landed_documents
    WHERE valid
  ) d
)
SELECT DISTINCT chart, date FROM (
  SELECT chart, date FROM chart_archive
  UNION ALL
  SELECT chart, strftime(day, '%Y-%m-%d') AS date FROM landed_days WHERE day IS NOT NULL AND year(day) >= 1
) u
