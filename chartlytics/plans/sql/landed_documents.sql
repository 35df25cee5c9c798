-- Every '.json' landed file with its parsed document and whether it is a valid chart document:
-- exactly one JSON object whose data is missing or an array of JSON objects.
SELECT
  chart,
  path AS source_file,
  regexp_extract(path, '([^/]*)/[^/]*$', 1) AS week,
  landed_at,
  length,
  content,
  coalesce(
    CASE WHEN json_valid(content) THEN
      json_type(content) = 'OBJECT'
      AND (
        json_type(content, '$.data') IS NULL
        OR (
          json_type(content, '$.data') = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_extract(content, '$.data[*]'), lambda x: json_type(x) = 'OBJECT')), TRUE)
        )
      )
    END,
    FALSE
  ) AS valid
FROM chart_files
WHERE path LIKE '%.json'
