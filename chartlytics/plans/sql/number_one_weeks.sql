-- The first entry of each current document whose this_week is a JSON number equal to 1 or true
-- (text '1' does not count), with names as delivered and the document's order keys.
WITH firsts AS (
  SELECT chart, week, source_file,
    CASE json_type(content, '$.date') WHEN 'VARCHAR' THEN content ->> '$.date' WHEN 'NULL' THEN NULL
      ELSE json_extract(content, '$.date')::VARCHAR END AS date,
    list_filter(
      json_extract(content, '$.data[*]'),
      lambda x: (json_type(x, '$.this_week') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND TRY_CAST(json_extract(x, '$.this_week') AS DOUBLE) = 1)
             OR (json_type(x, '$.this_week') = 'BOOLEAN' AND TRY_CAST(json_extract(x, '$.this_week') AS BOOLEAN))
    )[1] AS e
  FROM current_documents
)
SELECT chart, date,
  CASE json_type(e, '$.song') WHEN 'VARCHAR' THEN e ->> '$.song' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.song')::VARCHAR END AS song,
  CASE json_type(e, '$.artist') WHEN 'VARCHAR' THEN e ->> '$.artist' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.artist')::VARCHAR END AS artist,
  week, source_file
FROM firsts
WHERE e IS NOT NULL
