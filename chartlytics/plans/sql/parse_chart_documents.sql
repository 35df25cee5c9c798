-- One row per valid landed document: its date when a JSON string, and the length of data.
SELECT
  source_file,
  chart,
  CASE WHEN json_type(content, '$.date') = 'VARCHAR' THEN content ->> '$.date' END AS date,
  CAST(coalesce(json_array_length(content, '$.data'), 0) AS INTEGER) AS n_entries
FROM landed_documents
WHERE valid
