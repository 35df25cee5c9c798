-- Files read (all '.json' files), raw records parsed (entries of valid documents) and records
-- kept after cleaning (entries of every capture with a rank and a real date).
SELECT
  (SELECT count(*) FROM landed_documents) AS files,
  (SELECT coalesce(sum(coalesce(json_array_length(content, '$.data'), 0)), 0)::BIGINT
     FROM landed_documents WHERE valid) AS parsed_records,
  (SELECT count(*) FROM chart_entries) AS cleaned_records
