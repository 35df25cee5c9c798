-- Landed '.json' files that hold no valid chart document.
SELECT source_file, chart, landed_at, length
FROM landed_documents
WHERE NOT valid
