-- Every landed file whose name ends in '.json', whole, with its path.
SELECT path AS source_file, chart, content
FROM chart_files
WHERE path LIKE '%.json'
