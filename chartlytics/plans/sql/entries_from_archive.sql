-- The entries table rebuilt from the stored archive: every stored row, duplicates included.
WITH items AS (
  SELECT chart, source_path AS source_file, date AS chart_date,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day,
    unnest(data) AS e
  FROM chart_archive
)
SELECT chart, source_file, chart_date,
  CASE WHEN e.song IS NULL OR e.song = '' THEN 'Unknown'
       ELSE trim(e.song, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS song,
  CASE WHEN e.artist IS NULL OR e.artist = '' THEN 'Unknown'
       ELSE trim(e.artist, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS artist,
  e.this_week AS this_week, e.last_week AS last_week,
  e.peak_position AS peak_position, e.weeks_on_chart AS weeks_on_chart,
  CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month
FROM items
WHERE day IS NOT NULL AND year(day) >= 1 AND e.this_week IS NOT NULL
