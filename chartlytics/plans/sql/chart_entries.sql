-- Clean entries of every valid capture: one row per entry with a readable rank and a real date.
-- capture is 1 for the current capture of its chart week (per chart and date folder, greatest
-- landed_at then path). Names are defaulted to 'Unknown' when null or empty, else stripped of
-- Unicode white space (the characters Python's str.strip removes); ranks are lenient 32-bit
-- integers (JSON integers, fractions cut toward zero, booleans as 1/0, digit strings).
WITH docs AS (
  SELECT *,
    CASE json_type(content, '$.date')
      WHEN 'VARCHAR' THEN content ->> '$.date'
      WHEN 'NULL' THEN NULL
      ELSE coalesce(json_extract(content, '$.date')::VARCHAR, '')
    END AS chart_date,
    row_number() OVER (PARTITION BY chart, week ORDER BY landed_at DESC, source_file DESC) AS capture
  FROM landed_documents
  WHERE valid
), dated AS (
  SELECT chart, source_file, chart_date, content, capture,
    CASE WHEN regexp_full_match(chart_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(chart_date, '%Y-%m-%d')::DATE END AS day
  FROM docs
), items AS (
  SELECT chart, source_file, chart_date, day, capture,
    unnest(json_extract(content, '$.data[*]')) AS e
  FROM dated
  WHERE day IS NOT NULL AND year(day) >= 1
), typed AS (
  SELECT chart, source_file, chart_date, day, capture,
    CASE json_type(e, '$.song') WHEN 'VARCHAR' THEN e ->> '$.song' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.song')::VARCHAR END AS song,
    CASE json_type(e, '$.artist') WHEN 'VARCHAR' THEN e ->> '$.artist' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.artist')::VARCHAR END AS artist,
    CASE json_type(e, '$.this_week')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$.this_week')::BIGINT AS INTEGER)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$.this_week')::UBIGINT AS INTEGER)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(json_extract(e, '$.this_week')::DOUBLE) AS INTEGER)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract(e, '$.this_week')::BOOLEAN THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(e ->> '$.this_week', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(e ->> '$.this_week', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
    END AS this_week,
    CASE json_type(e, '$.last_week')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$.last_week')::BIGINT AS INTEGER)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$.last_week')::UBIGINT AS INTEGER)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(json_extract(e, '$.last_week')::DOUBLE) AS INTEGER)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract(e, '$.last_week')::BOOLEAN THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(e ->> '$.last_week', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(e ->> '$.last_week', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
    END AS last_week,
    CASE json_type(e, '$.peak_position')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$.peak_position')::BIGINT AS INTEGER)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$.peak_position')::UBIGINT AS INTEGER)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(json_extract(e, '$.peak_position')::DOUBLE) AS INTEGER)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract(e, '$.peak_position')::BOOLEAN THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(e ->> '$.peak_position', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(e ->> '$.peak_position', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
    END AS peak_position,
    CASE json_type(e, '$.weeks_on_chart')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$.weeks_on_chart')::BIGINT AS INTEGER)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$.weeks_on_chart')::UBIGINT AS INTEGER)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(json_extract(e, '$.weeks_on_chart')::DOUBLE) AS INTEGER)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract(e, '$.weeks_on_chart')::BOOLEAN THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(e ->> '$.weeks_on_chart', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(e ->> '$.weeks_on_chart', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
    END AS weeks_on_chart
  FROM items
)
SELECT chart, source_file, chart_date,
  CASE WHEN song IS NULL OR song = '' THEN 'Unknown'
       ELSE trim(song, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS song,
  CASE WHEN artist IS NULL OR artist = '' THEN 'Unknown'
       ELSE trim(artist, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS artist,
  this_week, last_week, peak_position, weeks_on_chart,
  CAST(year(day) AS INTEGER) AS year,
  CAST(month(day) AS INTEGER) AS month,
  capture
FROM typed
WHERE this_week IS NOT NULL
