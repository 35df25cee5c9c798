-- The four ranks of every raw record as lenient 32-bit integers: JSON integers stay, fractions are
-- cut toward zero, booleans give 1/0, strings of an optional sign and digits (white space around
-- them allowed) give that integer; anything else, or a value outside 32 bits, gives null.
WITH items AS (
  SELECT
    source_file,
    unnest(json_extract(content, '$.data[*]')) AS e,
    unnest(generate_series(0, coalesce(json_array_length(content, '$.data'), 0)::BIGINT - 1)) AS pos
  FROM landed_documents
  WHERE valid
)
SELECT
  source_file,
  CAST(pos AS INTEGER) AS pos,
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
