-- Chart weeks (chart and date folder) captured by more than one valid document: the number of
-- captures, the number of different entry lists they carry (names as delivered, ranks as lenient
-- integers, extra fields ignored), and the first and last landing times.
WITH versions AS (
  SELECT chart, week, landed_at,
    list_transform(
      coalesce(json_extract(content, '$.data[*]'), []),
      lambda e: {
        's': CASE json_type(e, '$.song') WHEN 'VARCHAR' THEN e ->> '$.song' WHEN 'NULL' THEN NULL ELSE coalesce(json_extract(e, '$.song')::VARCHAR, '') END,
        'a': CASE json_type(e, '$.artist') WHEN 'VARCHAR' THEN e ->> '$.artist' WHEN 'NULL' THEN NULL ELSE coalesce(json_extract(e, '$.artist')::VARCHAR, '') END,
        'this_week': CASE json_type(e, '$.this_week')
          WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$.this_week')::BIGINT AS INTEGER)
          WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$.this_week')::UBIGINT AS INTEGER)
          WHEN 'DOUBLE' THEN TRY_CAST(trunc(json_extract(e, '$.this_week')::DOUBLE) AS INTEGER)
          WHEN 'BOOLEAN' THEN CASE WHEN json_extract(e, '$.this_week')::BOOLEAN THEN 1 ELSE 0 END
          WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(e ->> '$.this_week', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(e ->> '$.this_week', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
        END,
        'last_week': CASE json_type(e, '$.last_week')
          WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$.last_week')::BIGINT AS INTEGER)
          WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$.last_week')::UBIGINT AS INTEGER)
          WHEN 'DOUBLE' THEN TRY_CAST(trunc(json_extract(e, '$.last_week')::DOUBLE) AS INTEGER)
          WHEN 'BOOLEAN' THEN CASE WHEN json_extract(e, '$.last_week')::BOOLEAN THEN 1 ELSE 0 END
          WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(e ->> '$.last_week', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(e ->> '$.last_week', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
        END,
        'peak_position': CASE json_type(e, '$.peak_position')
          WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$.peak_position')::BIGINT AS INTEGER)
          WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$.peak_position')::UBIGINT AS INTEGER)
          WHEN 'DOUBLE' THEN TRY_CAST(trunc(json_extract(e, '$.peak_position')::DOUBLE) AS INTEGER)
          WHEN 'BOOLEAN' THEN CASE WHEN json_extract(e, '$.peak_position')::BOOLEAN THEN 1 ELSE 0 END
          WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(e ->> '$.peak_position', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(e ->> '$.peak_position', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
        END,
        'weeks_on_chart': CASE json_type(e, '$.weeks_on_chart')
          WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$.weeks_on_chart')::BIGINT AS INTEGER)
          WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$.weeks_on_chart')::UBIGINT AS INTEGER)
          WHEN 'DOUBLE' THEN TRY_CAST(trunc(json_extract(e, '$.weeks_on_chart')::DOUBLE) AS INTEGER)
          WHEN 'BOOLEAN' THEN CASE WHEN json_extract(e, '$.weeks_on_chart')::BOOLEAN THEN 1 ELSE 0 END
          WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(e ->> '$.weeks_on_chart', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(e ->> '$.weeks_on_chart', chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
        END
      }
    ) AS version
  FROM landed_documents
  WHERE valid
)
SELECT chart, week, count(*) AS captures, count(DISTINCT version) AS versions,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM versions
GROUP BY chart, week
HAVING count(*) > 1
