-- Upsert of landed documents into the stored archive: per chart and real document date (written
-- yyyy-MM-dd), the newest valid document (greatest landed_at, then path) replaces the stored rows;
-- other weeks keep the stored row with the greatest saved_at, then source_path. Entries keep
-- document order, names as delivered, ranks as lenient 32-bit integers.
WITH dated AS (
  SELECT chart, source_file, landed_at, content,
    CASE WHEN json_type(content, '$.date') = 'VARCHAR'
              AND regexp_full_match(content ->> '$.date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(content ->> '$.date', '%Y-%m-%d')::DATE END AS day
  FROM landed_documents
  WHERE valid
), incoming AS (
  SELECT chart, strftime(day, '%Y-%m-%d') AS date,
    list_transform(
      coalesce(json_extract(content, '$.data[*]'), []),
      lambda e: {
        'song': CASE json_type(e, '$.song') WHEN 'VARCHAR' THEN e ->> '$.song' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.song')::VARCHAR END,
        'artist': CASE json_type(e, '$.artist') WHEN 'VARCHAR' THEN e ->> '$.artist' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.artist')::VARCHAR END,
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
    ) AS data,
    source_file AS source_path, landed_at AS ts, 1 AS incoming
  FROM dated
  WHERE day IS NOT NULL AND year(day) >= 1
), candidates AS (
  SELECT chart, date, data, source_path, ts, incoming FROM incoming
  UNION ALL
  SELECT chart, date, data, source_path, saved_at AS ts, 0 AS incoming FROM chart_archive
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY chart, date ORDER BY incoming DESC, ts DESC, source_path DESC) AS r
  FROM candidates
)
SELECT chart, date, data, source_path
FROM ranked
WHERE r = 1
