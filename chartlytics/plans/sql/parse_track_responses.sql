-- The first hit of each stored response with status 200 whose body is a JSON object holding a
-- non-empty tracks.items array, as a catalog row; a missing field gives null.
WITH hits AS (
  SELECT response_id, song, artist, requested_at, json_extract(body, '$.tracks.items[0]') AS item
  FROM track_responses
  WHERE status = 200
    AND coalesce(CASE WHEN json_valid(body) THEN
          json_type(body) = 'OBJECT'
          AND json_type(body, '$.tracks.items') = 'ARRAY'
          AND json_array_length(body, '$.tracks.items') > 0
        END, FALSE)
)
SELECT
  response_id, song, artist, requested_at,
  item ->> '$.external_urls.spotify' AS trackId,
  item ->> '$.id' AS track_ref,
  item ->> '$.name' AS name,
  CASE WHEN json_type(item, '$.artists') = 'ARRAY'
       THEN list_transform(json_extract(item, '$.artists[*]'), lambda a: a ->> '$.name') END AS artists,
  item ->> '$.album.name' AS album,
  item ->> '$.album.release_date' AS release_date,
  TRY_CAST(item ->> '$.popularity' AS INTEGER) AS popularity
FROM hits
