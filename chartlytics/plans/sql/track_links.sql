-- Per exact (song, artist) search key, the track link of the latest usable response (status 200,
-- a JSON object body with a tracks.items array; greatest requested_at, then response_id): the
-- first item's external_urls.spotify, null when items is empty.
WITH usable AS (
  SELECT song, artist, requested_at, response_id, body
  FROM track_responses
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN
      json_type(body) = 'OBJECT' AND json_type(body, '$.tracks.items') = 'ARRAY' END, FALSE)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY requested_at DESC, response_id DESC) AS r
  FROM usable
)
SELECT song, artist,
  body ->> '$.tracks.items[0].external_urls.spotify' AS trackId
FROM ranked
WHERE r = 1
