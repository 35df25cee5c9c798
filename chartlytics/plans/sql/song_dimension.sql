-- The distinct number-one songs numbered 1..N by artist, then song, in code point order.
SELECT row_number() OVER (ORDER BY d.artist, d.song) AS id, d.artist, d.song, l.trackId
FROM first_number_ones d
LEFT JOIN track_links l ON d.song = l.song AND d.artist = l.artist
