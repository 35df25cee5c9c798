-- Every distinct number-one song once, with the track link of its latest usable response.
SELECT d.song, d.artist, l.trackId
FROM first_number_ones d
LEFT JOIN track_links l ON d.song = l.song AND d.artist = l.artist
