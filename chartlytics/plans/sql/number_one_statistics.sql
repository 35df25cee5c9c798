-- Mart counts: weeks, distinct songs, track matches, and two unrounded ratios (null with no songs).
WITH counts AS (
  SELECT
    (SELECT count(*) FROM number_one_weeks) AS weeks,
    (SELECT count(*) FROM first_number_ones) AS songs,
    (SELECT count(*) FROM first_number_ones d
       JOIN track_links l ON d.song = l.song AND d.artist = l.artist
      WHERE l.trackId IS NOT NULL AND l.trackId <> '') AS matches
)
SELECT weeks AS total_chart_weeks, songs AS total_unique_songs, matches AS track_matches,
  CASE WHEN songs > 0 THEN 100.0 * matches / songs END::DOUBLE AS match_pct,
  CASE WHEN songs > 0 THEN weeks / songs END::DOUBLE AS avg_weeks_per_song
FROM counts
