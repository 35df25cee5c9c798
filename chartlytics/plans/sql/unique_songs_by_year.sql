-- Distinct (song, artist) pairs per year.
SELECT year, count(*) AS unique_songs
FROM (SELECT DISTINCT year, song, artist FROM entries_table WHERE year IS NOT NULL) s
GROUP BY year
ORDER BY year
