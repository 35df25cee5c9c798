-- The fifteen artists with the most weeks at number one; ties by artist.
SELECT artist, count(*) AS number_one_hits
FROM entries_table
WHERE this_week = 1
GROUP BY artist
ORDER BY number_one_hits DESC, artist
LIMIT 15
