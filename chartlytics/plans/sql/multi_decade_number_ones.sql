-- Songs at number one in two or more decades, with the ascending list of decades.
SELECT song, artist, list_sort(list(DISTINCT CAST(year - year % 10 AS INTEGER))) AS decades
FROM entries_table
WHERE this_week = 1
GROUP BY song, artist
HAVING count(DISTINCT year - year % 10) >= 2
