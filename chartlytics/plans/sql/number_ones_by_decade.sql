-- Weeks at number one per decade, ascending.
SELECT CAST(year - year % 10 AS INTEGER) AS decade, count(*) AS number_one_hits
FROM entries_table
WHERE this_week = 1
GROUP BY 1
ORDER BY 1
