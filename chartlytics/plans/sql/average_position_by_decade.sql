-- Mean rank per decade over rows with a year and a non-zero rank.
SELECT CAST(year - year % 10 AS INTEGER) AS decade, avg(this_week) AS avg_position
FROM entries_table
WHERE year IS NOT NULL AND this_week <> 0
GROUP BY 1
ORDER BY 1
