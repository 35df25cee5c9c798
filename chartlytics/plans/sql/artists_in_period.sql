-- Distinct artists with an entry in 1960..1969.
SELECT DISTINCT artist FROM entries_table WHERE year BETWEEN 1960 AND 1969
