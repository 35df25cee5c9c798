-- Artists with entries in both 1960..1969 and 2000..2009, ascending.
SELECT artist FROM (
  SELECT artist FROM entries_table WHERE year BETWEEN 1960 AND 1969
  INTERSECT
  SELECT artist FROM entries_table WHERE year BETWEEN 2000 AND 2009
) a
ORDER BY artist
