-- Per year, entries with no last week that are debuts (week 1) or re-entries (beyond week 1).
SELECT year,
  count(*) FILTER (WHERE weeks_on_chart = 1) AS debuts,
  count(*) FILTER (WHERE weeks_on_chart > 1) AS reentries
FROM entries_table
WHERE last_week IS NULL AND year IS NOT NULL
GROUP BY year
ORDER BY year
