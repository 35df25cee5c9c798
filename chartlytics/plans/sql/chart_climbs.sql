-- Every one-week climb: last_week - this_week where both are non-zero and the jump is positive.
SELECT last_week - this_week AS jump, song, artist, chart, chart_date
FROM entries_table
WHERE last_week IS NOT NULL AND last_week <> 0 AND this_week <> 0 AND last_week - this_week > 0
