-- Every entry at rank 1.
SELECT * FROM entries_table WHERE this_week = 1
