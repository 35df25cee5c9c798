-- Entries with their decade (year minus year mod 10).
SELECT *, CAST(year - year % 10 AS INTEGER) AS decade FROM entries_table
