-- Distinct number-one songs ignoring case and outer white space, first spelling kept.
SELECT song, artist, chart, date FROM first_number_ones
