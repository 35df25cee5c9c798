"""Writers for the entries table, chart documents, archive exports and the mart tables."""
