"""DataFrame-to-DataFrame operators over chart documents and entries."""
