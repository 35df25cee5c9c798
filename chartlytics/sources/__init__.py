"""Readers for landed chart files, archive exports, pages and stored responses."""
