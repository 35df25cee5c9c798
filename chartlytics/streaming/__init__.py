"""Structured Streaming over landed chart files.

Each stream reads landed file records as they arrive and, per micro-batch,
appends the batch's newest capture of every chart week to a capture log: one
Parquet folder per epoch, overwritten when an epoch is retried. Current state
(archive, number ones, artist counts) is the newest capture per key across
the log, so a restart, a retried batch or a repeated file cannot count twice,
and a late correction to an old week is applied whenever it lands.
"""
