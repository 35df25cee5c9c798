"""Loading test tables as Python rows for the brute-force oracles."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
