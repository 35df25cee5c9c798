"""Stretches of a text that repeat the same words over and over, found by string synchronising sets.

A run of period q is a stretch whose words equal those q places further on.
Comparing every place with every later one would take the square of a text's
length. Instead, at scales of 4, 8, 16, ... words, hashes of the surroundings
select a few positions, so that equal surroundings always select alike. Two
selected positions with equal words after them propose their distance as a
period; hashes of power-of-two stretches then tell how far it holds. Stretches
with a much shorter period than the scale select nothing. They are runs of the
scales before, or, for the shortest periods, found by comparing neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chartlytics.llm.words import Words, mix, slices

_FIRST_SCALE = 4
_NEVER = np.uint64(2**64 - 1)
_RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])

#: What collapse_runs adds, in order.
ADDED = T.StructType([T.StructField("runs", T.ArrayType(_RUN, False)), T.StructField("collapsed", T.StringType())])


def _names(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """A hash of the 1, 2, 4, ... symbols from each position on, up to `longest`."""
    names, size = [mix(symbols)], 1
    while 2 * size <= min(longest, len(symbols)):
        last = names[-1]
        names.append(mix(last[:-size] * np.uint64(0x9E3779B97F4A7C15) + mix(last[size:] + np.uint64(size))))
        size *= 2
    return names


def _agreement(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, before: bool) -> np.ndarray:
    """How many symbols from a on equal those from b on, for a < b; with `before`, those that end just before them."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        name, size = names[level], 1 << level
        x, y = (a - total - size, b - total - size) if before else (a + total, b + total)
        inside = np.flatnonzero(x >= 0 if before else y < len(name))
        total[inside[name[x[inside]] == name[y[inside]]]] += size
    return total


def _short_periods(symbols: np.ndarray, repeats: int) -> list[np.ndarray]:
    """Runs with a period below three times the first scale, as rows of begin, end and period."""
    found = []
    for period in range(1, min(3 * _FIRST_SCALE, len(symbols))):
        edge = np.diff(np.concatenate(([0], symbols[:-period] == symbols[period:], [0])).astype(np.int8))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + period
        enough = end - begin >= max(repeats * period, _FIRST_SCALE)
        found.append(np.stack((begin[enough], end[enough], np.full(enough.sum(), period)), 1))
    return found


def _synchronising(name: np.ndarray, size: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose own hash of `size` symbols, or that right after them, is the least of all that begin between."""
    periodic = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    change = np.zeros(len(name) + 1, np.int64)
    np.add.at(change, periodic[:, 0], 1)
    np.add.at(change, periodic[:, 1] - size + 1, -1)
    name = np.where(np.cumsum(change[:-1]) > 0, _NEVER, name)
    least, reach = name, 1
    while reach <= size:
        step = min(reach, size + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return np.flatnonzero(((name[: len(least)] == least) | (name[size:] == least)) & (least != _NEVER))


def _proposals(positions: np.ndarray, context: np.ndarray, size: int) -> np.ndarray:
    """Pairs of positions with equal context, 3 to 6 sizes apart, as rows of period and first position."""
    order = np.lexsort((positions, context))
    positions, context = positions[order], context[order]
    found, near = [np.zeros((0, 2), np.int64)], np.arange(len(positions))
    step = 1
    while len(near):  # the contexts have no short period, so few equal ones lie this close
        near = near[near + step < len(positions)]
        period = positions[near + step] - positions[near]
        close = (context[near + step] == context[near]) & (period < 6 * size)
        near, period = near[close], period[close]
        far = period >= 3 * size
        found.append(np.stack((period[far], positions[near[far]]), 1))
        step += 1
    pairs = np.concatenate(found)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    joined = (np.diff(pairs[:, 0]) == 0) & (np.diff(pairs[:, 1]) <= 2 * size)  # both lie in one run
    return pairs[np.concatenate(([True], ~joined))[: len(pairs)]]


def find_runs(symbols: np.ndarray, longest: int, least: int = 24, repeats: int = 3) -> np.ndarray:
    """All maximal runs as rows of begin, end and smallest period, sorted by begin, then period.

    A run is at least `least` symbols and `repeats` (3 or more) periods long.
    No run may be longer than `longest`.
    """
    names = _names(symbols, longest)
    runs = np.concatenate([np.zeros((0, 3), np.int64), *_short_periods(symbols, 3)])
    level = _FIRST_SCALE.bit_length() - 1
    while 9 << level <= min(longest, len(symbols)):
        size = 1 << level
        positions = _synchronising(names[level], size, runs)
        period, at = _proposals(positions, names[level + 1][positions], size).T
        begin = at - _agreement(names, at, at + period, before=True)
        end = at + period + _agreement(names, at, at + period, before=False)
        found = np.unique(np.stack((begin, end, period), 1), axis=0)
        runs = np.concatenate((runs, found[found[:, 1] - found[:, 0] >= 3 * found[:, 2]]))
        level += 1
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= least) & (length >= repeats * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = (np.diff(runs[:, 0]) == 0) & (np.diff(runs[:, 1]) == 0)  # a multiple of the smallest period
    runs = runs[np.concatenate(([True], ~same))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    data, stays = words.data.copy(), np.zeros(len(words.data) + 1, np.int64)
    np.add.at(stays, words.begin[kept], 1)
    np.add.at(stays, words.end[kept], -1)
    stays = np.cumsum(stays[:-1]) > 0
    text = words.text_of_word()[kept]
    later = words.begin[kept][1:][text[1:] == text[:-1]] - 1  # the white space before each word but a text's first
    data[later], stays[later] = 0x20, True
    offsets = np.concatenate(([0], np.cumsum(stays)))[words.at]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stays])]
    return pa.Array.from_buffers(pa.large_string(), len(words), buffers).cast(pa.string())


def _collapse(texts: pa.Array, least: int, repeats: int) -> list[pa.Array]:
    words = Words(texts)
    own = words.hashes() ^ mix(words.text_of_word().astype(np.uint64))  # equal only for equal words of one text
    runs = find_runs(own, int(np.diff(words.first).max(initial=0)), least, repeats)
    begin, end, period = runs.T
    change = np.zeros(len(own) + 1, np.int64)
    np.add.at(change, begin + period, 1)
    np.add.at(change, end, -1)
    text = np.searchsorted(words.first, begin, side="right") - 1
    columns = [begin - words.first[text], end - begin, period]
    structs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=[pa.field(n, pa.int64(), False) for n in _RUN.names])
    offsets = np.searchsorted(text, np.arange(len(words) + 1)).astype(np.int32)
    kind = pa.list_(pa.field("element", structs.type, False))
    return [pa.ListArray.from_arrays(pa.array(offsets), structs, type=kind), _kept_words(words, np.cumsum(change[:-1]) == 0)]


def collapse_runs(docs: DataFrame, text_col: str = "text", least_words: int = 24, repeats: int = 3) -> DataFrame:
    """Add each text's periodic runs and the text with only the first period of each run.

    runs: start (word number from 0), length and smallest period in words, by
    start, then period. A run is at least `least_words` words and `repeats`
    periods long (3 or more), and neither neighbouring word continues it.
    collapsed: the words that no run holds after its first period, joined by
    single spaces. Null, empty and blank texts have no runs and collapse to
    ''. Whole texts are searched; a text of n words takes about 8 * log2(n)
    bytes of memory a word. Columns named like an added one are replaced.
    """
    docs = docs.drop(*ADDED.names)
    schema = T.StructType([*docs.schema.fields, *ADDED.fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield pa.RecordBatch.from_arrays([*part.columns, *_collapse(part.column(text_col), least_words, repeats)], names=schema.names)

    return docs.mapInArrow(search, schema)
