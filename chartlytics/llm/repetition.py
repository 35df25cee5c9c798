"""Quality rules for documents: length, symbols, repeated lines, and repeated passages found by suffix arrays.

The words of many texts are sorted at once as one suffix array. Where two
neighbours in it share a prefix, that prefix occurs twice in its text; the
intervals of common prefixes give every maximal repeated passage. The rules
limit the share of a text that such passages cover and the longest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chartlytics.llm.words import Words, mix, slices

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEW_LINE = 0x0A

#: What quality_report adds, in order.
REPORT = T.StructType(
    [
        *(
            T.StructField(name, T.LongType())
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "repeat_covered",
                "repeat_longest",
            )
        ),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def _again(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][equal]] = True
    found[order[:-1][equal]] = True
    return found


def _covered(begin: np.ndarray, length: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n places lie in at least one span."""
    change = np.bincount(begin, minlength=n + 1) - np.bincount(begin + length, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    breaks = words.data == _NEW_LINE
    begin = np.unique(np.concatenate((words.at[:-1][np.diff(words.at) > 0], np.flatnonzero(breaks) + 1)))
    begin = begin[begin < len(words.data)]
    text = np.searchsorted(words.at, begin, side="right") - 1
    stops = np.append(np.flatnonzero(breaks), len(words.data))
    end = np.minimum(stops[np.searchsorted(stops, begin)], words.at[text + 1])
    filled = np.searchsorted(words.begin, end) > np.searchsorted(words.begin, begin)
    begin, end, text = begin[filled], end[filled], text[filled]
    keys = words.hash_ranges(begin, end) ^ mix(text.astype(np.uint64))
    order = np.argsort(keys)
    repeat = np.flatnonzero(keys[order][1:] == keys[order][:-1]) + 1
    return np.bincount(text[order][repeat], minlength=len(words))


def repeated_passages(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each passage of at least `least` symbols that occurs again begins, and its length.

    Of the repeats that begin at one place the longest is given. Ranks of
    prefixes of 1, 2, 4, ... symbols are kept until all suffixes differ; from
    them follow the suffix array and the common prefix of its neighbours.
    """
    n = len(symbols)
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
    while n and ranks[-1].max() < n - 1:
        step, last = 1 << (len(ranks) - 1), ranks[-1]
        tail = np.full(n, -1, np.int64)
        tail[: max(0, n - step)] = last[step:]
        pair = last * (n + 1) + tail + 1
        order = np.argsort(pair, kind="stable")
        new = np.append(0, np.cumsum(pair[order][1:] != pair[order][:-1]))
        rank = np.empty(n, np.int64)
        rank[order] = new
        ranks.append(rank)
    suffixes = np.argsort(ranks[-1]) if n else np.zeros(0, np.int64)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((left < n) & (right < n))
        same = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        for x in (left, right, common):
            x[same] += 1 << level
    longest = np.zeros(n, np.int64)
    longest[suffixes[:-1]] = common
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    begin = np.flatnonzero(longest >= least)
    return begin, longest[begin]


def _report(texts: pa.Array, window: int, least_words: int, most_repeated: float, longest_repeat: int) -> list[pa.Array]:
    words = Words(texts)
    n_words = np.diff(words.first)
    hashes, text = words.hashes(), words.text_of_word()
    own = hashes ^ mix(text.astype(np.uint64))  # equal only for equal words of one text
    begin, run = words.runs(own, window)
    begin = begin[_again(run)]
    in_window = _covered(begin, window, len(own))
    n_repeat = np.bincount(text, in_window, len(words)).astype(np.int64)

    chosen = np.flatnonzero(n_repeat[text] > 0)  # a text without a repeated window has no passage as long as one
    begin, length = repeated_passages(own[chosen], window)
    covered = np.bincount(text[chosen], _covered(begin, length, len(chosen)), len(words)).astype(np.int64)
    longest = np.zeros(len(words), np.int64)
    np.maximum.at(longest, text[chosen[begin]], length)

    failed = (n_words < least_words) | (n_repeat > most_repeated * n_words)
    kept = ~failed & (covered <= most_repeated * n_words) & (longest <= longest_repeat)
    letters = words.in_word & ((words.data & 0xC0) != 0x80)
    counts = (n_words, words.per_text(letters), words.per_text(_SYMBOL[words.data]), repeated_lines(words), n_repeat)
    return [pa.array(np.asarray(c, np.int64)) for c in (*counts, covered, longest)] + [pa.array(failed), pa.array(kept)]


def quality_report(
    docs: DataFrame,
    text_col: str = "text",
    window: int = 8,
    least_words: int = 20,
    most_repeated: float = 0.3,
    longest_repeat: int = 100,
) -> DataFrame:
    """Add the measures of REPORT to every document and whether the rules keep it.

    base_failed: fewer than `least_words` words, or a share above
    `most_repeated` of its words in windows of `window` words that the text
    holds twice or more. kept: not base_failed, at most that share covered by
    repeated passages, and none of them over `longest_repeat` words. Null and
    blank texts have no words and fail. Columns named like an added one are
    replaced.
    """
    docs = docs.drop(*REPORT.names)
    schema = T.StructType([*docs.schema.fields, *REPORT.fields])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                added = _report(part.column(text_col), window, least_words, most_repeated, longest_repeat)
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=schema.names)

    return docs.mapInArrow(measure, schema)
