"""Token counts of whole texts by rank-synchronous merging.

The pieces of many texts lie one after another in one array of token ids. In
each step every piece merges its own lowest-ranked pair, all pieces at once;
what remains when no pair can merge are the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.llm.vocabulary import ChunkValues, Vocabulary, chunks, read_json
from chartlytics.llm.words import slices

_NONE = np.iinfo(np.int32).max


class PairMerger:
    """Merges token pairs in ragged arrays of pieces."""

    def __init__(self, vocabulary: Vocabulary):
        pairs = np.array(vocabulary.merges, dtype=np.int64).reshape(-1, 4)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._rank = np.append(pairs[order, 2], _NONE).astype(np.int32)
        self._merged = np.append(pairs[order, 3], 0).astype(np.int32)
        self._bytes = np.array(vocabulary.byte_ids(), dtype=np.int32)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; the rank is _NONE where the pair doesn't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._rank[at], _NONE), self._merged[at]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces, one piece after another, and each piece's number of tokens."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, merged = np.full(len(ids), _NONE, np.int32), np.zeros(len(ids), np.int32)
        same = np.flatnonzero(piece[1:] == piece[:-1])
        rank[same], merged[same] = self._look_up(ids[same], ids[same + 1])
        while len(ids):
            first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lengths = np.diff(np.append(first, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            open_ = lowest < _NONE
            if not open_.all():
                done.append((piece[~open_], ids[~open_]))
                ids, piece, rank, merged, lowest = (x[open_] for x in (ids, piece, rank, merged, lowest))
                continue
            hit = rank == lowest
            if (hit[1:] & hit[:-1]).any():  # in a run like "aaaa" every other pair merges, from the left
                index = np.arange(len(hit))
                hit &= (index - np.maximum.accumulate(np.where(hit, -1, index))) % 2 == 1
            at = np.flatnonzero(hit)
            ids[at] = merged[at]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            rank[at] = rank[at + 1]
            place = (np.cumsum(keep) - 1)[at]
            ids, piece, rank, merged = ids[keep], piece[keep], rank[keep], merged[keep]
            rank[place] = _NONE
            beside = np.zeros(len(ids), dtype=bool)
            beside[place] = True
            beside[place[place > 0] - 1] = True
            changed = np.flatnonzero(beside[:-1])
            inside = piece[changed] == piece[changed + 1]
            rank[changed[~inside]] = _NONE
            changed = changed[inside]
            rank[changed], merged[changed] = self._look_up(ids[changed], ids[changed + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(pieces), np.int64)
        owner = np.concatenate([p for p, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([i for _, i in done])[order], np.bincount(owner, minlength=len(pieces))


def _chunk_counts(merger: PairMerger):
    def counts(chunk_pieces: list[list[bytes]]) -> list[int]:
        distinct = list({piece for pieces in chunk_pieces for piece in pieces})
        tokens = dict(zip(distinct, merger.merge(distinct)[1].tolist()))
        return [sum(map(tokens.__getitem__, pieces)) for pieces in chunk_pieces]

    return counts


def count_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add each text's number of tokens under a JSON byte-level BPE vocabulary.

    Null and empty texts have 0 tokens. A special token's string inside a text
    counts as one token and ends the piece before it. All other columns stay;
    one already named `count_col` is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_json(vocabulary_path))
    kept = docs.drop(count_col)
    schema = kept.withColumn(count_col, F.lit(0).cast("bigint")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = ChunkValues(_chunk_counts(PairMerger(vocabulary.value)))
        specials = vocabulary.value.specials
        for batch in batches:
            for part in slices(batch, text_col):
                owners, texts, totals = [], [], [0] * len(part)
                for i, text in enumerate(part.column(text_col).to_pylist()):
                    plain = [text or ""]
                    for special in specials:
                        plain = [s for p in plain for s in p.split(special)]
                    totals[i] = len(plain) - 1
                    for p in filter(None, plain):
                        owners.append(i)
                        texts.append(chunks(p))
                values.fill(texts)
                for i, text in zip(owners, texts):
                    totals[i] += sum(values.of(text))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(totals, pa.int64())], names=[*part.schema.names, count_col]
                )

    return kept.mapInArrow(count, schema)
