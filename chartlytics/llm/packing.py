"""Tokenized documents packed into fixed-length sequences by minimum bin slack.

A document longer than a sequence gives whole sequences and a rest. Only the
number of rests of each length matters for packing, and there are fewer
lengths than a sequence has places, so the plan is made from that small table:
each window takes the largest rest left and the multiset of further rests that
comes closest to filling it, found by subset sums held in the bits of one
integer. A plan says how often its window occurs and where rests of each
length go; the documents then find their places by their number within their
length, without passing through the driver.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from chartlytics.llm.tables import free_name, numbered_in_groups, stored
from chartlytics.llm.words import slices

_PLACES = "length int, from_number long, to_number long, per_sequence int, first_sequence long, first_offset int"


#: Closing punctuation and symbols after a letter (a to z, or one from \u00e0 to \u00ff), where white space follows.
_closing = re.compile(rb"([.,;:!?#$%&*])(?:(?<=[a-z].)|(?<=\xc3[\xa0-\xb6\xb8-\xbf].))([.,;:!?#$%&*]*)(?=[ \n]|\Z)").sub


class _WordIds(dict):
    """Token ids of white-space separated words as little-endian 32-bit numbers, kept while there is room."""

    def __init__(self, tokenizer: Tokenizer, room: int = 600_000):
        self._tokenizer = tokenizer
        self._room = room
        # Only a tokenizer that ignores case and cuts words at punctuation lets words be told apart by less than their bytes.
        plain, other = self._alone(["word . end", "WORD. End"])
        self._cut_words = plain == other
        suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _alone(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words. Those of letters only are encoded a hundred at a time, if their last tokens tell where each ends."""
        plain = [word for word in words if word.isalpha()] if self._last.any() else []
        found = {}
        for k, ids in enumerate(self._alone([" ".join(plain[k : k + 100]) for k in range(0, len(plain), 100)])):
            ends = ((np.flatnonzero(self._last[np.frombuffer(ids, "<u4")]) + 1) * 4).tolist()
            some = plain[100 * k : 100 * (k + 1)]
            if len(ends) == len(some):
                found.update(zip(some, (ids[a:b] for a, b in zip([0, *ends], ends))))
        rest = [word for word in words if word not in found]
        return found | dict(zip(rest, self._alone(rest)))

    def _split(self, text: str) -> list[str]:
        if self._cut_words:  # fewer distinct words are left without capitals and closing punctuation
            text = _closing(rb" \1\2", text.encode().lower()).decode()
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of whole texts. Spaces and line ends separate words that the tokenizer treats apart."""
        if len(self) > self._room:
            self.clear()
        split = [self._split(text) for text in texts]
        self.update(self._encode([word for word in set().union(*split) if word not in self]))
        return (b"".join(map(self.__getitem__, words)) for words in split)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize whole texts, end each with `end_id` and cut it into pieces of at most `capacity` tokens.

    One row per piece: the id column, start (tokens before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens and, with
    `keep_ids`, the ids. The tokenizer must treat white space only as a
    separator and splits no word by what stands in another. Null texts count
    as empty: one piece that holds only `end_id`.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        stored_tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [
        docs.schema[id_col],
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ]
    schema = T.StructType(fields if keep_ids else fields[:-1])
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        words = _WordIds(Tokenizer.from_str(stored_tokenizer.value))
        for batch in batches:
            for part in slices(batch, text_col):
                owner, start, length, crc, total, kept = [], [], [], [], [], []
                texts = [text or "" for text in part.column(text_col).to_pylist()]
                for i, ids in enumerate(words.encode(texts)):
                    ids += end
                    for at in range(0, len(ids), step):
                        piece = ids[at : at + step]
                        owner.append(i)
                        start.append(at // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(len(ids) // 4)
                        if keep_ids:
                            kept.append(np.frombuffer(piece, "<i4"))
                columns = [part.column(id_col).take(pa.array(owner, pa.int64()))]
                columns += [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
                if keep_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def fullest_window(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many rests of each length fill `room` as closely as any choice can.

    Bit s of `sums` is set when some choice of the lengths seen so far adds up
    to s. The sums before each step are kept to trace the choice back.
    """
    sums, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << (length * take) & within
            left -= take
            take *= 2
    chosen: dict[int, int] = {}
    total = sums.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces of each length go, as rows of _PLACES, from the number of pieces of each length.

    A window is repeated while enough pieces of its lengths are left.
    """
    left = {length: n for length, n in counts.items() if n}
    used: dict[int, int] = dict.fromkeys(left, 0)
    places, sequence = [], 0
    while left:
        largest = max(left)
        others = left | {largest: left[largest] - 1}
        window = fullest_window(capacity - largest, {n: c for n, c in others.items() if c})
        window[largest] = window.get(largest, 0) + 1
        times = min(left[length] // each for length, each in window.items())
        offset = 0
        for length, each in sorted(window.items(), reverse=True):
            places.append((length, used[length], used[length] + each * times, each, sequence, offset))
            used[length] += each * times
            left[length] -= each * times
            offset += each * length
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens with little padding.

    The rows of token_pieces, each with its sequence_id and its offset in that
    sequence; the pieces of a sequence lie side by side from offset 0. Null ids
    and repeated rows are packed like any others.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, keep_ids), "token-pieces")
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = docs.sparkSession.createDataFrame(plan_windows(lengths, capacity), _PLACES)
    number = free_name("_number", pieces)
    numbered = numbered_in_groups(pieces, ["length"], [id_col, "start", "ids_crc32"], number)
    within = F.col(number) - F.col("from_number")
    return (
        numbered.join(F.broadcast(places), "length")  # some rows per length, whatever the number of documents
        .where((F.col(number) >= F.col("from_number")) & (F.col(number) < F.col("to_number")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(within / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + within % F.col("per_sequence") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )
