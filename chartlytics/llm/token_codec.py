"""Byte-level BPE encoding and decoding with recursive queries in each partition.

Every task holds the merge table in a small in-memory DuckDB database. To
encode, the bytes of all new pieces of a batch become rows (piece, position,
token). A recursive query joins each row and its right neighbour to the merge
table and contracts every piece's leftmost minimum-rank pair, until none
merges. To decode, an ordered aggregation lines up the bytes of each text's
tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chartlytics.llm.token_counts import PairMerger
from chartlytics.llm.vocabulary import SPLIT_PATTERN, Vocabulary, read_ranks
from chartlytics.llm.words import slices

#: State of a piece after each contraction: one row per token, which knows its right neighbour.
#: A contraction changes the pair's left row, drops its right row and tells the row before.
ENCODE_SQL = """
WITH RECURSIVE state(step, piece, pos, id, next_pos, next_id) AS (
    SELECT 0, piece, pos, id, next_pos, next_id FROM symbols
    UNION ALL
    (
        WITH lowest AS (
            SELECT s.piece,
                   min((m.rank::BIGINT << 32) | s.pos) AS pair,
                   arg_min(m.id, (m.rank::BIGINT << 32) | s.pos) AS id,
                   arg_min(s.next_pos, (m.rank::BIGINT << 32) | s.pos) AS gone
            FROM state s JOIN merges m ON m.left_id = s.id AND m.right_id = s.next_id
            GROUP BY s.piece
        ), contraction AS (
            SELECT l.piece, (l.pair & 4294967295)::INT AS pos, l.id, l.gone, s.next_pos, s.next_id
            FROM lowest l JOIN state s ON s.piece = l.piece AND s.pos = l.gone
        )
        SELECT s.step + 1, s.piece, s.pos,
               CASE WHEN s.pos = c.pos THEN c.id ELSE s.id END,
               CASE WHEN s.pos = c.pos THEN c.next_pos ELSE s.next_pos END,
               CASE WHEN s.pos = c.pos THEN c.next_id WHEN s.next_pos = c.pos THEN c.id ELSE s.next_id END
        FROM state s JOIN contraction c ON c.piece = s.piece
        WHERE s.pos <> c.gone
    )
)
SELECT piece, list(id ORDER BY pos) AS ids
FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT text, list(token ORDER BY pos) AS tokens
FROM ids JOIN vocabulary USING (id)
GROUP BY text ORDER BY text
"""

#: Pieces encoded by one query, and the longest of them in bytes. The recursion keeps each state of a
#: piece, so its rows grow with the square of the length; longer pieces merge in numpy arrays instead.
PIECES_PER_QUERY = 40_000
LONGEST_IN_QUERY = 64

#: First bytes of characters that are surely no white space. Some that begin with 0xC2 or 0xE1 to 0xE3 are.
_BEGINS_WORD = np.zeros(256, bool)
_BEGINS_WORD[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


class Codec:
    """Encodes pieces and decodes ids in one in-memory database."""

    def __init__(self, vocabulary: Vocabulary):
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        left, right, rank, merged = (np.array(x, np.int32) for x in zip(*vocabulary.merges))
        merges = pa.table({"left_id": left, "right_id": right, "rank": rank, "id": merged})
        # An enumeration moves a small number for each token, not its bytes. It holds texts, so every byte is a character.
        texts = [token.decode("latin-1") for token in vocabulary.tokens.values()]
        self._create("merges", merges)
        self._create("token_texts", pa.table({"id": pa.array(list(vocabulary.tokens), pa.int32()), "token": texts}))
        self._db.execute("CREATE TYPE token AS ENUM (SELECT DISTINCT token FROM token_texts)")
        self._db.execute("CREATE TABLE vocabulary AS SELECT id, token::token AS token FROM token_texts")
        self._db.execute("DROP TABLE token_texts")
        self._whole = {token: np.int32(i).tobytes() for i, token in vocabulary.tokens.items()}
        self._bytes = np.array(vocabulary.byte_ids(), np.int32)
        self._long = PairMerger(vocabulary)

    def _create(self, name: str, rows: pa.Table) -> None:
        self._db.register("new_rows", rows)
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM new_rows")
        self._db.unregister("new_rows")

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self._db.register(name, rows)
        try:
            return self._db.sql(sql).to_arrow_table()
        finally:
            self._db.unregister(name)

    def _encode(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The ids of each piece as little-endian 32-bit numbers."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ends = np.cumsum(sizes)
        next_pos = np.arange(1, len(ids) + 1) - np.repeat(ends - sizes, sizes)
        pos, next_id = next_pos - 1, np.append(ids[1:], -1)
        next_pos[ends - 1] = next_id[ends - 1] = -1
        columns = {"piece": np.repeat(np.arange(len(pieces)), sizes), "pos": pos, "id": ids, "next_pos": next_pos, "next_id": next_id}
        found = self._query(ENCODE_SQL, "symbols", pa.table({k: v.astype(np.int32) for k, v in columns.items()}))
        lists = found.column("ids").combine_chunks()
        flat = np.asarray(lists.flatten(), np.int32).tobytes()
        at = (np.concatenate(([0], np.cumsum(lists.value_lengths()))) * 4).tolist()
        return (flat[a:b] for a, b in zip(at, at[1:]))

    def encode(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of distinct pieces, by piece, as little-endian 32-bit numbers."""
        found = {piece: self._whole[piece] for piece in pieces if piece in self._whole}
        rest = [piece for piece in pieces if piece not in found]
        short = [piece for piece in rest if len(piece) <= LONGEST_IN_QUERY]
        for k in range(0, len(short), PIECES_PER_QUERY):
            part = short[k : k + PIECES_PER_QUERY]
            found.update(zip(part, self._encode(part)))
        for piece in rest:
            if len(piece) > LONGEST_IN_QUERY:
                found[piece] = self._long.merge([piece])[0].astype("<i4").tobytes()
        return found

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; null and empty lists give no bytes."""
        sizes = np.asarray(ids.value_lengths().fill_null(0), np.int64)
        flat = np.asarray(ids.flatten(), np.int32)
        text = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        rows = pa.table({"text": text, "pos": np.arange(len(flat), dtype=np.int32), "id": flat})
        found = self._query(DECODE_SQL, "ids", rows)
        tokens = found.column("tokens").combine_chunks()
        coded = tokens.flatten()
        as_bytes = [token.encode("latin-1") for token in coded.dictionary.to_pylist()]
        data = pa.array(as_bytes, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
        at = ends[np.concatenate(([0], np.cumsum(tokens.value_lengths())))] - ends[0] if len(tokens) else np.zeros(1, np.int64)
        lengths = np.zeros(len(ids), np.int64)
        lengths[np.asarray(found.column("text"))] = np.diff(at)
        if len(flat) != len(data):
            raise ValueError("an id is not in the vocabulary")
        offsets = pa.py_buffer(np.concatenate(([0], np.cumsum(lengths))))
        raw = data.buffers()[2]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, offsets, raw.slice(int(ends[0])) if raw else pa.py_buffer(b"")])


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before spaces that a word follows; no piece of SPLIT_PATTERN crosses such a cut.

    Returns the bytes of all chunks and, for each text and the end, the number
    of chunks before it. Null and empty texts have none.
    """
    binary = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    at = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1] if len(binary) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    cut = np.zeros(len(raw) + 1, bool)
    cut[: len(raw) - 1] = (raw[:-1] == 0x20) & _BEGINS_WORD[raw[1:]]
    cut[at[1:] - 1] = False  # a text's last space has no word behind it
    cut[at] = True
    edges = np.flatnonzero(cut)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(raw)])
    return chunks, np.searchsorted(edges, at)


class TextIds:
    """Token ids of whole texts. Those of pieces, and of chunks of several pieces, are kept while there is room."""

    def __init__(self, codec: Codec, room: int = 600_000):
        self._codec = codec
        self._room = room
        self._known: dict[bytes, bytes] = {}
        self._pieces = regex.compile(SPLIT_PATTERN).findall

    def _learn(self, chunks: list[bytes]) -> None:
        split = [[piece.encode() for piece in self._pieces(chunk.decode())] for chunk in chunks]
        known = self._known
        known.update(self._codec.encode(list(set().union(*split).difference(known))))
        known.update((chunk, b"".join(map(known.__getitem__, pieces))) for chunk, pieces in zip(chunks, split) if len(pieces) > 1)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, first = cut_texts(texts)
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._known) > self._room:
            self._known.clear()
        self._learn([chunk for chunk in distinct if chunk not in self._known])
        ids = [self._known[chunk] for chunk in distinct]
        ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4))).astype(np.int32)
        by_chunk = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
        in_order = by_chunk.take(coded.indices)
        before = np.concatenate(([0], np.cumsum(in_order.value_lengths())))
        return pa.ListArray.from_arrays(before[first].astype(np.int32), in_order.flatten())


def _with_column(part: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, name])


def _encoder(codec: Codec, text_col: str, ids_col: str):
    texts = TextIds(codec)

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        return _with_column(part, ids_col, texts.encode(part.column(text_col)))

    return encode


def _apply(df: DataFrame, vocabulary_path: str, schema: T.StructType, text_or_ids: str, step) -> DataFrame:
    """Run `step(codec)` over slices of every partition."""
    vocabulary = df.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = step(Codec(vocabulary.value))
        for batch in batches:
            for part in slices(batch, text_or_ids):
                yield work(part)

    return df.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of each whole text under a rank file's vocabulary; no special tokens.

    A null or empty text has an empty list. All other columns stay; one
    already named `ids_col` is replaced.
    """
    kept = docs.drop(ids_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return _apply(kept, vocabulary_path, schema, text_col, lambda codec: _encoder(codec, text_col, ids_col))


def decode_ids(df: DataFrame, vocabulary_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for.

    A null or empty list has no bytes; an id outside the vocabulary is an
    error. All other columns stay; one already named `bytes_col` is replaced.
    """
    kept = df.drop(bytes_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(bytes_col, T.BinaryType())])
    vocabulary = df.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                yield _with_column(part, bytes_col, codec.decode(part.column(ids_col)).cast(pa.binary()))

    return kept.mapInArrow(run, schema)


def encode_and_decode(
    docs: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "ids", bytes_col: str = "decoded"
) -> DataFrame:
    """Add each text's token ids and the bytes that these ids decode to, in one pass over the texts.

    As encode_texts followed by decode_ids; both share one database per task.
    """
    kept = docs.drop(ids_col, bytes_col)
    added = [T.StructField(ids_col, T.ArrayType(T.IntegerType())), T.StructField(bytes_col, T.BinaryType())]

    def step(codec: Codec):
        encode = _encoder(codec, text_col, ids_col)

        def both(part: pa.RecordBatch) -> pa.RecordBatch:
            part = encode(part)
            return _with_column(part, bytes_col, codec.decode(part.column(ids_col)).cast(pa.binary()))

        return both

    return _apply(kept, vocabulary_path, T.StructType([*kept.schema.fields, *added]), text_col, step)
