"""Word arrays, token counts, the codec and packing against the tokenizer libraries and plain Python."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from chartlytics.llm import packing, repetition, token_codec, token_counts, vocabulary
from chartlytics.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PARTS = ["a", "b", "  ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "漢字", "=", "==", "'s", "1", "½", "٣", "́", "\x00", "😀", "The", "\r\n", "Σας", "<|endoftext|>"]


def texts(n=3000):
    draw = random.Random(5)
    made = ["".join(draw.choices(PARTS, k=draw.randint(1, 14))) for _ in range(n)]
    return [None, "", " ", "=" * 3001, "a" * 999, " " * 77 + "x", *made]


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").repartition(4)


def test_words_are_those_of_a_pattern():
    made = texts(500)
    words = Words(pa.array(made))
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.begin, words.end)]
    assert found == [w for text in made for w in WORD.findall(text or "")]
    assert np.diff(words.first).tolist() == [len(WORD.findall(text or "")) for text in made]


def test_token_counts_equal_the_library(docs, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs.withColumnRenamed("doc_id", "n"), path).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)


def test_codec_equals_the_library_and_restores_texts(docs, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    ranks = {token: i for i, token in vocabulary.read_ranks(path).tokens.items()}
    library = tiktoken.Encoding("own", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in token_codec.encode_and_decode(docs, path).collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    encoded = token_codec.encode_texts(docs.limit(50), path)
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in token_codec.decode_ids(encoded, path).collect())


def test_texts_are_cut_where_no_piece_crosses(folder):
    ranks = vocabulary.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding(
        "own", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in ranks.tokens.items()}, special_tokens={}
    )
    made = texts(5000)
    column = pa.array(["before ", *made, " after"]).slice(1, len(made))
    codec = token_codec.Codec(ranks)
    ids = token_codec.TextIds(codec, room=50).encode(column)
    assert ids.to_pylist() == [library.encode_ordinary(text or "") for text in made]
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in made]
    assert token_codec.TextIds(codec).encode(pa.array([], pa.string())).to_pylist() == []


def test_packing_places_every_token_once(docs, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library, capacity = Tokenizer.from_file(path), 64
    rows = packing.pack_documents(docs, path, capacity=capacity, end_id=2).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append(row)
    for number, text in enumerate(texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for piece in sorted(pieces[number], key=lambda r: r["start"]):
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            at += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(np.array(ids[piece["start"] : at], "<u4").tobytes())
        assert at == len(ids)
    for sequence in sequences.values():
        at = 0
        for piece in sorted(sequence, key=lambda r: r["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= capacity
    assert sum(r["length"] for r in rows) > 0.98 * capacity * len(sequences)


def test_repetition_finds_the_longest_repeat():
    draw = random.Random(1)
    for _ in range(200):
        symbols = [draw.randint(0, 2) for _ in range(draw.randint(0, 40))]
        begin, length = repetition.repeated_passages(np.array(symbols, np.uint64), 3)
        best = {}
        for i in range(len(symbols)):
            for j in range(len(symbols)):
                n = 0
                while i != j and max(i, j) + n < len(symbols) and symbols[i + n] == symbols[j + n]:
                    n += 1
                if n >= 3:
                    best[i] = max(best.get(i, 0), n)
        assert dict(zip(begin.tolist(), length.tolist())) == best


def test_word_ids_equal_those_of_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(8)
    signs = ["a", "B", "é", "É", "Σ", "İ", "÷", "ß", "7", "'s", "'", ".", ",", "#", "…", " ", " ", "\n", "\t", "́", "x", "the", "<|endoftext|>", "</w>"]
    texts = ["", " "] + ["".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(3000)]
    found = list(packing._WordIds(tokenizer).encode(texts))
    assert found == [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_windows_are_filled_as_well_as_any_choice_fills_them():
    draw = random.Random(9)
    for _ in range(300):
        counts = {draw.randint(1, 30): draw.randint(1, 4) for _ in range(draw.randint(0, 5))}
        room = draw.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= room}
        window = packing.fullest_window(room, counts)
        assert all(0 < each <= counts[length] for length, each in window.items())
        assert sum(length * each for length, each in window.items()) == max(sums)
