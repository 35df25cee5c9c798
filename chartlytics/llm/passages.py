"""Removal of passages that an earlier document also holds, by suffix automata.

Building one automaton over a large corpus, or sending every document past
every part of it, does not scale. So the corpus is first cut down and dealt
out by content. Each window of words names an anchor, the run of a few words
in it with the least hash; equal windows name equal anchors. Only windows
whose anchor stands in several documents are looked at again. An anchor that
stands in very many documents is shared out in parts by the words of each
window. The distinct passages of each part meet in a suffix automaton, ordered
by the first document that holds them: each passage streams through it, and its
state at every word tells the longest match with an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlytics.llm.tables import free_name, stored
from chartlytics.llm.words import Words, mix, slices

_NO_RUN = np.uint64(2**64 - 1)
#: Windows in one passage at most, so that no automaton grows with the length of a text.
_MOST_WINDOWS = 64
_SPAN = "array<struct<print: int, begin: int, words: int>>"


class SuffixAutomaton:
    """All substrings of the word lists added so far, each with the owner it was first added for.

    Add in ascending order of owners, so that the first owner is the least.
    """

    def __init__(self) -> None:
        self._next: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._owner = [0]

    def _state(self, length: int, owner: int, onward: dict[bytes, int], link: int) -> int:
        self._next.append(onward)
        self._length.append(length)
        self._owner.append(owner)
        self._link.append(link)
        return len(self._length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the substrings of `target` that are one word longer than `state` a state of their own."""
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        part = self._state(length, self._owner[target], dict(self._next[target]), self._link[target])
        self._link[target] = part
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = part
            state = self._link[state]
        return part

    def add(self, words: list[bytes], owner: int) -> None:
        last = 0
        for word in words:
            if word in self._next[last]:
                last = self._split(last, word, self._next[last][word])
                continue
            new, state = self._state(self._length[last] + 1, owner, {}, 0), last
            while state >= 0 and word not in self._next[state]:
                self._next[state][word] = new
                state = self._link[state]
            if state >= 0:
                self._link[new] = self._split(state, word, self._next[state][word])
            last = new

    def matches(self, words: list[bytes], window: int, owner: int) -> list[int]:
        """Where each window of `words` begins that was added for a smaller owner."""
        found, state, length = [], 0, 0
        for at, word in enumerate(words):
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word not in self._next[state]:
                continue
            state, length = self._next[state][word], length + 1
            while self._length[self._link[state]] >= window:
                state = self._link[state]
            length = min(length, window) if self._length[state] >= window else length
            if length >= window and self._owner[state] < owner:
                found.append(at + 1 - window)
        return found


def _least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each value and the size - 1 values after it."""
    least, reach = values.copy(), 1
    while reach < size:
        step = min(reach, size - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def window_anchors(words: Words, window: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each whole window begins, and its anchor."""
    hashes = words.hashes()
    runs = np.full(len(hashes), _NO_RUN)
    begin, found = words.runs(hashes, anchor_words)
    runs[begin] = found
    last = np.repeat(words.first[1:], np.diff(words.first))
    whole = np.flatnonzero(np.arange(len(hashes)) + window <= last)
    return whole, _least_of(runs, window - anchor_words + 1)[whole] if len(whole) else np.zeros(0, np.uint64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before, the first row included."""
    new = np.ones(len(columns[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _anchors(docs: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """(anchor, id) for the anchors of every document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                begin, anchors = window_anchors(words, window, anchor_words)
                text = words.text_of_word()[begin]
                new = _changes(text, anchors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[new].view(np.int64)), part.column("id").take(pa.array(text[new]))], names=["anchor", "id"]
                )

    return docs.mapInArrow(find, "anchor long, id long")


def _passages(docs: DataFrame, columns: list[str], window: int, anchor_words: int) -> DataFrame:
    """Stretches of words whose windows have one anchor and part, for the anchors that a document shares.

    `columns` names the document's id, text, print, shared anchors with their
    parts, and the prints of its texts that are left out as copies. `begin`
    counts words; `print` tells texts with one id apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pa.RecordBatch.from_arrays([batch.column(c) for c in columns], names=["id", "text", "print", "shared", "copied"])
            copied = zip(named.column("print").to_pylist(), named.column("copied").to_pylist())
            wanted = [mark not in (prints or ()) for mark, prints in copied]
            for part in slices(named.filter(pc.and_(pa.array(wanted, pa.bool_()), pc.is_valid(named.column("shared"))))):
                yield _cut_passages(part, window, anchor_words)

    kinds = "anchor long, part int, id long, print int, begin int, words int, passage binary"
    return docs.select(*columns).mapInArrow(cut, kinds)


def _cut_passages(docs: pa.RecordBatch, window: int, anchor_words: int) -> pa.RecordBatch:
    words = Words(docs.column("text"))
    begin, anchors = window_anchors(words, window, anchor_words)
    text = words.text_of_word()[begin]
    shared = docs.column("shared")
    owner = np.repeat(np.arange(len(docs)), np.asarray(shared.value_lengths().fill_null(0)))
    known, parts = (np.asarray(shared.flatten().field(c), np.int64) for c in ("anchor", "parts"))
    # The windows of shared anchors, each with the part that its words belong to.
    keys, have = known.view(np.uint64) ^ mix(owner.astype(np.uint64)), anchors ^ mix(text.astype(np.uint64))
    order = np.argsort(keys)
    keys, parts = np.append(keys[order], _NO_RUN), np.append(parts[order], 1)
    at = np.searchsorted(keys[:-1], have)
    chosen = np.flatnonzero(keys[at] == have)
    begin, anchors, text, parts = begin[chosen], anchors[chosen], text[chosen], parts[at[chosen]]
    runs, found = words.runs(words.hashes(), window)
    part = (found[np.searchsorted(runs, begin)] % parts.astype(np.uint64)).astype(np.int32)
    new = _changes(text, anchors, part, begin - np.arange(len(begin)))
    place = np.arange(len(begin)) - np.repeat(new, np.diff(np.append(new, len(begin))))
    new = np.flatnonzero(place % _MOST_WINDOWS == 0)
    last = np.append(new[1:], len(begin)) - 1
    data = words.data.tobytes()
    passages = [b" ".join(data[a:b].split()) for a, b in zip(words.begin[begin[new]].tolist(), words.end[begin[last] + window - 1].tolist())]
    columns = [
        pa.array(anchors[new].view(np.int64)),
        pa.array(part[new]),
        docs.column("id").take(pa.array(text[new])),
        docs.column("print").take(pa.array(text[new])),
        pa.array((begin[new] - words.first[text[new]]).astype(np.int32)),
        pa.array((last - new + window).astype(np.int32)),
        pa.array(passages, pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["anchor", "part", "id", "print", "begin", "words", "passage"])


def _repeated(passages: DataFrame, window: int) -> DataFrame:
    """Where the windows of each passage begin that an earlier document holds, from distinct passages sorted by part and first id."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, before, automaton = None, None, None
        for batch in batches:
            found = []
            for anchor, part, mark, first, passage in zip(*(batch.column(c).to_pylist() for c in ("anchor", "part", "mark", "first", "passage"))):
                words = passage.split(b" ")
                if (anchor, part) != group:  # most parts hold one passage and need no automaton
                    group, before, automaton = (anchor, part), (words, first), None
                    continue
                if automaton is None:
                    automaton = SuffixAutomaton()
                    automaton.add(*before)
                begins = automaton.matches(words, window, first)
                if begins:
                    found.append((anchor, mark, begins))
                automaton.add(words, first)
            columns = zip(*found) if found else ([], [], [])
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "mark", "begins"])

    return passages.mapInArrow(match, "anchor long, mark long, begins array<int>")


def _repeated_spans(passages: DataFrame, window: int) -> DataFrame:
    """(id, print, begin, words) of all words in windows that an earlier document also holds."""
    marked = passages.withColumn("mark", F.xxhash64("passage"))
    distinct = marked.groupBy("anchor", "part", "mark").agg(F.min("id").alias("first"), F.first("passage").alias("passage"))
    distinct = stored(distinct, "distinct-passages")
    parted = distinct.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "first")
    known = distinct.select("anchor", "mark", "first").join(_repeated(parted, window), ["anchor", "mark"], "left")
    whole = F.struct("begin", "words")
    some = F.transform("begins", lambda at: F.struct((F.col("begin") + at).alias("begin"), F.lit(window).alias("words")))
    # A later holder of a passage loses all of it, the first one what still earlier documents hold.
    spans = F.when(F.col("id") > F.col("first"), F.array(whole)).otherwise(some)
    rows = marked.select("anchor", "mark", "id", "print", "begin", "words")
    return rows.join(known, ["anchor", "mark"]).select("id", "print", F.inline(spans))


def _copies(texts: DataFrame) -> DataFrame:
    """(id, print) of texts that a document with a smaller id has too; all their windows are repeats."""
    prints = texts.where("text is not null").select("id", "print", F.xxhash64("text").alias("long_print"))
    first = prints.groupBy("print", "long_print").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return prints.join(first, ["print", "long_print"]).where("id > first").select("id", "print").distinct()


def _without_spans(
    docs: DataFrame, text_col: str, print_col: str, spans_col: str, window: int, added: list[str]
) -> DataFrame:
    """Cut the spans out of texts with at least a window of words; fill the added columns n_words and n_removed."""
    kept = [f for f in docs.schema.fields if f.name not in (print_col, spans_col)]
    schema = T.StructType([*kept, *(T.StructField(name, T.LongType()) for name in added)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                words = Words(part.column(text_col))
                texts = part.column(text_col).to_pylist()
                removed = [0] * len(part)
                spans = zip(part.column(spans_col).to_pylist(), part.column(print_col).to_pylist())
                for i, (found, mark) in enumerate(spans):
                    first, n = words.first[i], words.first[i + 1] - words.first[i]
                    gone = np.zeros(n, dtype=bool)
                    for span in found or ():
                        if span["print"] == mark and n >= window:
                            gone[span["begin"] : span["begin"] + span["words"]] = True
                    if gone.any():
                        removed[i] = int(gone.sum())
                        data = words.data[words.at[i] : words.at[i + 1]]
                        edges = np.append(words.begin[first : first + n], words.at[i + 1]) - words.at[i]
                        stays = np.repeat(np.append(True, ~gone), np.diff(np.append(0, edges)))
                        texts[i] = data[stays].tobytes().decode()
                columns = dict(zip(part.schema.names, part.columns))
                columns[text_col] = pa.array(texts, part.column(text_col).type)
                columns |= {added[0]: pa.array(np.diff(words.first)), added[1]: pa.array(removed, pa.int64())}
                yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], names=schema.names)

    return docs.mapInArrow(cut, schema)


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    anchor_words: int = 5,
    part_rows: int = 2_000,
) -> DataFrame:
    """Cut every word out of the texts that lies in a window also held by a document with a smaller id.

    A window is `window` consecutive words of one document as given, whatever
    is cut elsewhere. A removed word goes with the white space after it. Adds
    n_words and n_removed (words before the cut, and cut). Null texts stay null
    and have no words; rows without an id neither lose words nor take them
    from others; rows that share an id don't take words from each other.
    Columns named like an added one are replaced. Texts of any length are cut
    whole.

    An anchor's passages are dealt out in parts by the words of each window, one
    for every `part_rows` documents that hold it, so that no automaton grows
    with the corpus.
    """
    docs = docs.drop("n_words", "n_removed")
    mark, key, spans, shared, copied = (free_name(n, docs) for n in ("_print", "_id", "_spans", "_shared", "_copied"))
    marked = docs.withColumn(key, F.col(id_col).cast("long")).withColumn(mark, F.hash(F.col(text_col)))
    texts = marked.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(mark).alias("print"), F.col(text_col).alias("text")
    )
    copies = stored(_copies(texts), "copied-texts")
    anchors = _anchors(texts.select("id", "text"), window, anchor_words)
    several = (
        anchors.groupBy("anchor")
        .agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count(F.lit(1)).alias("rows"))
        .where("least < most")
        .select("anchor", F.expr(f"int(1 + rows div {part_rows})").alias("parts"))
    )
    by_document = (
        anchors.join(stored(several, "shared-anchors"), "anchor")
        .groupBy("id")
        .agg(F.collect_set(F.struct("anchor", "parts")).alias(shared))
        .join(copies.groupBy("id").agg(F.collect_set("print").alias(copied)), "id", "left")
        .withColumnRenamed("id", key)
    )
    columns = [key, text_col, mark, shared, copied]
    passages = stored(_passages(marked.select(*columns[:3]).join(by_document, key), columns, window, anchor_words), "shared-passages")
    whole = copies.select("id", "print", F.lit(0).alias("begin"), F.lit(2**31 - 1).alias("words"))
    found = (
        _repeated_spans(passages, window)
        .union(whole)
        .groupBy(F.col("id").alias(key))
        .agg(F.collect_list(F.struct("print", "begin", "words")).cast(_SPAN).alias(spans))
    )
    cut = _without_spans(marked.join(found, key, "left"), text_col, mark, spans, window, ["n_words", "n_removed"])
    return cut.select(*docs.columns, "n_words", "n_removed")
