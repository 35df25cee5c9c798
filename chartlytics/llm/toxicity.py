"""Toxicity scores from a learned lexicon, misspellings included, and the words around each hit.

Labelled documents tell which words and word beginnings mark toxic texts. Those
terms form a trie. Each new word runs through the intersection of that trie
with the Levenshtein automaton for one edit, which is built state by state as
words need it and leaves most words after a few letters. Hits count less where
the words around them show that someone is quoted or a term is discussed. A
small logistic model turns the hits of a text into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words that announce a quotation or a remark about a term.
REPORTING_WORDS = frozenset(
    "said says wrote quote quoted quotes called calling word words term phrase insult slur "
    "sagte schrieb zitat wort dit écrit citation mot dijo escribió cita palabra".split()
)
_QUOTES = "\"“”„«»‘’"
_EDGES = _QUOTES + "'.,;:!?()[]{}<>*_~|#$%&-–—…"
_SHORTEST_STEM, _LONGEST_STEM = 4, 9
_SHORTEST_MISSPELLED = 5
_LEAST_LOG_ODDS = 1.5
_FEATURES = 6


def plain(token: str) -> str:
    """A token in lower case without the punctuation around it."""
    return token.strip(_EDGES).lower()


def terms_of(word: str) -> list[str]:
    """What a word can match: itself, and its beginnings, marked with a star."""
    return [word, *(word[:n] + "*" for n in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM) + 1))]


class MisspellingTrie:
    """Finds the weightiest term within one edit of a word, or of its beginning for terms with a star."""

    def __init__(self, terms: dict[str, float]):
        self._children: list[dict[str, int]] = [{}]
        self._whole: dict[int, tuple[float, int]] = {}  # weight and permitted edits by node
        self._stem: dict[int, tuple[float, int]] = {}
        for term, weight in terms.items():
            stem, node = term.rstrip("*"), 0
            for letter in stem:
                if letter not in self._children[node]:
                    self._children.append({})
                    self._children[node][letter] = len(self._children) - 1
                node = self._children[node][letter]
            edits = int(len(stem) >= _SHORTEST_MISSPELLED)
            (self._stem if term.endswith("*") else self._whole)[node] = (weight, edits)
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._onward: list[dict[str, int]] = []
        self._stem_hit: list[tuple[float, int]] = []
        self._whole_hit: list[tuple[float, int]] = []
        self._start = self._state({(0, 0)})

    def _best(self, ends: dict[int, tuple[float, int]], reached: frozenset) -> tuple[float, int]:
        """Weight and edits of the best term that ends in one of these places; exact matches come first."""
        hits = [(-edits, ends[node][0]) for node, edits in reached if node in ends and edits <= ends[node][1]]
        edits, weight = max(hits, default=(0, 0.0))
        return weight, -edits

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits used), completed by leaving out one letter of a term."""
        reached |= {(child, 1) for node, edits in reached if not edits for child in self._children[node].values()}
        places = frozenset(p for p in reached if not p[1] or (p[0], 0) not in reached)
        if places not in self._states:
            self._states[places] = len(self._sets)
            self._sets.append(places)
            self._onward.append({})
            self._stem_hit.append(self._best(self._stem, places))
            self._whole_hit.append(self._best(self._whole, places))
        return self._states[places]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self._sets[state]:
            if letter in self._children[node]:
                reached.add((self._children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for child in self._children[node].values())
        return self._state(reached)

    def find(self, word: str) -> tuple[float, int]:
        """Weight and edits of the best match; weight 0 if there is none."""
        state, found = self._start, []
        for letter in word:
            onward = self._onward[state]
            if letter not in onward:
                onward[letter] = self._step(state, letter)
            state = onward[letter]
            if not self._sets[state]:
                break
            if self._stem_hit[state][0]:
                found.append(self._stem_hit[state])
        else:
            if self._whole_hit[state][0]:
                found.append(self._whole_hit[state])
        return min(found, key=lambda hit: (hit[1], -hit[0]), default=(0.0, 0))


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their weights, and the logistic model over a text's hits."""

    terms: dict[str, float]
    coefficients: tuple[float, ...] = field(default=(0.0,) * (_FEATURES + 1))


class _Features:
    """Measures of a text's hits: see `of`."""

    def __init__(self, terms: dict[str, float], window: int, room: int = 1_000_000):
        self._trie, self._window, self._room = MisspellingTrie(terms), window, room
        self._hits: dict[str, tuple[float, int] | None] = {}

    def _quoted(self, tokens: list[str], at: int) -> bool:
        """Whether the words around a hit show a quotation: quote marks on both sides, or a reporting word."""
        before, after = tokens[max(0, at - self._window) : at], tokens[at + 1 : at + 1 + self._window]
        opened = any(q in t for t in before for q in _QUOTES) or tokens[at][0] in _QUOTES
        closed = any(q in t for t in after for q in _QUOTES) or tokens[at][-1] in _QUOTES
        return (opened and closed) or any(plain(t) in REPORTING_WORDS for t in before)

    def of(self, text: str | None) -> list[float]:
        """Weights of exact, misspelled and quoted hits, the weightiest, hits per word, and whether there is any."""
        tokens, hits = (text or "").split(), self._hits
        if len(hits) > self._room:
            hits.clear()
        for token in set(tokens).difference(hits):
            weight, edits = self._trie.find(plain(token))
            hits[token] = (weight, edits) if weight else None
        sums, most, n = [0.0, 0.0, 0.0], 0.0, 0
        for at, hit in enumerate(map(hits.__getitem__, tokens)):
            if hit:
                weight, edits = hit
                quoted = self._quoted(tokens, at)
                sums[2 if quoted else edits] += weight
                most = max(most, weight * (0.3 if quoted else 1.0))
                n += 1
        return [*np.log1p(sums), most, min(1.0, 20 * n / (len(tokens) + 1)), float(n > 0)]


def _term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, clean): in how many texts of either label each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {plain(token) for token in (text or "").split()}
                counts[label].update({term for word in words if word for term in terms_of(word)})
        terms = list(counts[1])
        clean = [(t, n) for t, n in counts[0].items() if t not in counts[1]]
        columns = [terms + [t for t, _ in clean], [counts[1][t] for t in terms] + [0] * len(clean)]
        columns.append([counts[0][t] for t in terms] + [n for _, n in clean])
        yield pa.RecordBatch.from_pydict(dict(zip(("term", "toxic", "clean"), columns)))

    return sample.mapInArrow(count, "term string, toxic long, clean long")


def _choose_terms(counts: list, toxic_texts: int, clean_texts: int, most_terms: int) -> dict[str, float]:
    """The terms that best tell toxic texts, with log odds as weights.

    A beginning goes if a longer one or a whole word stands for nearly all its texts.
    """
    toxic = {row["term"]: row["toxic"] for row in counts}
    chosen = {}
    longer: Counter = Counter()
    for term, n in toxic.items():
        stem = term.rstrip("*")
        shorter = stem[:-1] + "*" if term.endswith("*") else stem + "*"
        longer[shorter] = max(longer[shorter], n)
    for row in counts:
        term, n = row["term"], row["toxic"]
        if term.endswith("*") and longer[term] >= 0.95 * n:
            continue
        odds = ((n + 0.5) / (toxic_texts + 1)) / ((row["clean"] + 0.5) / (clean_texts + 1))
        doubt = 2 * np.sqrt(1 / (n + 0.5) + 1 / (row["clean"] + 0.5))  # two standard errors: keeps chance finds out
        if np.log(odds) - doubt > _LEAST_LOG_ODDS:
            chosen[term] = float(np.log(odds))
    best = sorted(chosen, key=lambda t: (-chosen[t] * np.log1p(toxic[t]), t))
    return {term: chosen[term] for term in best[:most_terms]}


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> np.ndarray:
    """Coefficients, the constant last, by Newton's method with a small ridge."""
    x = np.column_stack((x, np.ones(len(x))))
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty, x.T @ (p - y) / len(x) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _measured(docs: DataFrame, terms: dict[str, float], window: int) -> DataFrame:
    """The measures of each text's hits, in a column `features`."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    schema = T.StructType([*docs.schema.fields, T.StructField("features", T.ArrayType(T.DoubleType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(shared.value, window)
        for batch in batches:
            found = pa.array([features.of(text) for text in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=schema.names)

    return docs.mapInArrow(measure, schema)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 20_000,
    most_terms: int = 400,
    least_texts: int = 4,
    window: int = 6,
) -> ToxicityModel:
    """Fit a model on at most `sample_rows` labelled documents, chosen by a hash of their ids.

    Terms come from three quarters of them and must occur in `least_texts`
    toxic ones; the rest fits the logistic model, so that it sees terms at the
    rate of new texts. Rows with a null id or label are left out. Without toxic
    labels every score is near 0.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
        .withColumn("draw", F.xxhash64("id"))
        .orderBy("draw")
        .limit(sample_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic", (F.pmod("draw", F.lit(4)) == 0).alias("rest"))
    for_terms, for_model = sample.where("not rest").select("text", "toxic"), sample.where("rest").select("text", "toxic")
    sizes = {row["toxic"]: row["count"] for row in for_terms.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    likelier = F.col("toxic") * (clean + 1) > 8 * F.col("clean") * (toxic + 1)
    counts = (
        _term_counts(for_terms)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= least_texts) & likelier)
        .orderBy(F.desc("toxic"), "term")
        .limit(50 * most_terms)
        .collect()
    )
    terms = _choose_terms(counts, toxic, clean, most_terms)
    rows = _measured(for_model, terms, window).select("features", "toxic").collect()  # a quarter of the sample
    x = np.array([row["features"] for row in rows]).reshape(len(rows), _FEATURES)
    y = np.array([row["toxic"] for row in rows], float)
    weights = _fit_logistic(x, y) if len(rows) else np.append(np.zeros(_FEATURES), -5.0)
    return ToxicityModel(terms, tuple(map(float, weights)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score", window: int = 6) -> DataFrame:
    """Add a score from 0 to 1 for every text, higher where it is likelier toxic.

    Only the text counts. Null and empty texts get the score of a text without
    hits. A column named like `score_col` is replaced.
    """
    docs = docs.drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(shared.value.terms, window)
        weights = np.array(shared.value.coefficients)
        for batch in batches:
            x = np.array([features.of(text) for text in batch.column(text_col).to_pylist()]).reshape(len(batch), _FEATURES)
            scores = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(score, schema)
