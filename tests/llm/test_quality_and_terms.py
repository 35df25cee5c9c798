"""Quality measures and the search for misspelled terms, compared with plain Python. All texts and terms are made up."""

import random
import re

import pytest

from chartlytics.llm.repetition import REPORT, quality_report
from chartlytics.llm.toxicity import _SHORTEST_MISSPELLED, MisspellingTrie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text, window=8):
    """The measures of a text in the order of REPORT, by trying all places."""
    text = text or ""
    words, seen, copies = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        copies += bool(WORD.search(line)) and line in seen
        seen.add(line)
    places = range(len(words) - window + 1)
    runs = [words[i : i + window] for i in places]
    repeated, covered, longest = set(), set(), 0
    for i in places:
        if runs.count(runs[i]) > 1:
            repeated.update(range(i, i + window))
        for j in places:
            if i != j:
                length = next((k for k in range(len(words)) if max(i, j) + k == len(words) or words[i + k] != words[j + k]), 0)
                if length >= window:
                    covered.update(range(i, i + length))
                    longest = max(longest, length)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    kept = not failed and 100 * len(covered) <= 30 * len(words) and longest <= 100
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (len(words), len("".join(words)), symbols, copies, len(repeated), len(covered), longest, failed, kept)


def odd_texts():
    draw = random.Random(3)
    made = [None, "", " \n\t", "word", "x " * 60, "same line\nsame line\n\n \n \nsame line", "é 漢字 😀 #$ <b>\x1c\xa0"]
    for _ in range(150):
        words = [draw.choice("abcdefghijkl") + draw.choice(["", "é", "#", "1"]) for _ in range(draw.randint(1, 90))]
        at, size = draw.randrange(len(words)), draw.randint(0, 25)
        words += words[at : at + size]
        made.append("".join(w + draw.choice([" ", " ", "\n", "\t ", "\r\n"]) for w in words))
    return made + made[:20]


def test_quality_measures_equal_a_plain_count(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(3)
    rows = quality_report(docs).collect()
    assert len(rows) == len(texts)
    found = {row["doc_id"]: tuple(row[name] for name in REPORT.names) for row in rows}
    assert found == {i: measured(text) for i, text in enumerate(texts)}
    assert {kept for *_, kept in found.values()} == {True, False}


def test_no_documents_have_no_report(spark):
    assert quality_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
        above = row
    return above[-1]


def best_match(terms, word):
    hits = []
    for term, weight in terms.items():
        stem = term.rstrip("*")
        ends = range(1, len(word) + 1) if term.endswith("*") else [len(word)]
        edits = min((distance(stem, word[:end]) for end in ends), default=9)
        if edits <= (len(stem) >= _SHORTEST_MISSPELLED):
            hits.append((edits, -weight))
    edits, weight = min(hits, default=(0, 0.0))
    return -weight, edits


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_misspelled_terms_equal_a_search_of_all_terms(letters):
    draw = random.Random(8)
    name = lambda low, high: "".join(draw.choices(letters, k=draw.randint(low, high)))
    terms = {name(3, 9) + draw.choice(["", "*"]): draw.randint(1, 9) / 2 for _ in range(12)}
    trie = MisspellingTrie(terms)
    words = ["", *terms, *(name(1, 12) for _ in range(3000))]
    assert [trie.find(word) for word in words] == [best_match(terms, word) for word in words]
