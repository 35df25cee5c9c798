"""Periodic runs compared with a search of every period at every place."""

import random

import numpy as np
import pytest

from chartlytics.llm.word_runs import collapse_runs, find_runs
from chartlytics.llm.words import mix


def every_run(words, least=24, repeats=3):
    """All maximal runs with their smallest periods, by trying all periods."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        begin = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and begin is None:
                begin = i
            if not same and begin is not None:
                if i + q - begin >= max(least, repeats * q):
                    found.setdefault((begin, i + q), q)
                begin = None
    return sorted((begin, q, end) for (begin, end), q in found.items())


def periodic_words(draw):
    """Made-up words in which units with repeats of their own are repeated, with some changes."""
    words = []
    while len(words) < draw.choice([30, 200, 700]):
        unit = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randint(1, draw.choice([4, 20, 90])))
        if draw.random() < 0.4:
            unit = unit[:1] * draw.randint(1, 30) + unit
        words += (unit * draw.randint(1, 6))[: draw.randint(1, 400)]
        if draw.random() < 0.3:
            words[draw.randrange(len(words))] = draw.choice("abz")
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_those_of_an_exhaustive_search(seed):
    draw = random.Random(seed)
    for _ in range(15):
        words = periodic_words(draw)
        symbols = mix(np.array([ord(w) for w in words], np.uint64))
        assert [(b, q, e) for b, e, q in find_runs(symbols, len(words)).tolist()] == every_run(words)


def test_collapsed_texts(spark):
    draw = random.Random(9)
    unit = [f"w{i}" for i in range(1500)]
    texts = [None, "", " \n\t ", "one", "a " * 23, "a " * 24, "é b  c\n" * 12, " ".join(unit * 4 + ["end"])]
    texts += [draw.choice([" ", "\n "]).join(periodic_words(draw)) for _ in range(40)]
    texts += texts[-3:]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = collapse_runs(df).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        want = every_run(words) if len(words) < 6000 else [(0, 1500, 6000)]
        assert [(r["start"], r["period"], r["start"] + r["length"]) for r in row["runs"]] == want
        gone = {i for begin, q, end in want for i in range(begin + q, end)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert collapse_runs(df.limit(0)).collect() == []
