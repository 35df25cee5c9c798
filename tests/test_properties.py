"""Property tests: random dirty documents against the brute-force rules.

Every document, title and rank here is generated for the test.
"""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from fixtures import Landing
from chartlytics.operators import entries as ops
from chartlytics.operators import mart

ranks = st.one_of(
    st.integers(-3, 105),
    st.integers(-(2**40), 2**40),
    st.floats(-5, 105, allow_nan=False, allow_infinity=False).map(lambda f: round(f, 2)),
    st.booleans(),
    st.none(),
    st.sampled_from(["7", " 7 ", "3.7", "-", "", "1_0", "+4", "\t12\n", "2147483648", "abc"]),
)
names = st.one_of(
    st.none(),
    st.sampled_from(["", "  ", "\t Snow ", "Ann", "ANN", "ann ", "Ça", "a \"b\", c", " x　"]),
    st.integers(0, 3000),
)
dates = st.sampled_from(["2020-01-04", "2020-1-11", "2020-02-30", "2020", "0000-01-04",
                         " 2020-01-04", "1999-12-25", None, 20200104])


@st.composite
def entry(draw):
    e = {}
    for field, values in [("song", names), ("artist", names), ("this_week", ranks),
                          ("last_week", ranks), ("peak_position", ranks), ("weeks_on_chart", ranks)]:
        if draw(st.integers(0, 9)) > 0:
            e[field] = draw(values)
    return e


@st.composite
def content(draw):
    kind = draw(st.integers(0, 19))
    if kind == 0:
        return draw(st.sampled_from(["", "{", "[]", "null", '{"data": 5}', '{"data": [1]}', '{"data": [null]}']))
    doc = {}
    if draw(st.booleans()) or kind > 3:
        doc["date"] = draw(dates)
    if kind != 1:
        doc["data"] = draw(st.lists(entry(), max_size=6))
    return json.dumps(doc, ensure_ascii=draw(st.booleans()))


@st.composite
def landings(draw):
    lz = Landing()
    for _ in range(draw(st.integers(1, 12))):
        chart = draw(st.sampled_from(["pulse-100", "folk-ee"]))
        week = draw(st.sampled_from(["2020-01-04", "2020-01-11", "2020-01-18"]))
        lz.land(chart, week, draw(content()), suffix=draw(st.sampled_from([".json", ".json", ".txt"])))
    return lz


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lz=landings())
def test_entries_and_counts_follow_the_rules(spark, lz):
    files = lz.frame(spark)
    rows = lz.dicts()
    assert Counter(map(tuple, ops.entries_table(files).collect())) == Counter(brute.entries_table(rows))
    assert Counter(map(tuple, ops.filter_valid_entries(files).collect())) == Counter(
        brute.filter_valid_entries(rows))
    weekly = Counter(r[:4] for r in brute.weekly_number_ones(rows))
    assert Counter(map(tuple, mart.weekly_number_ones(files).collect())) == weekly
    counts = ops.ingest_counts(files).collect()[0]
    docs = brute.documents(rows)
    assert counts.parsed_records == sum(len(d.get("data") or []) for *_x, d in docs)
    assert counts.cleaned_records == len(brute.filter_valid_entries(rows))
