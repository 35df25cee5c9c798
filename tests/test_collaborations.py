"""Collaboration groups compared with a search from every artist."""

import random

from chartlytics.operators.collaborations import artist_collaboration_groups


def expected(tracks):
    near = {}
    for names in tracks:
        named = {n for n in names or [] if n}
        for name in named:
            near.setdefault(name, set()).update(named - {name})
    rows = set()
    for name in near:
        group, ahead = {name}, [name]
        while ahead:
            for other in near[ahead.pop()] - group:
                group.add(other)
                ahead.append(other)
        rows.add((name, min(group), len(group), len(near[name])))
    return rows


def test_groups_equal_a_search_from_every_artist(spark):
    draw = random.Random(5)
    chain = [f"link {i:03}" for i in range(120)]
    draw.shuffle(chain)
    tracks = [list(pair) for pair in zip(chain, chain[1:])]  # far longer than a few rounds of naming neighbours reach
    tracks += [[draw.choice("ABCDEFGHÉ😀") + str(draw.randrange(12)) for _ in range(draw.randint(1, 4))] for _ in range(40)]
    tracks += [None, [], [None], ["", None], ["alone"], ["alone", "alone"], [None, "x", "", "y"], *tracks[:5]]
    draw.shuffle(tracks)
    found = artist_collaboration_groups(spark.createDataFrame([(t,) for t in tracks], "artists array<string>")).collect()
    assert sorted(map(tuple, found)) == sorted(expected(tracks))


def test_no_tracks_give_no_groups(spark):
    assert artist_collaboration_groups(spark.createDataFrame([], "artists array<string>")).collect() == []
