"""Joint credits resolved into artists, against values worked out by hand."""

from chartlytics.operators.credits import artist_credits, credit_roles, credit_totals

ENTRIES = [
    ("one", "Rain"),
    ("one", "Rain"),
    ("two", "Snow"),
    ("two", "Rain & Snow"),  # both chart alone
    ("six", "Rain AND Snow feat. Hail, Rain"),  # Hail does not chart alone, so the guest piece stays whole
    ("six", "Salt & Rain"),
    ("ten", "Wind Featuring Rain Featuring Wind"),  # Wind leads and counts once
    ("ten", " Feat. Snow"),  # nobody leads
    ("ten", ""),
    ("ten", None),
    (None, "Snow"),
]


def test_credits_resolve_into_artists(spark):
    credits = credit_totals(spark.createDataFrame(ENTRIES, "song string, artist string"))
    roles = credit_roles(credits)
    found = {row["artist"]: tuple(row)[1:] for row in artist_credits(credits, roles).collect()}
    assert found == {
        "Rain": (4, 1, 4),
        "Snow": (4, 1, 5),
        "Hail, Rain": (0, 1, 1),
        "Salt & Rain": (1, 0, 1),
        "Wind": (1, 0, 1),
    }
    assert ("Rain AND Snow feat. Hail, Rain", "Hail, Rain", False) in set(map(tuple, roles.collect()))


def test_no_entries_give_no_artists(spark):
    credits = credit_totals(spark.createDataFrame([], "song string, artist string"))
    assert artist_credits(credits, credit_roles(credits)).collect() == []
