"""Duplicates, repeated passages, shards, surrogates and toxicity on small made-up rows."""

import random
import re
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chartlytics.llm import lattice_duplicates, near_duplicates, passages, sharding, surrogates, toxicity


def components(links, ids):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_similar_vectors(spark):
    rows = [(i, [float(x) for x in np.random.default_rng(i % 40).standard_normal(5) * (1 + i % 3)]) for i in range(160)]
    odd = [(200, None), (201, [0.0] * 5), (202, [float("nan")] * 5), (203, [None, 1.0, 2.0, 3.0, 4.0]), (204, [])]
    df = spark.createDataFrame(rows + odd + [(None, [1.0] * 5)], "vec_id long, embedding array<double>")
    units = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1)[:, None]
    near = [(a, b) for a, b in np.argwhere(units @ units.T >= 0.95).tolist() if a != b]
    label = components(near, range(160))
    found = lattice_duplicates.group_similar_vectors(df, block_rows=20).collect()
    assert len(found) == 166
    for row in found:
        i = row["vec_id"]
        if i is not None and i < 160:
            assert (row["n_links"], row["component_id"]) == (sum(a == i for a, _ in near), label[i])
        else:
            assert (row["n_links"], row["component_id"], row["kept"]) == (0, i, True)


def test_near_duplicate_documents(spark):
    draw = random.Random(2)
    base = [" ".join(draw.choice("abcdefghij") * 3 for _ in range(60)) for _ in range(12)]
    texts = [None, "", "one TWO", "One two", *base]
    for text in base * 4:
        words = text.split()
        words[draw.randrange(60)] = draw.choice(["X", "yy", words[0]])
        texts.append(" ".join(words).upper() if draw.random() < 0.3 else " ".join(words))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = components(links, range(len(sets)))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bucket string")
    for block_rows in (500, 3):
        found = near_duplicates.group_near_duplicates(df, block_rows=block_rows).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), label[i]) for i in label}


def test_repeated_passages(spark):
    draw = random.Random(3)
    rows = [(i, None if i % 50 == 7 else " ".join(draw.choice("ab") for _ in range(draw.randint(0, 30)))) for i in range(150)]
    rows += [(i + 500, text) for i, text in rows[:40]]
    owner = {}
    for i, text in rows:
        words = (text or "").split()
        for at in range(len(words) - 6):
            owner.setdefault(tuple(words[at : at + 7]), i)
    df = spark.createDataFrame(rows + [(None, "a b " * 9)], "doc_id long, text string")
    for part_rows in (10_000, 7):
        found = passages.remove_repeated_passages(df, window=7, anchor_words=3, part_rows=part_rows).collect()
        kept = {r["doc_id"]: r for r in found}
        assert kept[None]["n_removed"] == 0
        for i, text in rows:
            words = (text or "").split()
            gone = {at + k for at in range(len(words) - 6) if owner[tuple(words[at : at + 7])] < i for k in range(7)}
            assert (kept[i]["text"] or "").split() == [w for at, w in enumerate(words) if at not in gone]
            assert kept[i]["n_removed"] == len(gone)


def test_passages_around_a_common_header_are_dealt_out_by_window(spark):
    texts = [(i, f"x{i} y{i} a b c d e z{i % 10} v{i}", 1, "x", "y") for i in range(200)]
    df = spark.createDataFrame(texts, "doc_id long, text string, shared int, copied string, n_words string")
    for row in passages.remove_repeated_passages(df, window=6, anchor_words=5, part_rows=9).collect():
        i = row["doc_id"]
        assert row["text"] == (texts[i][1] if i < 10 else f"x{i} y{i} v{i}") and (row["shared"], row["copied"]) == (1, "x")


def test_very_long_passages_and_no_texts(spark):
    rows = [(3, "a " * 200_000), (4, "b " + "a " * 300), (5, " ".join(map(str, range(900)))), (6, " ".join(map(str, range(100, 1000))))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in passages.remove_repeated_passages(df).collect()}
    assert found == {3: (200_000, 0), 4: (301, 300), 5: (900, 0), 6: (900, 800)}
    assert passages.remove_repeated_passages(df.limit(0)).collect() == []


def test_shards_have_equal_bytes_with_a_hot_text(spark):
    rows = [(i, "hot text" * 10 if i % 3 == 0 else None if i % 50 == 1 else "é" * (i % 90)) for i in range(3000)]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), shards=4, part_bytes=9000).collect()
    assert {r["doc_id"] for r in found} == set(range(3000))
    shards = {k: [r for r in found if r["shard"] == k] for k in range(4)}
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert sum(sizes) == sum(len((t or "").encode()) + 1 for _, t in rows)
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_surrogates_keep_kind_and_identity(spark):
    # People, numbers and secrets below are made up for this test.
    text = "Mail bob.1@corp.example.com or +1 (716) 555-8176. Mr. John Smith met Mrs. Smith at 27.134.213.116; password=78e7d7d6b1c7"
    df = spark.createDataFrame([(1, text), (2, "again bob.1@corp.example.com"), (3, None), (4, "nothing 12.5")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in surrogates.replace_personal_data(df, "key").collect()}
    made = re.fullmatch(
        r"Mail (\S+@\S+) or \+1 \(\d{3}\) \d{3}-\d{4}\. Mr\. [A-Z][a-z]+ ([A-Z][a-z]+) met Mrs\. ([A-Z][a-z]+) at [\d.]+; password=[0-9a-f]{12}",
        found[1]["text"],
    )
    assert made and made[2] == made[3] and found[2]["text"] == f"again {made[1]}"
    assert not any(v in found[1]["text"] for v in ("bob", "8176", "John", "Smith", "27.134", "78e7"))
    assert (found[3]["text"], found[4]["text"], found[4]["n_replaced"]) == (None, "nothing 12.5", 0)
    values = spark.range(3000).select(F.lit("card").alias("kind"), F.format_string("4%03d", F.col("id") % 1000).alias("value")).distinct()
    few = surrogates.assign_replacements(values.limit(300), "key").collect()
    assert len({r["replacement"] for r in few}) == 300 and not {r["replacement"] for r in few} & {r["value"] for r in few}


def test_only_numbers_with_a_right_check_digit_are_cards(spark):
    # Card numbers made up for this test; the second has a wrong check digit.
    df = spark.createDataFrame([(1, "paid 4539 1488 0343 6467 for order 4539148803436468.")], "doc_id long, text string")
    row = surrogates.replace_personal_data(df, "key").first()
    made = re.fullmatch(r"paid (4\d{3} \d{4} \d{4} \d{4}) for order 4539148803436468\.", row["text"])
    assert made and made[1] != "4539 1488 0343 6467" and row["n_replaced"] == 1
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(made[1].replace(" ", "")))]
    assert sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_values_in_a_row_of_numbers(spark):
    # Numbers made up for this test.
    card, phones = "4539 1488 0343 6467", ["555-123-4567", "555-987-6543"]
    rows = {
        f"{card} 12/27": [card],
        f"{phones[0]} {phones[1]}": phones,
        f"no 42 {card} {phones[0]} 7": [card, phones[0]],
        f"{card} 27.134.213.116": [card, "27.134.213.116"],
        f"{card} 12bob@corp.example.com": [card, "12bob@corp.example.com"],
        f"{card} {card} 123-45-6789": [card, "123-45-6789"],
        "10 20 30 40 50 60 70 81": [],
    }
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [r["text"] for r in surrogates.replace_personal_data(df, "key").orderBy("doc_id").collect()]
    for (text, values), new in zip(rows.items(), found):
        form = re.escape(text)
        for value in values:
            assert value not in new
            form = form.replace(re.escape(value), r"[\w@.-]+" if "." in value else re.sub(r"\d", r"\\d", re.escape(value)))
        assert re.fullmatch(form, new), (text, new)


def test_long_secrets_are_replaced_to_their_end(spark):
    # Secrets made up for this test.
    secret = "".join(random.Random(6).choices("abcdefghijkmnpqrstuvwxyz", k=300_000))
    df = spark.createDataFrame([(1, f"token={secret[:5000]} end"), (2, f"token={secret}")], "doc_id long, text string")
    for row in surrogates.replace_personal_data(df, "key").collect():
        size = 5000 if row["doc_id"] == 1 else len(secret)
        made = re.fullmatch(r"token=([a-z]+)( end)?", row["text"])[1]
        assert len(made) == size and not any(secret[k : k + 12] in made for k in range(0, size, 997))
        assert sum(a == b for a, b in zip(made, secret)) < 0.1 * size


def test_secrets_whose_label_has_further_words(spark):
    # Secrets made up for this test.
    labels = ["access_token=", "client_secret=", "DB_PASSWORD=", "AWS_SECRET_ACCESS_KEY=", '"my-api_key": "', "--client_token=", "a: clé_token = "]
    df = spark.createDataFrame([(i, f"set {label}k3yk3yk3y") for i, label in enumerate(labels)], "doc_id long, text string")
    for row in surrogates.replace_personal_data(df, "key").collect():
        label = labels[row["doc_id"]]
        assert re.fullmatch(re.escape(f"set {label}") + "[a-z][0-9][a-z]{2}[0-9][a-z]{2}[0-9][a-z]", row["text"])
        assert "k3yk3yk3y" not in row["text"] and row["n_replaced"] == 1


def test_phone_numbers_in_parentheses(spark):
    # Numbers made up for this test.
    df = spark.createDataFrame([(1, "call (555-123-4567) or ((716) 555-8176)")], "doc_id long, text string")
    row = surrogates.replace_personal_data(df, "key").first()
    assert re.fullmatch(r"call \(\d{3}-\d{3}-\d{4}\) or \(\(\d{3}\) \d{3}-\d{4}\)", row["text"])
    assert row["n_replaced"] == 2 and "4567" not in row["text"] and "8176" not in row["text"]


def test_masked_secrets_stay_and_others_keep_their_script(spark):
    # Secrets made up for this test.
    texts = ["password=********", "pwd: ••••••••, ok", "secret=......", "password=пароль", "token=ΚΛΕΙΔΙ", "secret=秘密山川秘密", "pwd=$!$!%%&?"]
    texts += [f"token=$$$$$-{d}" for d in range(10)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in surrogates.replace_personal_data(df, "key").orderBy("doc_id").collect()]
    assert found[:3] == texts[:3]
    assert re.fullmatch("password=[а-я]{6}", found[3]) and re.fullmatch("token=[Α-Ω]{6}", found[4])
    assert re.fullmatch("secret=[\u4e00-\u9fff]{6}", found[5]) and re.fullmatch(r"pwd=[^\w\s]{8}", found[6])
    assert len(set(found)) == len(texts) and not set(found[3:]) & set(texts)
    digits = spark.range(1000).select(F.lit("phone").alias("kind"), F.format_string("+12%03d", "id").alias("value"))
    made = {r["replacement"] for r in surrogates.assign_replacements(digits, "key").collect()}
    assert len(made) == 1000 and not made & {f"+12{i:03d}" for i in range(1000)}


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("aeioubdgklmn", k=6)) for _ in range(300)]

    def text(toxic):
        made = draw.choices(words, k=40)
        if toxic:
            made[draw.randrange(40)] = draw.choice(["grumbold", "grumbold", "snorvek"])
        return " ".join(made)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(df.select("doc_id", "text"), df.where("doc_id < 1000").select("doc_id", "toxic"))
    # Misspelled on purpose.
    new = df.where("doc_id >= 1000").union(spark.createDataFrame([(9001, text(0) + " grumbld", 1), (9002, None, 0), (9003, "", 0)], df.schema))
    for row in toxicity.score_toxicity(new, model).collect():
        assert (row["score"] >= 0.3) == bool(row["toxic"])


def test_links_of_a_bucket_join_what_all_similar_pairs_join():
    draw = np.random.default_rng(5)
    bases = [draw.integers(0, 10**9, 40) for _ in range(6)]
    sets = [np.unique(np.where(draw.random(40) < 0.12, draw.integers(0, 10**9, 40), bases[k % 6])) for k in range(90)]
    sets.append(np.array([], np.int64))
    ids = range(len(sets))
    common = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a in ids for b in range(a)}
    pairs = [(a, b) for (a, b), n in common.items() if n and 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    column, everyone, even = pa.array([s.tolist() for s in sets], pa.list_(pa.int64())), np.ones(len(sets), bool), np.arange(len(sets)) % 2 == 0

    found = near_duplicates.joining_links(column, np.arange(len(sets)), everyone, everyone, 75)
    label = components(pairs, ids)
    assert components(found, ids) == label
    assert len(found) == len(sets) - len(set(label.values())) < len(pairs)
    across = near_duplicates.joining_links(column, np.arange(len(sets)), even, ~even, 75)
    assert components(across, ids) == components([(a, b) for a, b in pairs if (a - b) % 2], ids)


def test_names_are_replaced_wherever_they_stand_in_a_text(spark):
    # People, addresses and secrets made up for this test.
    gone = {
        "Mr. John Smith arrived. Later Smith left, and John Smith called. Blacksmith Smithson": ["John", "Smith "],
        "Dr. Jane Roe and Prof. Li Wei": ["Jane", "Roe", "Li", "Wei"],
        "Authorization: Bearer k3yk3yk3y.k3y": ["k3yk3y"],
        "api key: k3yk3yk3y": ["k3yk3y"],
        "from 2001:db8:85a3:0:0:8a2e:370:7334 or 2001:db8::7334 at 10:20:30": ["85a3", "db8", "7334"],
        "call 020 7946 0958 or 07700 900123": ["7946", "0958", "7700", "900123"],
    }
    df = spark.createDataFrame(list(enumerate(gone)), "doc_id long, text string")
    found = [r["text"] for r in surrogates.replace_personal_data(df, "key").orderBy("doc_id").collect()]
    for text, values in zip(found, gone.values()):
        assert not any(value in text for value in values), text
    first, last, again, given, family = re.fullmatch(r"Mr\. (\w+) (\w+) arrived\. Later (\w+) left, and (\w+) (\w+) called\. Blacksmith Smithson", found[0]).groups()
    assert (first, last, last) == (given, again, family)
    assert re.fullmatch(r"from [0-9a-f:]{32} or [0-9a-f:]{14} at 10:20:30", found[4]) or found[4].endswith("at 10:20:30")


def test_long_runs_of_punctuation_take_no_longer_than_words(spark):
    df = spark.createDataFrame([(1, "-" * 1_000_000), (2, "a." * 300_000), (3, "." * 500_000 + " bob@corp.example.com")], "doc_id long, text string")
    begin = time.monotonic()
    assert [r["n_replaced"] for r in surrogates.replace_personal_data(df, "key").orderBy("doc_id").collect()] == [0, 0, 1]
    assert time.monotonic() - begin < 60
