"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations give all coordinates of a signature: the first scatters a
text's shingles over a circle of 2**32 places, the second ranks the places and
is turned by one place for each further coordinate. Texts that agree in a band
of coordinates are candidates. A candidate is first compared with the least
document of its bands. Documents of one bucket that are still in different
groups then meet in blocks, where shared shingles are counted for all of them,
so that no link is lost to the short cut; only links that join groups leave a
block. Only exact similarities on whole shingle sets link documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.llm.components import connected_components
from chartlytics.llm.tables import free_name, sorted_groups, stored
from chartlytics.llm.words import Words, mix, slices

_BLOCK = 1 << 15


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit hashes.

    A shingle is `size` consecutive words, A-Z taken as a-z. A text with fewer
    words is one shingle; one without words has none.
    """
    words = Words(texts, lower=True)
    hashes, counts = words.hashes(), np.diff(words.first)
    begin, runs = words.runs(hashes, size)
    ends = np.searchsorted(begin, words.first)
    sets = [np.unique(runs[a:b]) if b - a > 1 else runs[a:b] for a, b in zip(ends, ends[1:])]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            begin, runs = words.runs(hashes, few)
            whole = mix(runs[np.searchsorted(begin, words.first[short])] + np.uint64(few))
            for i, shingle in zip(short, whole):
                sets[i] = np.array([shingle])
    return sets


def _rank(places: np.ndarray) -> np.ndarray:
    """The second permutation: a one-to-one scramble of 32-bit places, done in the given array."""
    places ^= places >> np.uint32(16)
    places *= np.uint32(0x85EBCA6B)
    places ^= places >> np.uint32(13)
    places *= np.uint32(0xC2B2AE35)
    places ^= places >> np.uint32(16)
    return places


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """The circulant MinHash of each set, one row per set; none of the sets may be empty."""
    result = np.empty((len(sets), length), np.uint32)
    sizes = np.array([len(s) for s in sets])
    first = 0
    while first < len(sets):
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), _BLOCK)))
        places = (mix(np.concatenate(sets[first:last])) >> np.uint64(32)).astype(np.uint32)
        begin = np.concatenate(([0], np.cumsum(sizes[first:last])[:-1]))
        for turn in range(length):
            result[first:last, turn] = np.minimum.reduceat(_rank(places + np.uint32(turn)), begin)
        first = last
    return result


def _signed(docs: DataFrame, id_col: str, text_col: str, size: int, bands: int, rows: int) -> DataFrame:
    """id, n_shingles, two hashes of the whole set and one key for each band of its signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.array([pow(0x9E3779B97F4A7C15, k + 1, 2**64) for k in range(rows)], np.uint64)
        for batch in batches:
            for part in slices(batch, text_col):
                sets = shingle_sets(part.column(text_col), size)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = np.zeros((len(sets), bands), np.uint64)
                if full:
                    bands_of = signatures([sets[i] for i in full], bands * rows).reshape(len(full), bands, rows)
                    keys[full] = mix((bands_of * steps).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                whole = [np.array([f(s) for s in sets], np.uint64) for f in (np.sum, lambda s: np.sum(mix(s)))]
                offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(id_col).cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(w.view(np.int64)) for w in whole),
                        pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return docs.select(id_col, text_col).mapInArrow(
        sign, "id long, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose exact similarity is high enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                links = []
                for one, two in zip(shingle_sets(part.column("text_a"), size), shingle_sets(part.column("text_b"), size)):
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    links.append(100 * both >= percent * (len(one) + len(two) - both) > 0)
                yield part.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    return (
        pairs.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """id and shingles of each text."""

    def list_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(offsets, values)], names=["id", "shingles"]
                )

    return texts.select("id", "text").mapInArrow(list_, "id long, shingles array<long>")


def joining_links(
    sets: pa.ListArray, labels: np.ndarray, asking: np.ndarray, asked: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Places of similar sets, one of `asking` and one of `asked`, whose links join all labels that any such link joins."""
    sizes = np.asarray(sets.value_lengths(), np.int64)
    ends = np.cumsum(sizes)
    _, shingle = np.unique(np.asarray(sets.flatten()), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    listed = np.flatnonzero(asked[owner])
    listed = listed[np.argsort(shingle[listed], kind="stable")]
    holders = owner[listed]
    held = np.bincount(shingle[listed], minlength=shingle.max(initial=-1) + 1)
    first = np.cumsum(held) - held
    labels = labels.copy()
    links = []
    for one in np.flatnonzero(asking):
        own = shingle[ends[one] - sizes[one] : ends[one]]
        many = held[own]
        at = np.repeat(first[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        both = np.bincount(holders[at], minlength=len(sets))
        similar = (both > 0) & (100 * both >= percent * (sizes[one] + sizes - both)) & (labels != labels[one])
        if similar.any():
            others = np.flatnonzero(similar)
            joined, place = np.unique(labels[others], return_index=True)
            links += [(one, other) for other in others[place]]
            labels[np.isin(labels, joined)] = labels[one]
    return links


def _links_in_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join groups, from documents that meet in blocks of a bucket."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "low", "high"]):
            group = group.combine_chunks()
            ids, labels, part = (np.asarray(group.column(c)) for c in ("id", "label", "part"))
            low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
            asking, asked = part == low, part == high
            if low == high:
                names, label, members = np.unique(labels, return_inverse=True, return_counts=True)
                asking = label != members.argmax()
            links = joining_links(group.column("shingles").chunk(0), labels, asking, asked, percent)
            if links:
                one, two = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[one]), pa.array(ids[two])], names=["a", "b"])

    return blocks.mapInArrow(link, "a long, b long")


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
    bands: int = 24,
    rows: int = 4,
    block_rows: int = 500,
) -> DataFrame:
    """Add n_shingles, component_id and kept to every document.

    Documents are linked where their sets of shingles share at least `percent`
    of 100 parts of their union; component_id is the least id that links reach,
    and kept marks the document of that id. With the given bands a pair at 75
    percent is found with a chance over 0.9998. Texts without words link with
    nothing. Ids are whole numbers; rows without one link with nothing, have no
    component and are kept; rows that share an id are one document. Columns
    named like an added one are replaced.
    """
    docs = docs.drop("n_shingles", "component_id", "kept")
    signed = stored(_signed(docs, id_col, text_col, shingle_words, bands, rows), "signatures")
    known = signed.where("id is not null and n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    sets = known.groupBy(*same).agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"))
    equal = known.join(sets.select(*same, "first"), same).where("id <> first").select("id", "first")

    buckets = sets.select(F.explode("bands").alias("bucket"), F.col("first").alias("id"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    members = stored(buckets.join(shared.select("bucket", "least"), "bucket"), "bucket-members")
    texts = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(
            members.select("id").distinct(), "id", "left_semi"
        ),
        "candidate-texts",
    )
    first_pairs = members.where("id <> least").groupBy("id").agg(F.min("least").alias("b")).toDF("a", "b")
    links = stored(equal.toDF("a", "b").union(_confirmed(first_pairs, texts, shingle_words, percent)), "first-links")
    groups = connected_components(links)

    labelled = stored(
        members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
            "bucket", "id", F.coalesce("component", "id").alias("label")
        ),
        "bucket-labels",
    )
    mixed = (
        labelled.groupBy("bucket")
        .agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count(F.lit(1)).alias("members"))
        .where("x < y")
        .select("bucket", F.ceil(F.col("members") / block_rows).cast("int").alias("parts"))
    )
    open_ = stored(labelled.join(mixed, "bucket"), "mixed-buckets")
    sets = stored(_sets(texts.join(open_.select("id").distinct(), "id", "left_semi"), shingle_words), "candidate-sets")
    blocks = (
        open_.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "with"))
        .withColumn("high", F.greatest("part", "with"))
        .drop("parts", "with")
        .join(sets, "id")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
    )
    groups = connected_components(links.union(_links_in_blocks(blocks, percent)))

    key, node = free_name("_id", docs), free_name("_node", docs)
    found = (
        signed.where("id is not null")
        .groupBy(F.col("id").alias(node))
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(groups.withColumnRenamed("node", node), node, "left")
        .select(node, "n_shingles", F.coalesce("component", node).alias("component_id"))
    )
    return (
        docs.withColumn(key, F.col(id_col).cast("long"))
        .join(found, F.col(key) == F.col(node), "left")
        .withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0)).cast("bigint"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
        .drop(key, node)
    )
