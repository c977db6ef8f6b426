"""Near-duplicate documents by probability Jaccard signatures.

A document is a weighted set of five-word shingles. Every shingle emits points
of a Poisson process whose rate is its weight; each point falls on one register
of the signature, which keeps the shingle that arrived first. A shingle stops
when its next point is later than all registers, so most stop at once. Two
registers agree with the probability that weighs shared against all shingles.
Signatures are cut into bands; documents that share a band are compared with a
few representatives of the band's bucket on their actual shingles, and links of
0.8 or more join documents into classes. If a bucket then still holds several
classes, as among documents on one template, its documents are matched once more
by their rarest shingles, of which similar documents share at least one. All pairs
of different classes that share one are compared, so no link in a bucket is lost.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.llm.texts import annotate, quoted, words, written
from papertrail.operators.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
HUBS = 4
CHUNK = 2048


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(found: list[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of some words as sorted 64-bit hashes, and how often each occurs.

    Fewer words than a shingle are one shingle; no words are none.
    """
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(codes))
    if not size:
        return codes, np.zeros(0, np.int64)
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - size + 1 + k]
    return np.unique(mix(total), return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], registers: int = BANDS * ROWS) -> np.ndarray:
    """The shingle that arrived first at each register, for every weighted set; 0 for an empty set."""
    lengths = np.array([len(s) for s, _ in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    shingle = np.concatenate([s for s, _ in sets]) if len(sets) else np.zeros(0, np.uint64)
    rate = 1 + np.log(np.concatenate([c for _, c in sets])) if len(sets) else np.zeros(0)
    first = np.full(len(sets) * registers, np.inf)
    winner = np.zeros(len(sets) * registers, np.uint64)
    latest = np.full(len(sets), np.inf)
    time, state = np.zeros(len(owner)), shingle
    while len(owner):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / rate
        early = time < latest[owner]
        owner, shingle, rate, time, state = (x[early] for x in (owner, shingle, rate, time, state))
        at = owner * registers + (mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = shingle[won]
        running = np.unique(owner)
        latest[running] = first.reshape(-1, registers)[running].max(axis=1)
    return winner.reshape(-1, registers)


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of each signature."""
    rows = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        keys = mix(keys + rows[:, :, k])
    return keys.view(np.int64)


def describe(texts: list[bytes | None]) -> tuple[list, list]:
    """Identity of each text's words (of the text itself, if it has none; null for null), and its bands."""
    same, bands = [], []
    for i in range(0, len(texts), CHUNK):
        part = texts[i : i + CHUNK]
        found = [words(t) for t in part]
        same += [None if t is None else xxhash.xxh3_128_digest(b" ".join(w) or b"\n" + t) for t, w in zip(part, found, strict=True)]
        keys = band_keys(signatures([shingles(w) for w in found]))
        bands += [k if w else [] for k, w in zip(keys, found, strict=True)]
    return same, bands


def candidates(rows: DataFrame) -> DataFrame:
    """Pairs worth comparing, from rows ``id, bucket``: every document with up to ``HUBS`` representatives of its buckets.

    A bucket's documents are dealt into a few slots by a hash, and the smallest
    id of each slot represents it. The number of pairs so follows the number of
    documents, however large a bucket is.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(HUBS))
    hubs = rows.groupBy("bucket").agg(
        F.count("*").alias("n"), *(F.min(F.when(slot == k, F.col("id"))).alias(f"hub{k}") for k in range(HUBS)))
    hubs = hubs.where("n > 1").select("bucket", F.array(*(f"hub{k}" for k in range(HUBS))).alias("hubs"))
    pairs = rows.join(hubs, "bucket").select("id", F.explode("hubs").alias("hub")).where("id <> hub")
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def unsettled(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Ids of the documents in buckets that hold three or more documents and more than one class."""
    rows = rows.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("class", F.coalesce("component", "id"))
    mixed = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    return rows.join(mixed.where("n > 2 AND low <> high"), "bucket").select("id").distinct()


def rarest_shingles(docs: DataFrame) -> DataFrame:
    """``id, bucket, size, after``: the rarest shingles of every document, how many it has, and how many are less rare.

    They are so many that two documents of the wanted similarity, which share
    most of their shingles, cannot have all these apart.
    """
    sets = annotate(docs, "text", "shingles array<long>", lambda texts: ([shingles(words(t))[0].view(np.int64) for t in texts],), keep_text=False)
    rows = sets.distinct().select("id", F.xxhash64("shingles").alias("set"), F.size("shingles").alias("size"), F.explode("shingles").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("id", "set", "size")
    rows = rows.join(shared, "bucket").withColumns({
        "place": F.row_number().over(own.orderBy("n", "bucket")), "n_shared": F.count("*").over(own)})
    # Shingles that no other document has are the rarest, and take the first places.
    needed = F.col("size") - F.floor(F.col("size") * SIMILARITY) + 1
    rows = rows.withColumn("after", F.col("n_shared") - F.col("place"))
    return rows.where(F.col("size") - F.col("after") <= needed).select("id", "bucket", "size", "after")


def rare_candidates(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs of different classes that share one of their rarest shingles and may be similar.

    ``rows`` are ``id, bucket, size, after`` and ``classes`` are ``node,
    component``; a document that is not in them is its own class. The largest
    class of a shingle is joined with the others only, not with itself. From
    the rarest shingle that two documents share, they can have no more in common
    than the fewer that follow it; where these are too few, the pair is left out.
    """
    rows = rows.join(classes.toDF("id", "class"), "id", "left").withColumn("class", F.coalesce("class", "id"))
    sizes = rows.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("n"))
    rows = rows.join(largest.where("n > 1").drop("n"), "bucket")
    others = rows.where("class <> largest").select(
        "bucket", F.col("id").alias("a"), F.col("class").alias("class_a"), F.col("size").alias("size_a"), F.col("after").alias("after_a"))
    pairs = others.join(rows, "bucket").where("class_a <> class AND (class = largest OR a < id)")
    wanted = F.floor((F.col("size_a") + F.col("size")) * (SIMILARITY / (1 + SIMILARITY)))
    pairs = pairs.where(1 + F.least("after_a", "after") >= wanted)
    return pairs.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()


@lru_cache(maxsize=8)
def shingle_set(text: bytes) -> np.ndarray:
    return shingles(words(text))[0]


def similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two texts' shingle sets."""
    x, y = shingle_set(a), shingle_set(b)
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return 0.0
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / max(1, len(x) + len(y) - shared)


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are near-duplicates."""
    compare = F.pandas_udf(
        lambda a, b: a.combine(b, lambda x, y: similarity(x.encode(), y.encode())).astype(float), "double")
    sides = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return sides.where(compare("text_a", "text_b") >= SIMILARITY).select("a", "b")


def near_duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id, class_id``, the smallest id of its class.

    Documents with the same words are copies. Texts without words are copies
    only of equal texts, and null texts stand alone. Rows of one id are one
    document, whatever their texts, and give one row; rows with a null id are
    left out.
    """
    docs = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
    described = written(spark, annotate(docs, "text", "same binary, bands array<long>", describe, keep_text=False), "signatures")
    described = described.withColumn("same", F.coalesce("same", F.col("id").cast("string").cast("binary")))
    copies = described.groupBy("same").agg(F.min("id").alias("first"))
    members = written(spark, described.join(copies, "same").select("id", "first", F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")), "copies")
    buckets = members.select("id", F.explode("bands").alias("bucket")).distinct()
    pairs = written(spark, candidates(buckets), "candidates")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # The ids grow with the corpus, so the same plan serves every size: both sides meet in a sorted join.
    texts = written(spark, docs.join(needed.hint("merge"), "id", "left_semi"), "candidate-texts")

    # An id with several texts links the copies of each.
    firsts = members.groupBy("id").agg(F.min("first").alias("first"), F.max("first").alias("last"))
    links = similar(pairs, texts).unionByName(members.join(firsts.where("first <> last").select("id", F.col("first").alias("a")), "id").select("a", F.col("first").alias("b")))
    classes = connected_components(spark, links)
    rest = written(spark, texts.join(unsettled(buckets, classes).hint("merge"), "id", "left_semi"), "unsettled-texts")
    further = written(spark, rare_candidates(rarest_shingles(rest), classes).join(pairs, ["a", "b"], "left_anti"), "further-candidates")
    found = written(spark, similar(further, rest), "further-links")
    if not found.isEmpty():
        classes = connected_components(spark, found.unionByName(classes.toDF("a", "b")))
    labelled = firsts.select("id", F.col("first").alias("node")).join(classes, "node", "left")
    return labelled.select(F.col("id").alias("doc_id"), F.coalesce("component", "node").alias("class_id"))


def one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents without near-duplicates: the one with the smallest id of each class stays, columns as they came.

    Of rows that repeat an id, one stays. Rows with a null id all stay.
    """
    copies = near_duplicate_classes(spark, docs).where("doc_id <> class_id").select("doc_id")
    kept = docs.join(written(spark, copies, "duplicates"), "doc_id", "left_anti").select(*map(quoted, docs.columns))
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))
