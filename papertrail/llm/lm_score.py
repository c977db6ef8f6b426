"""Language-model scores of documents, with a token-frequency base line.

The model is a context tree over bytes, learned from the training documents.
The base line gives every token its share of the training tokens. Frequent
tokens and the scores of frequent byte grams go to every worker; how frequent is
measured, so that their number stays within a limit on any corpus. Rare ones are
looked up by a join, so every count and score is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.context_tree import DEPTH, gram_pieces, subtrees, top_weights
from papertrail.llm.texts import annotate, written

MAX_GRAMS = 1 << 19
SLOT_BITS = 21
MAX_TOKENS = 1 << 18
MAX_TOKEN_BYTES = 64
FLUSH_TOKENS = 1_000_000
FLUSH_BYTES = 1 << 21
PIECE_BYTES = 1 << 16
END_TOKEN = b""


def token_counts(training: DataFrame) -> DataFrame:
    """How often each token occurs: ``token, n``. Every text also ends with one empty token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                counts.update((text or b"").lower().split())
                counts[END_TOKEN] += 1
                if len(counts) >= FLUSH_TOKENS:
                    yield flush()
        yield flush()

    return training.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def gram_counts(texts: DataFrame, depth: int = DEPTH, flush_bytes: int = FLUSH_BYTES) -> DataFrame:
    """How often each byte occurs after the ``depth`` bytes before it: ``gram, n``.

    A task holds the grams of at most twice ``flush_bytes`` bytes of text at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(grams or [np.zeros(0, np.int64)]), return_counts=True)
            grams.clear()
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["gram", "n"])

        size = 0
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                for piece in gram_pieces((text or b"").lower(), depth, flush_bytes):
                    grams.append(piece)
                    size += len(piece)
                    if size >= flush_bytes:
                        yield flush()
                        size = 0
        yield flush()

    return texts.select(F.col("text").cast("string")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def context_counts(training: DataFrame, depth: int = DEPTH, flush_bytes: int = FLUSH_BYTES) -> DataFrame:
    """Contexts of up to ``depth`` bytes: ``depth, context, n`` and the counts of the bytes that follow."""
    grams = gram_counts(training, depth, flush_bytes)
    levels = grams.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    levels = levels.withColumn("gram", F.expr("gram & (shiftleft(1L, 8 * (depth + 1)) - 1)"))
    levels = levels.groupBy("depth", "gram").agg(F.sum("n").alias("n"))
    follower = F.struct((F.col("gram") % 256).cast("int").alias("byte"), "n")
    return levels.groupBy("depth", F.shiftright("gram", 8).alias("context")).agg(
        F.sum("n").alias("n"), F.collect_list(follower).alias("next"))


def least_count(counts: DataFrame, most: int) -> int:
    """The least ``n`` that at most ``most`` rows reach, to within a few percent."""
    steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).count().orderBy(F.desc("step")).collect()
    total, least = 0, None
    for row in steps:
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    return max(2, int(np.ceil(2 ** (least / 16) - 1e-6))) if least is not None else 1 << 62


def gram_scores(spark: SparkSession, docs: DataFrame, training: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every byte of the documents after the ``depth`` bytes before it: ``gram, uses, log_p``.

    The context tree has all contexts of the training texts, in a table that is
    grouped by the last two bytes of a context. ``uses`` is how often the
    documents have the gram.
    """
    contexts = written(spark, context_counts(training, depth), "contexts")
    seen = contexts.where(F.col("depth") == depth).select("context", F.explode("next").alias("next"))
    seen = seen.select((F.shiftleft("context", 8) + F.col("next.byte")).alias("gram"), F.col("next.n").alias("n"), F.lit(0).cast("long").alias("uses"))
    used = gram_counts(docs, depth).select("gram", F.lit(0).cast("long").alias("n"), F.col("n").alias("uses"))
    grams = seen.unionByName(used).groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    grams = written(spark, grams, "grams").groupBy((F.shiftright("gram", 8) % 65536).alias("ending"))

    def weigh(table: pa.Table) -> pa.Table:
        parts = [*subtrees(table["gram"].to_numpy(), table["n"].to_numpy(), depth)]
        return pa.table({"node": np.concatenate([p.nodes & 0xFFFF for p in parts]), "weight": np.concatenate([p.weight for p in parts])})

    # At most 256 contexts of one byte, with 255 choices each.
    weights = grams.applyInArrow(weigh, "node long, weight double").groupBy("node").agg(F.sum("weight").alias("weight")).toArrow()
    below, counts = np.zeros(1 << 16), np.zeros((256, 256))
    below[weights["node"].to_numpy()] = weights["weight"].to_numpy()
    for row in contexts.where("depth = 1").select("context", "next").collect():
        counts[row.context, [f.byte for f in row.next]] = [f.n for f in row.next]
    top = spark.sparkContext.broadcast(top_weights(counts, below.reshape(256, 256)))

    def score(table: pa.Table) -> pa.Table:
        gram = table["gram"].to_numpy()
        log_p = np.zeros(len(gram))
        for part in subtrees(gram, table["n"].to_numpy(), depth):
            log_p += part.log_probabilities(top.value).reshape(-1, len(gram)).sum(axis=0)
        return pa.table({"gram": gram, "uses": table["uses"], "log_p": log_p})

    return written(spark, grams.applyInArrow(score, "gram long, uses long, log_p double").where("uses > 0"), "gram-scores")


def slots(gram: np.ndarray) -> np.ndarray:
    """The place of grams in a table of ``2**SLOT_BITS`` places."""
    return (gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def frequent_grams(scores: DataFrame, most: int = MAX_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """The grams that documents use most and their log probabilities, by slot; of grams in one slot, the most used."""
    least = least_count(scores.withColumnRenamed("uses", "n"), most)
    table = scores.where(F.col("uses") >= least).toArrow().sort_by([("uses", "ascending"), ("gram", "ascending")])
    grams, log_p = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS)
    place = slots(table["gram"].to_numpy())
    grams[place], log_p[place] = table["gram"].to_numpy(), table["log_p"].to_numpy()
    return grams, log_p


def score_texts(
    spark: SparkSession, docs: DataFrame, training: DataFrame, depth: int = DEPTH, max_grams: int = MAX_GRAMS
) -> DataFrame:
    """Score every document with models learned from the training documents.

    Both tables have a ``text``; A-Z count as a-z, null texts as empty. Returns
    the columns of ``docs`` but for the text, and ``n_tokens`` (words between
    white space and one end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities), and
    ``bits_per_byte``, the model's code length. Existing columns of these names
    are replaced. Scores of up to ``max_grams`` byte grams go to every worker.
    """
    training = training.select(F.col("text").cast("string").alias("text"))
    counts = written(spark, token_counts(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    gram_table = gram_scores(spark, docs, training, depth)
    short = F.length("token") <= MAX_TOKEN_BYTES
    least = least_count(counts.where(short), MAX_TOKENS)
    frequent = counts.where(short & (F.col("n") >= least)).toArrow()
    logs = dict(zip(frequent["token"].to_pylist(), np.log10(frequent["n"].to_numpy() + 1.0).tolist(), strict=True))
    models = spark.sparkContext.broadcast((logs, *frequent_grams(gram_table, max_grams)))

    def score(texts):
        logs, grams, log_p = models.value
        out = []
        for text in texts:
            text = (text or b"").lower()
            tokens = [*text.split(), END_TOKEN]
            known = np.fromiter(map(logs.get, tokens, repeat(-1.0)), np.float64, len(tokens))
            seen = known >= 0
            rare = [tokens[i] for i in np.flatnonzero(~seen)]
            value, rare_grams = 0.0, []
            for piece in gram_pieces(text, depth, PIECE_BYTES):
                place = slots(piece)
                held = grams[place] == piece
                value += float(log_p[place[held]].sum())
                rare_grams.append(piece[~held])
            out.append((len(tokens), int(seen.sum()), float(known[seen].sum()), rare, value, np.concatenate(rare_grams), len(text) + 1))
        return list(zip(*out, strict=True)) if out else [()] * 7

    added = "n_tokens long, n_known long, base_score double, rare array<binary>, score double, __grams array<long>, __bytes long"
    scored = annotate(docs, "text", added, score, keep_text=False).withColumn("__row", F.monotonically_increasing_id())
    scored = written(spark, scored, "scored")
    rare = scored.select("__row", F.explode("rare").alias("token")).join(counts, "token")
    rare = rare.groupBy("__row").agg(F.count("*").alias("__known"), F.sum(F.log10(F.col("n") + 1)).alias("__logs"))
    grams = scored.select("__row", F.explode("__grams").alias("gram")).join(gram_table, "gram")
    grams = grams.groupBy("__row").agg(F.sum("log_p").alias("__log_p"))
    scored = scored.join(rare, "__row", "left").join(grams, "__row", "left")
    score = F.col("score") + F.coalesce("__log_p", F.lit(0.0))
    return scored.withColumns({
        "score": score,
        "bits_per_byte": -score / float(np.log10(2)) / F.col("__bytes"),
        "n_known": F.col("n_known") + F.coalesce("__known", F.lit(0)),
        "train_tokens": F.lit(total).cast("long"),
        "base_score": F.col("base_score") + F.coalesce("__logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + distinct + 1)),
    }).drop("__row", "__known", "__logs", "__log_p", "__grams", "__bytes", "rare")
