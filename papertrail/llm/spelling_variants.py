"""Spelling variants: words one edit away from a much more frequent one.

Two words one edit apart are found by asymmetric chunks. The shorter word is cut
into two disjoint chunks. One edit can touch only one of them, so the other stands
unchanged in the longer word, moved by one place at most. The longer word gives
its positional grams; only grams where an unchanged chunk can stand take part in
the join. Each pair that shares a chunk is then verified by its edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.texts import written

LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT = 5, 3
# A form is at least this many times as frequent as its variant.
DOMINANCE = 2
FLUSH_WORDS = 100_000


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each word stands in the texts of ``docs``.

    Words are the longest runs of Latin letters, with A-Z in lower case. Shorter and rarer ones are left out.
    """

    runs = re.compile(f"{LETTERS}{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

        found = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                if text.is_valid:
                    found.update(runs.findall(text.as_py().lower().decode()))
                if len(found) >= FLUSH_WORDS:
                    yield table()
                    found.clear()
        yield table()

    words = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ``word, n`` rows whose words differ by exactly one inserted, deleted or replaced character."""
    word, size = F.col("word"), F.length("word")

    def pieces(length, moved):
        """What words of a length have in their two chunks, read from a word whose second chunk stands ``moved`` places on."""
        half = F.floor(length / 2).cast("int")
        grams = F.substring(word, F.lit(1), half), F.substring(word, half + moved + 1, length - half)
        return [F.struct(length.alias("length"), F.lit(k).alias("chunk"), g.alias("gram")) for k, g in enumerate(grams)]

    entry = F.struct("word", "n")
    chunks = words.select(entry.alias("a"), F.explode(F.array(*pieces(size, 0))).alias("piece"))
    grams = words.select(entry.alias("b"), F.explode(F.array(*pieces(size, 0), *pieces(size - 1, 1))).alias("piece"))
    a, b = F.col("a.word"), F.col("b.word")
    ordered = (F.length(a) < F.length(b)) | (a < b)
    # If both chunks are unchanged, the first finds the pair.
    once = (F.col("piece.chunk") == 0) | ~b.startswith(F.substring(a, F.lit(1), F.floor(F.length(a) / 2).cast("int")))
    return chunks.join(grams, "piece").where(ordered & once & (F.levenshtein(a, b, 1) == 1)).select("a", "b")


def last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each ``word, form`` ends.

    Every round joins the chains found so far end to end, so their length doubles.
    """
    chains = written(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(spark, chains.join(further, "root", "left"), "forms")
        chains = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            return chains


def spelling_variants(spark: SparkSession, words: DataFrame) -> DataFrame:
    """The more frequent form of every word of a table ``word, n``.

    Returns ``word, form, root, n, n_near, form_n``. ``n_near`` counts the words
    one edit away. ``form`` is the most frequent of them (the first in
    code-point order, if several are), provided that it is at least twice as
    frequent as the word, and null otherwise. ``root`` is the end of the chain of
    forms, the word itself if it has none. Rows with a null word are left out;
    rows that repeat a word are added up.
    """
    words = written(spark, words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    near = near_pairs(words).select(both).groupBy(F.col("pair.a.word").alias("word"), F.col("pair.a.n").alias("n")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("pair.b.n")).alias("n"), "pair.b.word")).alias("best"))
    form_n = -F.col("best.n")
    frequent = form_n >= DOMINANCE * F.col("n")
    near = written(spark, near.select(
        "word", "n_near", F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, form_n).alias("form_n")), "near-words")
    roots = last_forms(spark, near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
