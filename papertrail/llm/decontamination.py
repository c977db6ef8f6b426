"""Benchmark decontamination: find and remove benchmark passages in documents.

Test items are cut into windows of consecutive words. The windows go to every
worker as a hash set; the scan walks each document's words and looks up only
places where enough consecutive words occur in the benchmark at all. Windows
are compared word by word, so every hit is exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.texts import WORD_BYTES, annotate, quoted, without, words, written

WINDOW = 10
# The windows of a block take about fifty times its bytes in every worker.
BLOCK_BYTES = 8 << 20
MAX_HIT_SHARE = 0.5


class Windows:
    """The windows of some test items, as codes of the words they use."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], size: int):
        self.codes: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = {}
        lengths = set()
        for item, text in items:
            found = words(text)
            codes = np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in found], dtype=np.uint32)
            length = min(size, len(codes))
            for i in range(len(codes) - length + 1 if length else 0):
                ids = self.items.setdefault(codes[i : i + length].tobytes(), set())
                if item is not None:
                    ids.add(item)
            lengths |= {length} - {0}
        self.lengths = sorted(lengths)

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, hit spans ``(first word, end)`` in order and disjoint, and the items found."""
        found = words(text)
        if not found or not self.lengths:
            return len(found), [], set()
        codes = np.fromiter(map(self.codes.get, found, _zeros()), np.uint32, len(found))
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
        hits, items = [], set()
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < self.lengths[0]:
                continue
            run = codes[start:end].tobytes()
            for length in self.lengths:
                for i in range(end - start - length + 1):
                    if (ids := self.items.get(run[4 * i : 4 * (i + length)])) is not None:
                        hits.append((start + i, start + i + length))
                        items |= ids
        return len(found), merged(hits), items


def _zeros():
    while True:
        yield 0


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of spans as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_windows(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    keep_text: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (first word, end) and ``hit_items`` to the documents.

    An item shorter than a window is one window; an item without words has
    none. Null texts have no words; an item without an id marks words but is
    not listed. Existing columns of the new names are replaced. The benchmark
    is broadcast in blocks of at most ``block_bytes`` (one item at least), and
    the documents are scanned once for each block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    total = items.agg(F.sum(length)).first()[0] or 0
    blocks = 1 if total <= block_bytes else 2 * -(-total // block_bytes)
    docs = without(docs, "n_words", "hit_spans", "hit_items")
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        rows = [(r.item, None if r.text is None else r.text.encode()) for r in part.toLocalIterator()]
        shared = spark.sparkContext.broadcast(rows)
        loaded: list[Windows] = []

        def scan(texts, shared=shared, loaded=loaded):
            if not loaded:
                loaded.append(Windows(shared.value, window))
            n, spans, ids = zip(*map(loaded[0].find, texts), strict=True) if texts else ((), (), ())
            return n, [[{"start": a, "end": b} for a, b in s] for s in spans], [sorted(i) for i in ids]

        added = "n_words long, block_spans array<struct<start: int, end: int>>, block_items array<string>"
        docs = annotate(docs, "text", added, scan, keep_text or k < blocks - 1)
        if k:
            docs = docs.withColumns({
                "hit_spans": F.concat("hit_spans", "block_spans"), "hit_items": F.array_union("hit_items", "block_items")
            }).drop("block_spans", "block_items")
        else:
            docs = docs.withColumnsRenamed({"block_spans": "hit_spans", "block_items": "hit_items"})
        if k < blocks - 1:
            docs = written(spark, docs, "decontamination-block")
    return docs


def word_offsets(text: bytes) -> np.ndarray:
    """Start and end byte of every word, one row each."""
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    return np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)


def cut(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    at = word_offsets(text)
    edges = [0, *(int(x) for a, b in merged(spans) for x in (at[a, 0], at[b - 1, 1])), len(text)]
    return b"".join(text[a:b] for a, b in list(pairwise(edges))[::2]).decode()


def n_hit_words(spans: str = "hit_spans") -> Column:
    """Words inside any of the spans, counted once."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(done, span):
        new = F.greatest(span["end"] - F.greatest(done["upto"], span["start"]), F.lit(0))
        return F.struct(F.greatest(done["upto"], span["end"]).alias("upto"), (done["n"] + new).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["n"])


def decontaminate(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_hit_share: float = MAX_HIT_SHARE
) -> DataFrame:
    """Documents without benchmark passages, with their columns as they came.

    Hit words are cut out of the text; a document goes as a whole when more
    than ``max_hit_share`` of its words are hit. ``n_chars``, where present,
    follows the text. Documents without a hit, null texts included, stay as
    they are.
    """

    @F.pandas_udf("string")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.Series:
        pairs = zip(texts, spans, strict=True)
        return pd.Series([t and cut(t.encode(), [(x["start"], x["end"]) for x in s]) for t, s in pairs], dtype=object)

    found = find_windows(spark, docs, benchmark, window)
    # Written first, so that no task needs the memory of two Python workers, one to find and one to cut.
    found = written(spark, found.where(n_hit_words() <= F.col("n_words") * max_hit_share), "benchmark-hits")
    is_hit = F.size("hit_spans") > 0
    found = found.withColumn("__cut", remove(F.when(is_hit, F.col("text").cast("string")), "hit_spans"))
    text = F.when(is_hit, F.col("__cut")).otherwise(F.col("text"))
    new = {"text": text} | ({"n_chars": F.when(is_hit, F.char_length("__cut")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.withColumns(new).select(*(quoted(c) for c in docs.columns))
