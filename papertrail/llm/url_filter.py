"""URL filtering with listed rules and mined token combinations.

Listed rules name a host and a path prefix; the longest that fits decides. For
other URLs, FP-growth looks in labelled URLs for token combinations that
nearly always go with blocked pages. A combination is stored under one of its
tokens, so a URL meets only the rules of tokens that it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.texts import without, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = "=block"
MIN_SUPPORT = 0.01
MIN_ROWS = 20
MIN_CONFIDENCE = 0.8


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def url_part(url: Column, group: int) -> Column:
    """Host (1) as written or path (2); empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null if none fits.

    ``rules`` are verdicts with a host and path, like ``("block", "example.com/de/")``.
    """
    name = verdict = F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: labels of the host from the top domain down, then words of the path."""
    labels = F.transform(F.reverse(F.split(lower_ascii(url_part(url, 1)), r"\.")), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.split(lower_ascii(url_part(url, 2)), r"[^0-9a-z\x80-\x{10FFFF}]+"), lambda x: F.concat(F.lit("path:"), x))
    tokens = F.array_distinct(F.concat(labels, steps))
    return F.filter(tokens, lambda x: ~x.isin("host:", "path:"))


def mine_rules(
    spark: SparkSession,
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Token combinations that go with blocked URLs: ``tokens, confidence``.

    ``labelled`` has ``url`` and a boolean ``blocked``; rows with a null are
    skipped. A combination needs ``min_rows`` rows and ``min_support`` of all.
    Tokens that occur in the same rows only are mined as one, joined by ``/``,
    so a long path that many URLs share adds no combinations; any of them fits.
    """
    rows = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
    rows = rows.select(F.monotonically_increasing_id().alias("row"), url_tokens(F.col("url")).alias("tokens"), "blocked")
    rows = written(spark, rows, "url-tokens")
    n = rows.count()
    if n < min_rows:
        return spark.createDataFrame([], "tokens array<string>, confidence double")
    support = max(min_support, min_rows / n)
    # Rarer tokens are in no combination.
    seen = rows.select(F.explode("tokens").alias("token"), F.xxhash64("row").alias("row")).groupBy("token")
    seen = seen.agg(F.count("*").alias("n"), F.bit_xor("row").alias("rows")).where(F.col("n") >= int(support * n))
    same = seen.groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("all"))
    names = same.agg(F.map_from_entries(F.collect_list(F.struct(F.col("all")[0], F.array_join("all", "/")))).alias("names"))
    tokens = F.array_compact(F.transform("tokens", lambda x: F.try_element_at("names", x)))
    items = F.when(F.col("blocked"), F.concat(tokens, F.array(F.lit(BLOCK)))).otherwise(tokens)
    rows = written(spark, rows.crossJoin(F.broadcast(names)).select(items.alias("items")), "url-items")
    growth = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence)
    mined = growth.fit(rows).associationRules.where((F.col("consequent")[0] == BLOCK) & (F.col("lift") > 1))
    return written(spark, mined.select(F.col("antecedent").alias("tokens"), "confidence"), "url-rules")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct URLs that hold all tokens of a rule, with the highest confidence: ``url, confidence``."""
    index = rules.select(F.transform("tokens", lambda x: F.split(x, "/")).alias("needed"), "confidence")
    index = index.withColumn("token", F.explode(F.col("needed")[0]))
    found = urls.select("url").distinct().withColumn("tokens", url_tokens(F.col("url")))
    found = found.withColumn("token", F.explode("tokens")).join(index, "token")
    found = found.where(F.forall("needed", lambda x: F.arrays_overlap(x, F.col("tokens"))))
    return found.groupBy("url").agg(F.max("confidence").alias("confidence"))


def judge(spark: SparkSession, pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` to pages with a ``url``.

    A listed rule decides; else a mined combination blocks, with its
    confidence; all other URLs, null ones included, are allowed. Existing
    columns of these names are replaced.
    """
    host, path = lower_ascii(url_part(F.col("url"), 1)), url_part(F.col("url"), 2)
    pages = without(pages, "host", "path", "rule", "verdict", "confidence").withColumns({"host": host, "path": path})
    rule, decision = longest_rule(F.col("host"), F.col("path"), rules)
    pages = pages.withColumns({"rule": rule, "verdict": decision})
    mined = match_rules(pages.where("rule is null"), mine_rules(spark, labelled))
    mined = mined.withColumnRenamed("url", "__url")
    blocked = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    pages = pages.join(mined, (F.col("url") == F.col("__url")) & F.col("rule").isNull(), "left").drop("__url")
    return pages.withColumn("verdict", F.coalesce("verdict", blocked))
