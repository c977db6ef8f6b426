"""Language identification in two steps: family first, then the language within it.

Both steps use linear support vector machines that separate two classes each,
on counts of hashed three-byte sequences of the whole text. Closely related
languages are told apart by machines that saw only these two.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.llm.texts import annotate, written

BUCKETS = 1 << 12
SAMPLE_PER_LANGUAGE = 400
MAX_LANGUAGES = 1000
CHUNK = 512
UNDETERMINED = "und"

# ISO 639-1 codes of languages with near relatives; a code listed nowhere is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "uralic": "et fi hu se",
    "semitic": "am ar he mt ti",
    "malayic": "id jv ms su tl",
    "iranian": "fa ku ps tg",
    "celtic": "br cy ga gd",
    "baltic": "lt lv",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Letters in lower case and the bytes of non-ASCII characters; the rest separates words.
LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode("utf-8", "replace")))


def profile(text: bytes | None) -> np.ndarray:
    """Unit vector of the counts of the text's three-byte sequences, hashed into buckets."""
    letters = b" " + b" ".join((text or b"").translate(LETTER_BYTES).split()) + b" "
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BUCKETS, np.float32)
    keys = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.sqrt(np.bincount(keys, minlength=BUCKETS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


@dataclass
class Duels:
    """Pairwise linear classifiers between some classes."""

    classes: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class that wins most duels, and the confidence of its closest one."""
        n = len(profiles)
        if len(self.classes) == 1:
            return np.zeros(n, int), np.ones(n)
        margins = profiles @ self.weights.T + self.biases
        wins = np.zeros((n, len(self.classes)))
        closest = np.full((n, len(self.classes)), np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            # Votes decide; squashed margins only break ties.
            for i, m in ((a, margins[:, k]), (b, -margins[:, k])):
                wins[:, i] += (m > 0) + np.tanh(m) / (2 * len(self.classes))
                closest[:, i] = np.minimum(closest[:, i], m)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-np.clip(closest[np.arange(n), best], -30, 30)))


@dataclass
class LanguageModel:
    families: Duels
    languages: list[Duels]

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for i in range(0, len(texts), CHUNK):
            part = texts[i : i + CHUNK]
            profiles = np.stack([profile(t) for t in part])
            family, sure = self.families.predict(profiles)
            name, score = np.full(len(part), UNDETERMINED, object), sure.copy()
            for k, duels in enumerate(self.languages):
                own = np.flatnonzero(family == k)
                if len(own):
                    best, within = duels.predict(profiles[own])
                    name[own] = np.array(duels.classes, object)[best]
                    score[own] = np.minimum(sure[own], within)
            known = np.array([has_letter(t) for t in part])
            names += np.where(known, name, UNDETERMINED).tolist()
            scores += np.where(known, score, 0.0).tolist()
        return names, scores


def sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` different texts of each language, chosen by a hash of the text."""
    labelled = labelled.withColumn("draw", F.xxhash64("text"))
    different = labelled.groupBy("lang").agg(F.count_distinct("draw").alias("n"))
    counts = {r["lang"]: r["n"] for r in different.take(MAX_LANGUAGES + 1)}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different language labels")
    if not counts:
        return labelled.select("text", "lang")
    # A hash range that holds about twice the texts wanted keeps the sort below small.
    parts = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, (2 * per_language + 50) / n))))
    drawn = labelled.where(F.pmod("draw", F.lit(1 << 20)) < parts[F.col("lang")] * (1 << 20))
    # All copies of a text share its hash; one of them stays.
    drawn = drawn.groupBy("lang", "draw").agg(F.min("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("draw")
    return drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language).select("text", "lang")


def separate(rows: DataFrame, group: str, classes: list[str]) -> Duels:
    """Fit one support vector machine for every two classes of a column."""
    weights, biases = [], []
    for a, b in combinations(classes, 2):
        pair = rows.where(F.col(group).isin(a, b)).withColumn("target", (F.col(group) == a).cast("double"))
        fitted = LinearSVC(featuresCol="features", labelCol="target", maxIter=20, regParam=1e-4, standardization=False).fit(pair)
        weights.append(fitted.coefficients.toArray())
        biases.append(fitted.intercept)
    return Duels(classes, np.array(weights, np.float32), np.array(biases))


def fit_languages(
    spark: SparkSession, labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of labelled rows; None if no row has both and a letter.

    At most ``per_language`` different texts of a language are used.
    """
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    rows = annotate(sample(labelled, per_language), "text", "counts array<float>",
                    lambda texts: ([profile(t) for t in texts],), keep_text=False)
    rows = written(spark, rows, "language-sample")
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not languages:
        return None
    families: dict[str, list[str]] = {}
    for code in languages:
        families.setdefault(FAMILY_OF.get(code.lower().split("-")[0], code), []).append(code)
    by_code = F.create_map(*(F.lit(x) for f, codes in families.items() for c in codes for x in (c, f)))
    rows = rows.select("lang", by_code[F.col("lang")].alias("family"), array_to_vector("counts").alias("features")).cache()
    model = LanguageModel(
        separate(rows, "family", list(families)), [separate(rows, "lang", codes) for codes in families.values()]
    )
    rows.unpersist()
    return model


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel | None, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every document.

    A null text, a text without a letter and any text without a model are
    ``und`` with score 0. Existing columns of these names are replaced.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(texts):
        model = shared.value
        return model.predict(texts) if model else ([UNDETERMINED] * len(texts), [0.0] * len(texts))

    return annotate(docs, "text", "lang_pred string, lang_score double", predict, keep_text)
