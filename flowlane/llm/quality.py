"""Document quality from a classifier and from what its site is known for.

A logistic classifier judges the text itself. Labelled documents also say how
good a site (host) and each of its sections (path) are; those shares are
shrunk towards the level above, sections to their site and sites to all
documents, the more so the fewer labels they have and the less sites differ. A
document's log-odds are the classifier's plus what its section's posterior,
without the document's own label, adds to the overall rate.

Null and empty texts are described like any other: no words, no variety. A null section is a group like any other;
documents without a site have only the overall rate. Rows without an id or with a repeated one are scored by their own
text; repeated labels of an id count once, by the best of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.llm.shrinkage import with_priors
from flowlane.llm.staging import materialize

#: Bytes whose shares describe a text: upper case, digits, punctuation of prose, other symbols, line ends, bytes of other letters.
BYTE_KINDS = (
    range(65, 91), range(48, 58), b".,;:'-", b"!?", b"#$%&*+<=>@^_`|~/\\()[]{}\"", b"\n", range(128, 256),
)


def text_features(text: str | None) -> list[float]:
    """How varied, how repetitive and how text-like a document is."""
    data = (text or "").encode()
    words = data.lower().split()
    n = max(1, len(words))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    lines = data.split(b"\n")
    return [
        float(bool(words)), math.log1p(len(words)) / 10, len(set(words)) / math.sqrt(n) / 10, sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines), len(data) / n / 10, *(math.sqrt(shares[[*kind]].sum()) for kind in BYTE_KINDS),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of good quality from a text's features and their squares."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.center) / self.scale, -8, 8)
        return np.hstack([x, x * x, np.ones((len(x), 1))])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.inputs(features) @ self.weights, -15, 15)


def fit(features: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> QualityModel:
    """Logistic regression by Newton's method."""
    model = QualityModel(features.mean(0), features.std(0) + 1e-3, np.zeros(2 * features.shape[1] + 1))
    x, weights = model.inputs(features), model.weights
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(hessian, x.T @ (good - p) - ridge * weights)
    return QualityModel(model.center, model.scale, weights)


def _with_features(rows: DataFrame, finish, name: str, kind: T.DataType) -> DataFrame:
    """Replace the last column, a text, by ``finish`` of the texts' features."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = finish(np.array([text_features(v.as_py()) for v in batch.column(batch.num_columns - 1)]))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], name])

    return rows.mapInArrow(described, T.StructType([*rows.schema.fields[:-1], T.StructField(name, kind)]))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on at most ``max_labelled`` documents of ``labels`` (key, good), chosen by the hash of their ids."""
    chosen = labels.groupBy(key).agg(F.max("good").alias("good")).where(F.col(key).isNotNull() & F.col("good").isNotNull())
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(max_labelled)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(key, F.col("good").cast("double").alias("good"), F.col(text).cast("string").alias("text"))
    as_lists = lambda f: pa.array(list(f), pa.list_(pa.float64()))
    found = sorted(map(tuple, _with_features(rows, as_lists, "features", T.ArrayType(T.DoubleType())).collect()))
    if not found:
        width = len(text_features(""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width + 1))
    return fit(np.array([f for *_, f in found]), np.array([g for _, g, _ in found]))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def section_counts(placed: DataFrame) -> tuple[DataFrame, float]:
    """Each section's labels and the prior of its rate, given rows (site, section, good), and the overall rate of good documents.

    Null is a section like any other, rows without a site are left out, and rows whose ``good`` is null only make a section known.
    """
    counts = [F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("hits")]
    sections = materialize(placed.where("site IS NOT NULL").groupBy("site", "section").agg(*counts), "sections")
    total = sections.agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).first()
    return with_priors(sections, ["site", "section"]), ((total["hits"] or 0) + 1.0) / ((total["n"] or 0) + 2.0)


def score(
    docs: DataFrame, labels: DataFrame, model: QualityModel, site: str, section: str, key: str = "doc_id", text: str = "text",
    places: DataFrame | None = None,
) -> DataFrame:
    """Each document's id, the classifier's log-odds, its site's, and the probability of good quality.

    ``site`` and ``section`` are columns of ``docs``, or of ``places``, which has one row for each id that it knows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    placed = [F.col(site).alias("site"), F.col(section).alias("section")]
    rows = docs.select(F.col(key).alias("key"), *(placed if places is None else []), F.col(text).cast("string").alias("text"))
    scored, sites = _with_features(rows, lambda f: pa.array(shared.value.log_odds(f)), "text_log_odds", T.DoubleType()), rows.drop("text")
    if places is not None:
        known_places = places.select(F.col(key).alias("key"), *placed)
        scored, sites = scored.join(known_places, "key", "left"), sites.join(known_places, "key", "left")
    good = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max("good").cast("double").alias("good"))
    counts, overall = section_counts(sites.join(good, "key", "left").select("site", "section", "good"))
    sections = counts.withColumnsRenamed({"site": "of_site", "section": "of_section"})
    # A document's own label says nothing about its site.
    hits, n = F.col("hits") - F.coalesce("good", F.lit(0.0)), F.col("n") - F.col("good").isNotNull().cast("int")
    rate = (F.col("prior_hits") + hits) / (F.col("prior_hits") + F.col("prior_misses") + n)
    known = (
        scored.join(good, "key", "left")
        .join(sections, (F.col("site") == F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")), "left")
        .withColumn("site_log_odds", F.coalesce(_logit(rate) - _logit(F.lit(overall)), F.lit(0.0)))
    )
    return known.select(F.col("key").alias(key), "text_log_odds", "site_log_odds", (1 / (1 + F.exp(-F.col("text_log_odds") - F.col("site_log_odds")))).alias("score"))
