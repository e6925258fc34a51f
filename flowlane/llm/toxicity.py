"""Toxicity by multiple-instance learning.

Labels say only whether a whole document is toxic; which sentence makes it so
is unknown. Every sentence gets a probability from a logistic model over its
words and their stems, a document's score is the noisy-or of its sentences
(1 - product of (1 - p)), and the word weights are fitted so that these scores
match the document labels. The same weights then point at the offending
sentences.

Fitting uses a bounded sample: the ``max_labelled`` labelled documents whose
hashed ids are smallest. Scoring covers every word of every document. Null and
empty texts have no sentences and score 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from flowlane.llm.staging import materialize

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Tokens that a worker remembers as telling or not.
REMEMBERED_TOKENS = 200_000
#: A document is judged toxic from this score on.
THRESHOLD = 0.3
#: A sentence is reported as offending from this probability on.
SENTENCE_THRESHOLD = 0.2
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))


def features(word: str) -> tuple[str, ...]:
    """A word and its first letters, which inflected forms of one stem share."""
    return word, word[:5] + "*", word[:4] + "*"


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of the features of its distinct words."""

    bias: float
    weights: dict[str, float]
    known: dict[str, bool] = field(default_factory=dict, compare=False)

    def word(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))

    def _telling(self, token: str) -> bool:
        """Whether any word of a white-space token has a weight."""
        value = any(map(self.word, WORD.findall(token)))
        if len(self.known) < REMEMBERED_TOKENS:
            self.known[token] = value
        return value

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The document's probability and its offending sentences (code-point spans)."""
        text = text or ""
        lower = text.lower()
        if len(lower) != len(text):  # a few letters grow in lower case; spans refer to the text as it is
            lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
        known = self.known
        tokens = [t for t in set(lower.split()) if (known[t] if t in known else self._telling(t))]
        if not tokens:
            return self._noisy_or(0.0, sum(1 for _ in SENTENCE.finditer(lower))), []
        clean, plain, offending = 0.0, 0, []
        for sentence in SENTENCE.finditer(lower):
            weight = math.fsum(map(self.word, set(WORD.findall(sentence[0]))))
            if not weight:
                plain += 1
                continue
            log_odds = self.bias + weight
            clean += float(np.logaddexp(0.0, log_odds))
            p = 1 / (1 + math.exp(-log_odds))
            if p >= SENTENCE_THRESHOLD:
                offending.append({"start": sentence.start(), "end": sentence.end(), "probability": p})
        return self._noisy_or(clean, plain), offending

    def _noisy_or(self, clean: float, plain: int) -> float:
        return -math.expm1(-clean - plain * float(np.logaddexp(0.0, self.bias))) + 0.0


def document_features(text: str | None) -> set[str]:
    return set(chain.from_iterable(map(features, WORD.findall((text or "").lower()))))


def telling_features(counts: Iterable[tuple[str, int, int]], toxic: int, documents: int, least_z: float = 5.0) -> dict[str, int]:
    """Numbered features whose documents are toxic clearly more often than all are; counts: (feature, toxic documents, documents)."""
    rate = toxic / documents
    clear = lambda t, n: t > 2 and (t - n * rate) > least_z * math.sqrt(n * rate * (1 - rate))
    return {f: i for i, f in enumerate(sorted(f for f, t, n in counts if clear(t, n)))}


def telling_sentences(text: str | None, ids: dict[str, int]) -> tuple[int, list[list[int]]]:
    """How many sentences have none of the features, and the features of the others."""
    found = [[ids[f] for w in set(WORD.findall(s)) for f in features(w) if f in ids] for s in SENTENCE.findall((text or "").lower())]
    told = [own for own in found if own]
    return len(found) - len(told), told


def fit_weights(ids: dict[str, int], labels: list[int], sentences: list[tuple[int, list[list[int]]]], steps: int = 300, ridge: float = 2e-5) -> ToxicityModel:
    """Fit the weights by gradient steps (Adam) on the documents' log-likelihood under noisy-or."""
    y, plain = np.array(labels, float), np.array([n for n, _ in sentences], float)
    told = [(d, own) for d, (_, of_document) in enumerate(sentences) for own in of_document]
    document = np.array([d for d, _ in told], int)
    entry_feature = np.array([f for _, own in told for f in own], int)
    entry_sentence = np.repeat(np.arange(len(told)), [len(own) for _, own in told])

    weights = np.append(np.zeros(len(ids)), -5.0)  # the last is the bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        log_odds = np.bincount(entry_sentence, weights[entry_feature], len(document)) + weights[-1]
        clean = -np.bincount(document, np.logaddexp(0, log_odds), len(y)) - plain * np.logaddexp(0, weights[-1])
        # Slope of the loss by a sentence's log-odds: p in a clean document, -p * clean / toxic in a toxic one.
        ratio = np.where(y > 0, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0)
        slope = sigmoid(log_odds) * ratio[document]
        bias_slope = slope.sum() + sigmoid(weights[-1]) * (plain * ratio).sum()
        gradient = np.append(np.bincount(entry_feature, slope[entry_sentence], len(ids)), bias_slope) / len(y)
        gradient[:-1] += ridge * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= 0.25 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    least = 0.1 * max(weights[:-1], default=0.0)
    return ToxicityModel(float(weights[-1]), {f: float(weights[i]) for f, i in ids.items() if abs(weights[i]) >= least})


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by the hash of their ids.

    Tasks count the features and cut the sentences; only what tells something about toxicity comes to the driver.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key")).agg((F.max(label) > 0).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key").limit(max_labelled)
    )
    sample = materialize(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "key").select("key", "label", "text"), "labelled")
    documents, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < documents:
        return ToxicityModel(20.0 if toxic else -20.0, {})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_toxic, in_all = Counter(), Counter()
        for batch in batches:
            for is_toxic, value in zip(batch.column(1).to_pylist(), batch.column(2)):
                own = document_features(value.as_py())
                in_all.update(own)
                if is_toxic:
                    in_toxic.update(own)
        yield pa.RecordBatch.from_arrays([pa.array(in_all, pa.string()), pa.array([in_toxic[f] for f in in_all], pa.int64()), pa.array(in_all.values(), pa.int64())], ["feature", "toxic", "n"])

    counts = sample.mapInArrow(counted, "feature string, toxic long, n long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    ids = telling_features(map(tuple, counts.where(F.col("toxic") > F.lit(toxic / documents) * F.col("n")).where("toxic > 2").toLocalIterator()), toxic, documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [telling_sentences(v.as_py(), ids) for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([n for n, _ in found], pa.int64()), pa.array([t for _, t in found], pa.list_(pa.list_(pa.int32())))], ["key", "label", "plain", "told"])

    kind = sample.schema["key"].dataType.simpleString()
    rows = sorted(map(tuple, sample.mapInArrow(cut, f"key {kind}, label int, plain long, told array<array<int>>").collect()))
    return fit_weights(ids, [r[1] for r in rows], [(r[2], r[3]) for r in rows])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns (all, by default) in a struct ``row``, the document's ``score`` and its ``offending`` sentences."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = docs.columns if keep is None else keep

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = shared.value.score
        for batch in batches:
            found = [judge(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([o for _, o in found], SPANS)],
                ["row", "score", "offending"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType()), T.StructField("offending", from_arrow_type(SPANS))])
    return rows.mapInArrow(scored, schema)
