"""How text filters interact: what each one removes in every order that they can be applied in.

Every document passes or fails each of five filters, so a part of the corpus is
described by 32 counts, one for each combination. Spark counts them; a part's counts
then form a tensor with one axis of length two for each filter, and a step of an order is
one contraction: each axis is read as "passed" for filters that came before, as "failed"
for the filter of the step, and as "either" for those still to come.

Null texts count as empty, a null part as the empty string. A document is a copy if
another one with the same text has a smaller id; rows that share the smallest id, and
rows without an id, are no copies. Several labels for one id count as its highest, and
labels without an id are ignored. A part is reported in full however few documents it has;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlane.llm.staging import materialize, small_batches

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What is counted for each combination: all documents, good ones and toxic ones.
COUNTS = ("documents", "good", "toxic")
#: How a step reads the axis of a filter: its (passed, failed) counts.
PASSED, FAILED, EITHER = (1, 0), (0, 1), (1, 1)
RESULTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{r} long" for r in RESULTS)


def failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text: too short, repetitive, shouting, or with odd signs."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_combinations(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Documents, good ones and toxic ones for each part and combination of failed filters (bit i: filter i)."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    bits = [F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in failures(F.col("text")).items()]
    # Texts are read once; what follows works with their digests.
    judged = materialize(
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), whole.alias("text"))
        .select("key", "part", F.sha2("text", 256).alias("digest"), sum(bits[1:], bits[0]).alias("failed")), "filter-failures")
    first = judged.where("key IS NOT NULL").groupBy("digest").agg(F.min("key").alias("key")).withColumn("is_first", F.lit(True))
    rated = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(F.col("quality") == 1).cast("int").alias("good"), F.max(F.col("toxic") == 1).cast("int").alias("toxic"))
    is_copy = F.col("key").isNotNull() & F.col("is_first").isNull()
    return (
        judged.join(first, ["key", "digest"], "left").join(rated, "key", "left")
        .groupBy("part", (F.col("failed") + F.when(is_copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))
        .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )


def contract(counts: np.ndarray, readings: np.ndarray) -> np.ndarray:
    """Counts (part, kind, 2, 2, 2, 2, 2) read in several ways (way, filter, 2): (part, way, kind)."""
    return np.einsum("pkabcde,wa,wb,wc,wd,we->pwk", counts, *readings.transpose(1, 0, 2), optimize=True)


def audit_orders(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Each result for (part, order, step), from counts (part, kind, 2, 2, 2, 2, 2)."""
    orders = np.array(list(permutations(range(len(FILTERS)))))
    shape = orders.shape
    before = np.array([[[PASSED if f in order[:step] else EITHER for f in range(len(FILTERS))] for step in range(len(FILTERS))] for order in orders.tolist()])
    here, after = before.copy(), before.copy()
    np.put_along_axis(here, orders[:, :, None, None], np.array(FAILED), axis=2)
    np.put_along_axis(after, orders[:, :, None, None], np.array(PASSED), axis=2)
    read = lambda ways: contract(counts, ways.reshape(-1, len(FILTERS), 2)).reshape(len(counts), *ways.shape[:-2], len(COUNTS))
    removed = read(here)

    one = np.eye(len(FILTERS), dtype=bool)[..., None]
    fails = read(np.where(one, FAILED, EITHER))[..., 0]
    fails_only = read(np.where(one, FAILED, PASSED))[..., 0]
    over_orders = np.stack([(removed[..., 0] * (orders == f)).sum(axis=(1, 2)) for f in range(len(FILTERS))], axis=1)
    of_step = lambda by_filter: by_filter[:, orders.ravel()].reshape(len(counts), *shape)
    return {
        "kept": read(after)[..., 0], "removed": removed[..., 0], "redundant": of_step(fails) - removed[..., 0], "unique_fails": of_step(fails_only),
        "good_lost": removed[..., 1], "toxic_lost": removed[..., 2], "shapley": of_step(over_orders),
    }


def audit(combinations: DataFrame) -> DataFrame:
    """A row for each part, order of the filters and step, from the counts of ``count_combinations``."""
    cells = F.map_from_entries(F.collect_list(F.struct("failed", F.array(*COUNTS))))  # 32 at most
    none = F.array(*[F.lit(0).cast("long") for _ in COUNTS])
    tensors = combinations.groupBy("part").agg(cells.alias("cells")).select(
        "part", F.flatten(F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.coalesce(F.try_element_at("cells", i), none))).alias("counts"))

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["".join(FILTERS[f] for f in order) for order in permutations(range(len(FILTERS)))]
        for batch in small_batches(batches, rows=50):
            counts = np.array(batch.column(1).to_pylist()).reshape(-1, *[2] * len(FILTERS), len(COUNTS))
            # The lowest bit changes fastest, so the axes come in reverse order of the filters.
            results = audit_orders(counts.transpose(0, 6, 5, 4, 3, 2, 1))
            parts, steps = batch.num_rows, len(names) * len(FILTERS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(batch.column(0).to_pylist(), object), steps), pa.string()), pa.array(np.tile(np.repeat(names, len(FILTERS)), parts), pa.string()),
                 pa.array(np.tile(np.arange(1, len(FILTERS) + 1), parts * len(names)), pa.int32()), *[pa.array(results[r].ravel(), pa.int64()) for r in RESULTS]],
                ["part", "filter_order", "step", *RESULTS])

    return tensors.mapInArrow(audited, SCHEMA)
