"""Exact copies found by sorting the content.

Texts are equal when they are identical after removing ASCII white space.
Rows are range-partitioned by splitters that Spark samples from short keys
(the first bytes of the normalised text, then its digest), sorted within each
range with spilling to disk, and every text is compared in full with its
neighbour. A run of equal texts may cross range borders, so even a text that
fills a third of the table is spread over many tasks; the borders, at most two
runs a range, are then matched by their full texts.

Of equal texts, the row with the most code points in its original text stays,
then the one with the smallest id (a null id comes last). Null text counts as
empty, and empty texts equal each other. Of rows that repeat in full, one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.llm.staging import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
HEAD_BYTES = 32
#: Columns of the marked rows. Besides these, each task adds a row for its first and its last run, with the run's text as BORDER.
ROW, RUN, FIRST, BORDER = "row", "run", "first_of_run", "border_text"


def _content_sorted(docs: DataFrame, row: Column, key: str, text: str, digest: bool) -> DataFrame:
    """The given row values, ordered so that equal texts are neighbours and the one that stays comes first."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    normal = F.translate(value, WHITE_SPACE, "").cast("binary")
    keyed = docs.select(
        row.alias(ROW),
        F.substring(normal, 1, HEAD_BYTES).alias("head"),
        F.unhex(F.sha2(normal, 256)).alias("digest"),
        F.char_length(value).alias("length"),
        F.col(key).alias("key"),
    )
    order = [F.col("head"), F.col("digest"), F.col("length").desc(), F.col("key").asc_nulls_last()]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).select(ROW, *["digest"] * digest)


def _mark_runs(text: str, keep_text: bool):
    """Compare each row's text with the one before it and number the runs of equal texts."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = TaskContext.get().partitionId() << 32
        run = opening - 1
        first_text = previous = None
        for batch in batches:
            rows = batch.column(0)
            runs, firsts = [], []
            for value in rows.field(text).cast(pa.binary()):
                normal = (value.as_py() or b"").translate(None, WHITE_SPACE.encode())
                firsts.append(normal != previous)
                if firsts[-1]:
                    run, previous = run + 1, normal
                    first_text = normal if first_text is None else first_text
                runs.append(run)
            kept = rows if keep_text else rows.field("key")
            names = [ROW, *batch.schema.names[1:], RUN, FIRST, BORDER]
            out = pa.RecordBatch.from_arrays(
                [kept, *batch.columns[1:], pa.array(runs, pa.int64()), pa.array(firsts, pa.bool_()), pa.nulls(len(runs), pa.binary())], names)
            yield out.filter(out.column(FIRST)) if keep_text else out
        if previous is not None:
            ends = [(opening, first_text), (run, previous)][: 1 + (run > opening)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(len(ends), c.type) for c in out.columns[:-3]), pa.array([r for r, _ in ends], pa.int64()),
                 pa.nulls(len(ends), pa.bool_()), pa.array([t for _, t in ends], pa.binary())], names)

    return mark


def _runs(ordered: DataFrame, text: str, keep_text: bool) -> DataFrame:
    row = ordered.schema[ROW].dataType
    schema = T.StructType([
        T.StructField(ROW, row if keep_text else row["key"].dataType), *ordered.schema.fields[1:],
        T.StructField(RUN, T.LongType()), T.StructField(FIRST, T.BooleanType()), T.StructField(BORDER, T.BinaryType()),
    ])
    return materialize(ordered.mapInArrow(_mark_runs(text, keep_text), schema), "content-runs")


def _continued(runs: DataFrame) -> DataFrame:
    """Runs that go on with the text of an earlier range: (run, the run it belongs to). At most two rows a range."""
    borders = runs.where(F.col(BORDER).isNotNull()).select(RUN, BORDER)
    opened = borders.groupBy(BORDER).agg(F.min(RUN).alias("opened"))
    return borders.join(opened, BORDER).where(F.col(RUN) != F.col("opened")).select(RUN, "opened")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's id, the id that stays for its text, the number of equal texts, whether it stays, and the digest."""
    row = F.struct(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    runs = _runs(_content_sorted(docs, row, key, text, digest=True), "text", keep_text=False)
    marked = (
        runs.where(F.col(FIRST).isNotNull())
        .join(F.broadcast(_continued(runs)), RUN, "left")
        .select(ROW, "digest", F.coalesce("opened", RUN).alias(RUN), (F.col(FIRST) & F.col("opened").isNull()).alias("kept"))
    )
    groups = (
        marked.groupBy(RUN)
        .agg(F.count("*").alias("copies"), F.max(F.when(F.col("kept"), F.col(ROW))).alias("stays"))
        .where("copies > 1")
    )
    return marked.join(groups, RUN, "left").select(
        F.col(ROW).alias(key),
        F.when(F.col("copies").isNull(), F.col(ROW)).otherwise(F.col("stays")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    row = F.struct(*docs.columns)
    runs = _runs(_content_sorted(docs, row, key, text, digest=False), text, keep_text=True)
    kept = runs.where(F.col(FIRST)).join(F.broadcast(_continued(runs)), RUN, "left_anti")
    return kept.select(f"{ROW}.*")
