"""Content-sort dedup against a brute-force grouping. All texts are made up for the tests."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlane.llm.exact_dedup import drop_exact_copies, exact_copies

ROWS = [
    (1, "a b"), (2, "a  b "), (3, "ab"), (4, None), (5, ""), (6, " \t\n"), (7, "x" * 50_000), (8, "x" * 50_000), (9, "x" * 49_999 + "y"),
    (10, "é\x0b"), (11, "é"), (12, "a\u00a0b"), (13, "lone"), *((i, "same words") for i in range(20, 420)),
]


def normal(text):
    return re.sub(r"[\x20\x09-\x0d]", "", text or "")


def brute(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[normal(text)].append((-len(text or ""), key))
    best = {t: min(g)[1] for t, g in groups.items()}
    return {(k, best[normal(t)], len(groups[normal(t)]), k == best[normal(t)], hashlib.sha256(normal(t).encode()).hexdigest()) for k, t in rows}


@pytest.mark.parametrize("partitions", [1, 40])
def test_groups_equal_a_brute_force_grouping_even_over_many_ranges(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
        got = exact_copies(docs)
        assert {tuple(r) for r in got.collect()} == brute(ROWS)
        kept = drop_exact_copies(docs.withColumns({"row": F.lit(1), "run": F.lit("x"), "kept": F.lit(None).cast("int")}))
        assert kept.columns == ["doc_id", "text", "row", "run", "kept"]
        assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, _, _, stays, _ in brute(ROWS) if stays)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "t"), (2, "t"), (2, "t"), (None, "u")], "doc_id long, text string")
    got = sorted(map(tuple, exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert got == sorted([(None, 2, 3, False), (2, 2, 3, True), (2, 2, 3, False), (None, None, 1, True)], key=str)
    assert drop_exact_copies(docs).count() == 2
    assert exact_copies(docs.limit(0)).collect() == [] and drop_exact_copies(docs.limit(0)).collect() == []
