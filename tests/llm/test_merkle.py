"""Merkle manifest against a plain recomputation. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from flowlane.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, i, claim):
    """Root of the nodes, the siblings of node i on its way there, and where its claim leads."""
    siblings = []
    while len(nodes) > 1:
        run = nodes[i - i % 2 : i - i % 2 + 2]
        others = run[: i % 2] + run[i % 2 + 1 :]
        siblings += others
        claim = sha("".join(run[: i % 2] + [claim] + run[i % 2 + 1 :]))
        nodes, i = [sha("".join(nodes[j : j + 2])) for j in range(0, len(nodes), 2)], i // 2
    return nodes[0], siblings, claim


def plain_proofs(rows, claimed):
    groups = {}
    for row in rows:
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    groups = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))) for g in sorted(groups)}
    leaves = {g: [plain_leaf(r) for r in own] for g, own in groups.items()}
    roots = [climb(own, 0, "")[0] for own in leaves.values()]
    out = []
    for at, (g, own) in enumerate(groups.items()):
        for i, row in enumerate(own):
            group_root, siblings, claim = climb(leaves[g], i, plain_leaf(claimed(row)))
            root, more, claim = climb(roots, at, claim)
            out.append((row[0], plain_leaf(row), group_root, root, "".join(siblings + more), claim, claim == root))
    return sorted(out, key=str)


def tampered(row):
    return (*row[:3], row[3] + 1 if row[3] is not None and row[0] is not None and row[0] % 7 == 0 else row[3], row[4])


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    claim = merkle.digest(*[changed if f == "n_chars" else F.col(f) for f in FIELDS])
    return sorted(map(tuple, merkle.prove(merkle.build(docs, "doc_id", "lang", merkle.digest(*map(F.col, FIELDS)), claim)).collect()), key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 700, "de": 256, "fr": 257, None: 5, "": 1, "é": 2}])
def test_proofs_equal_a_plain_recomputation(spark, sizes, monkeypatch):
    monkeypatch.setattr(merkle, "LEAVES_PER_COPY", 100)  # so that upper nodes have several copies
    monkeypatch.setattr(merkle, "LEVELS", 4)  # and trees several stored levels
    rows = [(1000 * g + i, None if i % 5 == 0 else f"süd{i}", lang, None if i % 11 == 0 else i, "" if i % 3 == 0 else f"text {i}")
            for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    found = proofs(spark, rows)
    assert found == plain_proofs(rows, tampered)
    assert {r[0] for r in found if not r[-1]} == {r[0] for r in rows if tampered(r) != r}


def test_null_and_repeated_keys_and_an_empty_table(spark):
    rows = [(None, "a", "en", 1, "x"), (None, "b", "en", 1, None), (3, "a", "en", 1, "x"), (3, "a", "en", 1, "x"), (3, "a", None, 1, "y" * 100_000)]
    assert proofs(spark, rows) == plain_proofs(rows, tampered)
    assert proofs(spark, []) == []
