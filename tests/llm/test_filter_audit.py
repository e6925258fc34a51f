"""Filter interactions against counting document by document. All texts are made up for the tests."""

import re
from itertools import permutations

from flowlane.llm.filter_audit import audit, count_combinations

DISTINCT = " ".join(f"w{i}" for i in range(60))
TEXTS = [
    DISTINCT, DISTINCT, DISTINCT + " #", "same " * 70, "SAME " * 70, "short", "SHORT & LOUD", "", None, " \t\n", "W " + DISTINCT, DISTINCT.upper(), DISTINCT.upper() + " |",
    " ".join(f"w{i % 39}" for i in range(60)), " ".join(f"w{i % 38}" for i in range(60)), " ".join(f"w{i}" for i in range(49)), "é " * 60, "x" * 95 + "AAAAA", "x" * 94 + "AAAAAA", "long $ " * 30_000,
]
DOCS = [(i, TEXTS[i % len(TEXTS)], [None, "a", "b", ""][i // 7 % 4]) for i in range(70)] + [(None, DISTINCT, "a"), (0, DISTINCT, "c"), (0, DISTINCT, None)]
LABELS = [(i, None if i % 9 == 0 else i % 2, int(i % 5 == 0)) for i in range(0, 70, 3)] + [(3, 1, 0), (None, 1, 1)]


def plain_audit(docs, labels):
    good, toxic = {k for k, q, _ in labels if q == 1 and k is not None}, {k for k, _, t in labels if t == 1 and k is not None}
    parts = {}
    for key, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in docs)}
        parts.setdefault(part or "", []).append((key, fails))
    rows = {}
    for part, own in parts.items():
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                here = [(k, x) for k, x in left if x[f]]
                left = [(k, x) for k, x in left if not x[f]]
                share[f] += len(here)
                rows[part, "".join(order), step] = [
                    len(left), len(here), sum(x[f] for _, x in own) - len(here), sum(x[f] and sum(x.values()) == 1 for _, x in own),
                    sum(k in good for k, _ in here), sum(k in toxic for k, _ in here)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(share[order[step - 1]])
    return {(*k, *v) for k, v in rows.items()}


def test_every_order_equals_plain_counting(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, source string").selectExpr("*", "1 AS failed", "'x' AS digest", "2 AS good")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in audit(count_combinations(docs, labels)).collect()]
    assert len(found) == 4 * 600 and set(found) == plain_audit(DOCS, LABELS)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in audit(count_combinations(docs, labels)).collect()} == plain_audit(DOCS, [])
    assert audit(count_combinations(docs.limit(0), labels)).collect() == []
