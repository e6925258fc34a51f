"""Near copies against all pairs compared by brute force. All texts are made up for the tests."""

import re
from itertools import combinations

import numpy as np
import pytest

from flowlane.llm import ngram_join
from flowlane.llm.components import connected_components
from flowlane.llm.ngram_join import drop_near_copies, link_sets, near_copies


def ngrams(text, n):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows, n, percent):
    sets = [(k, ngrams(t, n)) for k, t in rows]
    root = {k: k for k, _ in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for (a, x), (b, y) in combinations(sets, 2):
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {(k, len(s), find(k)) for k, s in sets}


def made_up_rows(seed, groups=25, passage=True):
    """Originals with chains of edited copies, some with a passage that many share."""
    rng = np.random.default_rng(seed)
    word = lambda k: [f"w{x}" for x in rng.integers(0, 3000, k)]
    shared, rows = word(40), []
    for _ in range(groups):
        text = word(int(rng.integers(3, 200))) + (shared if passage and rng.random() < 0.5 else [])
        for _ in range(int(rng.integers(1, 9))):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(int(rng.integers(0, 1 + len(text) // 50))):
                text[int(rng.integers(len(text)))] = word(1)[0]
    order = rng.permutation(len(rows))
    return [(int(i), rows[j]) for i, j in enumerate(order)]


ODD = [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "one"), (-5, "ONE "), (-6, "one two"), (-7, "a " * 30_000), (-8, "a b " * 20_000), (-9, " "), (-10, "One Two")]


@pytest.mark.parametrize("n, percent, block", [(4, 85, 8_000_000), (5, 80, 8_000_000), (4, 85, 900)])
def test_components_equal_brute_force(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    rows = made_up_rows(n + block) + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {tuple(r) for r in near_copies(docs, n, percent).collect()} == brute(rows, n, percent)


def test_one_document_stays_with_its_columns(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (None, "a b c d e f", "z"), (3, None, None), (4, None, None), (5, "other words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    assert sorted(map(str, map(tuple, drop_near_copies(docs).collect()))) == sorted(map(str, [rows[0], rows[2], *rows[3:]]))
    assert near_copies(docs.limit(0)).collect() == [] and drop_near_copies(docs.limit(0)).collect() == []


def test_another_text_with_the_id_of_a_near_copy_stays(spark):
    rows = [(2, "a b c d e f"), (1, "a b c d e f"), (2, "quite another text of its own"), (1, "A B c d e f")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2] and rows[2] in map(tuple, kept)


def test_columns_called_row_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x", 7), (2, "a b c d e f", "y", 8)], "doc_id long, text string, _row string, row int")
    assert [tuple(r) for r in drop_near_copies(docs).collect()] == [(1, "a b c d e f", "x", 7)]


def test_null_and_repeated_ids_are_judged_by_their_text(spark):
    texts = [" ".join(f"w{i}-{j}" for j in range(40)) for i in range(3)]
    rows = [(key, text + tail) for key in (None, 5) for text in texts for tail in ("", " end")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 12 and {r.component_id for r in got} == {5}


@pytest.mark.parametrize("percent, words", [(80, 60), (85, 9), (60, 200)])
def test_links_in_a_group_of_sets_with_common_ngrams(percent, words):
    rng = np.random.default_rng(words)
    common, sets = rng.integers(1, 2**62, 2 * words), {}
    for i in range(250):
        size = int(rng.integers(1, words))
        own = rng.permutation(common)[:size] if i % 5 == 0 else np.array(list(sets.values())[int(rng.integers(len(sets)))])
        own[rng.integers(0, len(own), len(own) // 12)] = rng.integers(1, 2**62, len(own) // 12)
        sets[i] = np.unique(own.astype(np.uint64))
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for (a, x), (b, y) in combinations(sets.items(), 2):
        both = len(np.intersect1d(x, y))
        if 100 * both >= percent * (len(x) + len(y) - both):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    expected, linked = {k: find(k) for k in sets}, {k: k for k in sets}
    root = linked
    for a, b in link_sets(list(sets.items()), percent):
        a, b = sorted((find(a), find(b)))
        root[b] = a
    assert {k: find(k) for k in sets} == expected


def test_many_unlike_sets_with_one_common_ngram_hardly_meet(monkeypatch):
    rng, visits = np.random.default_rng(1), []
    monkeypatch.setattr(ngram_join.PrefixTree, "has_similar", lambda *_: visits.append(1) or False)
    sets = [(i, np.unique(np.append(rng.integers(10, 2**62, 50), 5).astype(np.uint64))) for i in range(5000)]
    assert len(list(link_sets(sets, 80))) == 5000 and not visits


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.createDataFrame([(500, 500), (900, 700)], "a long, b long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 900: 700, 700: 700}
