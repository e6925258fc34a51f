"""Document quality from texts and sites. All texts are made up for the tests."""

import numpy as np

from flowlane.llm.quality import score, train

WORDS = "river stone cloud walks sings green paper over under light quiet table window garden bread salt".split()


def made_up_rows(n, seed=3):
    rng = np.random.default_rng(seed)
    for i in range(n):
        words = list(rng.choice(WORDS, rng.integers(5, 120)))
        good = int(rng.random() < 0.7)
        text = " ".join(words) + "." if good else ["!! ".join(words).upper(), words[0] * 1 + (" " + words[0]) * 60, " | ".join(words)][i % 3]
        yield i, text, "s" + str(i % 4), "en" if i % 2 else None, good


def test_held_out_documents_and_odd_rows(spark):
    rows = list(made_up_rows(900))
    docs = spark.createDataFrame([r[:4] for r in rows] + [(None, None, None, None), (-1, "", "new", "x")], "doc_id long, text string, site string, score string")
    labels = spark.createDataFrame([(i, g) for i, *_, g in rows[:600]] + [(1, None), (None, 1)], "doc_id long, good int")
    model = train(docs, labels)
    got = {r.doc_id: r.score for r in score(docs, labels, model, "site", "score").collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(g) for i, *_, g in rows[600:]]) > 0.97
    assert score(docs.limit(0), labels, model, "site", "score").collect() == []


def site_log_odds(spark, rows):
    """By id, what the site adds, for rows (site, section, good); all texts are the same."""
    docs = spark.createDataFrame([(i, "river stone cloud", s, p) for i, (s, p, _) in enumerate(rows)], "doc_id long, text string, site string, section string")
    labels = spark.createDataFrame([(i, g) for i, (*_, g) in enumerate(rows)], "doc_id long, good int")
    return {r.doc_id: r.site_log_odds for r in score(docs, labels, train(docs, labels), "site", "section").collect()}


def test_sparse_sections_stay_near_their_site(spark):
    rows = [(site, f"x{i % 5}", int((i // 5) % 5 < good)) for site, good in (("a", 1), ("b", 4)) for i in range(200)]
    rows += [("a", "y", 1)] * 2 + [("b", None, 0)] * 2 + [("a", "new", None), ("b", "new", None), (None, "x", 1)]
    got = site_log_odds(spark, rows)
    assert got[0] < got[400] < 0 < got[402] < got[200]
    assert got[404] < 0 < got[405] and got[406] == 0


def test_a_document_is_not_judged_by_its_own_label(spark):
    rows = [(s, "x", g) for s in "abcdef" for g in (0, 1, 1, 0)] + [("own", "x", 1)]
    good, bad = site_log_odds(spark, rows), site_log_odds(spark, rows[:-1] + [("own", "x", 0)])
    assert abs(good[24] - bad[24]) < 0.2 and good[1] < good[0]


def test_sites_come_from_known_places(spark):
    docs = spark.createDataFrame([(i, "river stone cloud") for i in range(90)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)], "doc_id long, good int")
    places = spark.createDataFrame([(i, "ab"[i % 3 > 0], "/en") for i in range(85) if i % 2], "doc_id long, host string, section string")
    got = {r.doc_id: r.site_log_odds for r in score(docs, labels, train(docs, labels), "host", "section", places=places).collect()}
    assert len(got) == 90 and got[81] > 0 > got[83] and {got[i] for i in range(0, 90, 2)} == {0.0}
