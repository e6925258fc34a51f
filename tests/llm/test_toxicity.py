"""Toxicity from document labels. The insults and sentences are made up for the tests."""

import numpy as np

from flowlane.llm.toxicity import score, train

CLEAN = "river stone cloud walks sings green paper over under light quiet table window garden bread".split()
RUDE = ("grobble", "snarfed", "snarfing")


def made_up_rows(n=600, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choice(CLEAN, 6)) for _ in range(rng.integers(1, 9))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            sentences[rng.integers(len(sentences))] += f" {rng.choice(RUDE)} green"
        rows.append((i, ". ".join(sentences).capitalize() + ".", toxic))
    return rows


def test_held_out_documents_and_offending_sentences(spark):
    rows = made_up_rows()
    model = train(spark.createDataFrame(rows, "doc_id long, text string, x int"), spark.createDataFrame([(i, y) for i, _, y in rows[:400]], "doc_id long, toxic int"))
    for _, text, toxic in rows[400:]:
        p, offending = model.score(text)
        assert 0 <= p <= 1 and (p >= 0.3) == toxic
        assert [any(w in text[s["start"]:s["end"]].lower() for w in RUDE) for s in offending] == [True] * toxic


def test_odd_rows_and_columns(spark):
    rows = made_up_rows(300)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(1000, None, "x"), (1001, "", None), (None, "Snarfed. " * 20_000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    got = {r.row.doc_id: r for r in score(docs, model).collect()}
    assert len(got) == 303 and got[1000].score == got[1001].score == 0.0 and got[None].score > 0.9
    assert got[0].row.score == "x"
    assert score(docs.limit(0), model).collect() == []


def test_labels_of_one_kind_give_a_constant_model(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert train(docs, labels).score("a b")[0] < 0.01 and train(docs, labels.limit(0)).weights == {}
