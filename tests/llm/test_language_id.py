"""Language identification on held-out texts. The languages are made up for the tests."""

import numpy as np
import pytest

from flowlane.llm import language_id

SYLLABLES = {"one": "ka to mi re su".split(), "two": "ör schl äu gn ips".split(), "three": "ка то ми ре су".split()}


def made_up_text(lang, words, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words)).capitalize() + ". 123"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, made_up_text(lang, 5 + i % 60, i), lang) for i in range(240) for lang in SYLLABLES]
    odd = [(None, None, "one"), (None, "", "two"), (900, "kato mire", None)]
    return language_id.train(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").repartition(3), documents_per_language=60)


def test_held_out_texts_and_odd_rows(spark, model):
    rows = [(lang, made_up_text(lang, words, 1000 + i)) for i, words in enumerate([2, 9, 40, 300, 9000]) for lang in SYLLABLES]
    odd = [(language_id.UNDETERMINED, t) for t in (None, "", "12 + 3 = 15!", " \n")]
    docs = spark.createDataFrame([(None, t, lang, 7.5) for lang, t in rows + odd + rows[:2]], "doc_id long, text string, lang_pred string, score double")
    found = language_id.predict(docs, model).collect()
    assert len(found) == len(rows) + len(odd) + 2 and found[0].row.score == 7.5
    for r in found:
        assert r.lang_pred == r.row.lang_pred
        assert r.score == 0 if r.lang_pred == language_id.UNDETERMINED else 0.5 < r.score <= 1
    assert language_id.predict(docs.limit(0), model).collect() == []


def test_every_position_is_labelled(model):
    text = (made_up_text("one", 40, 1)[:64] + made_up_text("two", 40, 2)).lower().encode()[:128]
    labels = model.label_positions(language_id.cut_windows(text)).argmax(axis=-1)
    assert labels.shape == (64, 2)
    assert (labels[:, 0] == model.languages.index("one")).mean() > 0.9 and (labels[:, 1] == model.languages.index("two")).mean() > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.train(docs) is None
    assert [tuple(r)[1:] for r in language_id.predict(docs, None).collect()] == [(language_id.UNDETERMINED, 0.0)]


def test_backpropagation_gives_the_slopes_of_the_loss():
    rng = np.random.default_rng(1)
    model = language_id.new_model(("a", "b"), units=3, seed=2)
    model = language_id.LanguageModel(model.languages, *[p.astype(float) for p in model.parameters])
    windows, labels = rng.integers(97, 100, (4, language_id.WINDOW)).astype(np.uint8), np.array([0, 1, 1, 0])
    _, slopes = language_id.gradients(model, windows, labels)
    for value, slope in zip(model.parameters, slopes):
        for at in rng.choice(np.flatnonzero(np.abs(slope) > 1e-6), 5):
            place, step = np.unravel_index(at, value.shape), 1e-4
            value[place] += step
            above = language_id.gradients(model, windows, labels)[0]
            value[place] -= 2 * step
            below = language_id.gradients(model, windows, labels)[0]
            value[place] += step
            assert (above - below) / (2 * step) == pytest.approx(slope[place], rel=0.02, abs=1e-5)
