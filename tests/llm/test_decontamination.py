"""Benchmark questions in documents. All questions and documents are made up for the tests."""

from flowlane.llm.decontamination import contaminated, drop_contaminated

QUESTION = "A baker named Alice sells 12 loaves in 3 hours. If Alice doubles her pace, how many loaves does she sell in 9 hours?"
OTHER = "The river flows past seven quiet villages before it turns to the east and reaches the sea near a white lighthouse."
ITEMS = [(1, QUESTION), (2, OTHER), (3, "Too short."), (4, None), (None, "")]
FILLER = "words of no importance stand here and there between other ones that say as little as these do "
DOCS = [
    (10, FILLER + QUESTION + " " + FILLER),
    (11, FILLER + QUESTION.replace("Alice", "Robert").replace("12", "40").replace("3 hours", "5 minutes").replace("9 hours", "20 minutes") + FILLER),
    (12, "A baker named Carol sells 12 loaves in 3 hours. If Denis doubles her pace, how many loaves does she sell in 3 hours? A baker named Emil."),
    (13, FILLER * 50), (14, None), (15, ""), (None, OTHER), (16, OTHER.upper()), (17, OTHER[:60]), (18, OTHER * 300), (19, "too short"),
]


def test_verbatim_and_reworded_questions(spark):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, item string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contaminated(docs, items).collect()}
    assert set(got) >= {(10, 1), (11, 1), (None, 2), (16, 2), (18, 2)}
    assert not {k for k, _ in got} & {13, 14, 15, 17}
    assert got[10, 1].changed_values == 0 < got[11, 1].changed_values
    assert got[10, 1].windows == got[10, 1].of_windows
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, _ in DOCS} - {k for k, _ in got}


def test_copies_in_another_letter_case(spark):
    copies = [QUESTION.upper(), QUESTION.lower(), QUESTION.title(), QUESTION.swapcase()]
    docs = spark.createDataFrame([(i, FILLER + c + " " + FILLER) for i, c in enumerate(copies)], "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.windows == r.of_windows and r.changed_values == 0 for r in got} == {(i, 1): True for i in range(4)}


def test_short_questions_and_those_without_ordinary_words(spark):
    items = [(1, "What is 15 percent of 80?"), (2, "12 + 7 + 30 + 4 + 55 + 6 + 71 + 8 + 9 = ?"), (3, "Anna, Ben, Cleo, Dora, Emil, Fay, Gus, Hal, Ida"), (4, "Too short."),
             (5, "how many apples does Tom have")]
    texts = [FILLER + text + " " + FILLER for _, text in items]
    texts += [FILLER + "Very short. What is 20 percent of 90? " + FILLER, FILLER + "how many apples does Ann have " + FILLER, "Short", "Very short."]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.changed_values) for r in got} == {*((i, i, 0) for i in (1, 2, 3, 5)), (7, 5, 1), (9, 4, 1)}


def test_questions_of_one_or_two_words_are_ordinary_text(spark):
    items = spark.createDataFrame([(1, "Why?"), (2, "the"), (3, "that say"), (4, OTHER)], "item_id long, text string")
    docs = spark.createDataFrame([(1, FILLER + "Why? the end"), (2, "why"), (3, "That say."), (4, OTHER)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(2, 1), (3, 3), (4, 4)}
    assert (1, 2) in {(r.doc_id, r.item_id) for r in contaminated(docs, items, shortest=1).collect()}


def test_contradicting_values_are_no_leak(spark):
    item = "On the first day Ann gave some old books to Ben and then Cleo gave some old books to Dora near the bridge."
    mixed = "On the first day Zoe gave some old books to Zoe and then Zoe gave some old books to Zoe near the bridge."
    docs = spark.createDataFrame([(1, mixed), (2, item.replace("Ann", "Xi"))], "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"), window=20).collect()
    assert [r.doc_id for r in got] == [2]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert contaminated(docs.limit(0), items).collect() == [] and contaminated(docs, items.limit(0)).collect() == []


def test_rows_with_null_or_repeated_ids_are_dropped_one_by_one(spark):
    docs = spark.createDataFrame([(None, OTHER), (None, FILLER), (1, OTHER), (1, FILLER)], "doc_id long, text string")
    kept = drop_contaminated(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(None, FILLER), (1, FILLER)]))


def test_a_column_called_row_stays_as_it_is(spark):
    docs = spark.createDataFrame([(1, OTHER, "x"), (2, FILLER, "y")], "doc_id long, text string, _ROW string")
    assert [tuple(r) for r in drop_contaminated(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()] == [(2, FILLER, "y")]
