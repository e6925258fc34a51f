"""The corpus operators on whole tables, against plain versions of what they return. All rows are made up for the tests."""

import hashlib
import os
import re
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flowlane.llm import queries

SPACE = r"[\x20\x09-\x0D]"
LONG = " ".join(f"quiet river number {i} runs past a village" for i in range(30))
QUESTION = "A baker named Alice sells 12 loaves in 3 hours, and then she closes the shop. How many loaves does she sell in a day?"
COLORS = "red green blue white black old new small".split()
TEXTS = [
    LONG, LONG, LONG.replace(" ", "\n"), LONG + " today", LONG.upper(), None, "", " \t", "one", "ONE", QUESTION, f"Someone asked: {QUESTION} Nobody knew.",
    "write to ann.b@mail.example.com or +1 (269) 555-3296, host 10.0.0.1, card 4041 8949 7460 8795, not 300.1.1.1", "é à 日本 \U0001f600 text with other letters", "a b " * 3000,
    *(f"the {w} house stands near the {v} road and nobody lives there" for w in COLORS for v in COLORS),
    *(f"the {w} house has a {v} door. you stupid {w} idiot, I hate you and all of your kind" for w in COLORS for v in COLORS),
]
DOCS = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], None if i == 4 else len(t or "")) for i, t in enumerate(TEXTS)]
LABELS = [(i, int("stupid" not in (t or "")), int("stupid" in (t or ""))) for i, t in enumerate(TEXTS)]
PAGES = [
    (1, "https://WWW.Example.org/es/7?x", "<p>" + "x" * 2000), (2, "http://a.example.org/en/12", "<p>" + "x" * 2000), (3, "http://example.com/fr/3#a/b", "short"), (4, "http://b.com/de/4", "short"),
    (5, None, None), (6, "no scheme", ""), (7, "http://example.net", "é" * 600), (8, "http://example.net/en/20", "é" * 600), (9, "https://notexample.org/es/7", "y"),
]
SCHEMAS = {
    "documents": (DOCS, "doc_id long, text string, lang string, source string, n_chars long"), "labels": (LABELS, "doc_id long, quality int, toxic int"),
    "pages": (PAGES, "page_id long, url string, html string"), "benchmark": ([(1, QUESTION), (2, None)], "item_id long, text string"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, (rows, schema) in SCHEMAS.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df, *columns):
    rows = [tuple(r) for r in df.select(df.columns[0], *columns).collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(i):
    return crc32(str(i).encode()) % 4 == 2


def test_page_archives(spark, folder):
    expected, largest = {}, {}
    for i, _, html in PAGES:
        largest[html or ""] = i
    for i, _, html in PAGES:
        data, of = (html or "").encode(), largest[html or ""]
        revisit = len(data) >= 1000 and of != i
        expected[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", of if revisit else None)
    assert by_id(queries.page_archives(spark, folder), "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_document_near_copies(spark, folder):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, root = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= 85 * len(x | y):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    assert by_id(queries.document_near_copies(spark, folder), "n_shingles", "component_id") == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_document_copies(spark, folder):
    plain, groups = [re.sub(SPACE, "", t or "") for t in TEXTS], {}
    for i, t in enumerate(plain):
        groups.setdefault(t, []).append(i)
    stays = {t: min(ids, key=lambda i: (-len(TEXTS[i] or ""), i)) for t, ids in groups.items()}
    expected = {i: (stays[t], len(groups[t]), stays[t] == i, sha256(t)) for i, t in enumerate(plain)}
    assert by_id(queries.document_copies(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_document_personal_data(spark, folder):
    got = by_id(queries.document_personal_data(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    text, kinds = TEXTS[12], {"email": "ann.b@mail.example.com", "phone": "+1 (269) 555-3296", "ip": "10.0.0.1", "card": "4041 8949 7460 8795"}
    spans = ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in kinds.items())
    assert got.pop(12) == (1, 1, 1, 1, sha256(spans), spans)
    assert set(got.values()) == {(0, 0, 0, 0, sha256(""), "")} and len(got) == len(TEXTS) - 1


def test_page_verdicts(spark, folder):
    got = by_id(queries.page_verdicts(spark, folder), "host", "path", "rule", "verdict")
    assert [got[i] for i in (1, 2, 3, 4, 9)] == [
        ("www.example.org", "/es/7", "example.org/es/", "block"), ("a.example.org", "/en/12", "example.org/en/1", "block"), ("example.com", "/fr/3", "com/fr/", "allow"),
        ("b.com", "/de/4", "com/de/", "block"), ("notexample.org", "/es/7", "org/", "allow")]
    assert [got[i][:3] for i in (5, 6, 7, 8)] == [("", "", None), ("", "", None), ("example.net", "", None), ("example.net", "/en/20", None)]


def test_document_shards(spark, folder):
    got = by_id(queries.document_shards(spark, folder), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    slots = {}
    for i, (size, crc, law, shard, slot, grown) in got.items():
        data = (TEXTS[i] or "").encode()
        assert (size, crc, law) == (len(data) + 16, crc32(data), "key") and 0 <= shard < 40 and grown in (shard, 40)
        slots.setdefault(shard, []).append(slot)
    assert len(got) == len(TEXTS) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_tokens(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    expected = {}
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids
        expected[i] = (len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False)))
    assert by_id(queries.document_tokens(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_learned_judgements_cover_every_document(spark, folder):
    toxic = by_id(queries.document_toxicity(spark, folder), "held_out", "score", "predicted")
    assert {i: (h, p) for i, (h, s, p) in toxic.items()} == {i: (held_out(i), int(toxic[i][1] >= 0.3)) for i in range(len(TEXTS))}
    quality = by_id(queries.document_quality(spark, folder), "held_out", "score", "keep")
    assert {i: (h, k) for i, (h, s, k) in quality.items()} == {i: (held_out(i), quality[i][1] >= 0.5) for i in range(len(TEXTS))}
    languages = by_id(queries.document_languages(spark, folder), "held_out", "lang_pred", "score")
    assert {i: h for i, (h, *_) in languages.items()} == {i: held_out(i) for i in range(len(TEXTS))}
    assert {languages[i][1] for i in (5, 6, 7)} == {"und"} and {languages[i][1] for i in (0, 12, 14)} <= {"en", "de"}
    assert all(0 <= row[1] <= 1 for row in [*toxic.values(), *quality.values()]) and all(0 <= s <= 1 for *_, s in languages.values())


def test_leaks_manifest_and_filters(spark, folder):
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()} == {(10, 1), (11, 1)}
    manifest = by_id(queries.dataset_manifest(spark, folder), "verified")
    assert manifest == {i: (crc32(str(i).encode()) % 7 != 0 or i == 4,) for i in range(len(TEXTS))}
    filters = queries.filter_interactions(spark, folder)
    assert {(r.part, r["count"]) for r in filters.groupBy("part").count().collect()} == {("a", 600), ("b", 600), ("", 600)}


def test_pipeline_stages_on_odd_rows(spark, folder):
    rows = [(*d, "own", 7) for d in [*DOCS, DOCS[0], (None, None, None, None, None), (None, LONG, None, None, None), (None, "the house", None, None, None)]]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"][1] + ", _row string, score int")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns[: len(docs.columns)] == docs.columns
        assert stage(spark, docs.limit(0), folder).collect() == []
        kept[name] = [tuple(r)[: len(docs.columns)] for r in result.collect()]
        assert all(r in rows for r in kept[name])
    texts = {name: [r[1] for r in found] for name, found in kept.items()}
    assert not [t for t in texts["toxicity"] if t and "stupid" in t] and LONG in texts["toxicity"]
    plain = [re.sub(SPACE, "", t or "") for t in texts["exact copies"]]
    assert sorted(plain) == sorted({re.sub(SPACE, "", r[1] or "") for r in rows})
    assert [r[0] for r in kept["near copies"] if r[1] and r[1].lower().split()[:2] == ["quiet", "river"] and r[0] is not None] == [0]
    assert len(rows) - len(kept["benchmark leaks"]) == 2 and len(kept["tokens"]) == len(rows)
