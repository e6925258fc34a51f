"""Encoding against the tokenizers library. All texts are made up for the tests."""

import os

import pytest
from tokenizers import Tokenizer

from flowlane.llm.bpe import encode_texts

TEXTS = [
    None, "", "  \n", "Hello World's 12³ it's", "ΑΣ Σ́ ΑΣ.", "<|startoftext|>a<|endoftext|> <|other|>", "a\x1cb\x85c\u200bd\u3000e 日本語 é İstanbul ǅ 😀😀!!",
    "a" * 3000 + " " + "ab" * 2000, "Åẞ ß I'LL 'Re ''s", "the the the " * 5000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def compare(docs, tokenizer_file, texts):
    library = Tokenizer.from_file(tokenizer_file)
    got = {r.row.doc_id: r for r in encode_texts(docs, tokenizer_file).collect()}
    for key, text in texts:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[key].token_ids == want
        assert got[key].decoded == library.decode(want, skip_special_tokens=False)


def test_odd_texts(spark, tokenizer_file):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    compare(docs, tokenizer_file, rows)
    assert encode_texts(docs.limit(0), tokenizer_file).collect() == []


def test_documents(spark, odd, tokenizer_file):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = {r.doc_id: r.text for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()}
    compare(docs.dropDuplicates(["doc_id"]), tokenizer_file, list(rows.items())[:300])
