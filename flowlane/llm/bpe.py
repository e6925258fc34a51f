"""Byte-pair encoding of whole texts, and decoding.

Reads a tokenizer file whose vocabulary marks word ends, and gives the ids that
the ``tokenizers`` library gives for it (without special tokens added, padding
or truncation). A word's symbols form a doubly linked list; a heap holds the
rank of every neighbouring pair that the vocabulary can merge. The best pair is
merged in place, its new neighbours go on the heap, and entries whose symbols
have changed since are skipped when they surface. Decoding joins the
vocabulary's strings of the ids.

The names of special tokens inside a text become those tokens. Null and empty
texts have no tokens and decode to the empty text.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.llm.staging import small_batches

#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 300_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if it prints, else the next free one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, free = [], 256
    for b in range(256):
        letters.append(chr(b if b in prints else free))
        free += b not in prints
    return letters


class WordBpe:
    """An encoder and decoder made from the text of a tokenizer file."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        model, end = d["model"], d["model"]["end_of_word_suffix"] or ""
        split = next(p for p in d["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.strings = {i: s for s, i in chain(self.vocabulary.items(), self.special.items())}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {
            (self.vocabulary[a], self.vocabulary[b]): (rank, self.vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self.byte_ids = [self.vocabulary[c] for c in byte_letters()]
        self.last_byte_ids = [self.vocabulary[c + end] for c in byte_letters()]
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known: dict[str, tuple[int, ...]] = {}

    def word(self, word: str) -> tuple[int, ...]:
        """The ids of one piece of text."""
        data = word.encode()
        ids = [self.byte_ids[b] for b in data[:-1]] + [self.last_byte_ids[data[-1]]]
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        merges = self.merges
        heap = [(*merges[pair], at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(heap)
        while heap:
            rank, merged, at = heapq.heappop(heap)
            right = after[at]
            if ids[at] < 0 or right < 0 or merges.get((ids[at], ids[right])) != (rank, merged):
                continue  # stale: one of the two symbols has been merged since
            ids[at], ids[right] = merged, -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left, end in ((before[at], at), (at, after[at])):
                if left >= 0 and end >= 0 and (pair := (ids[left], ids[end])) in merges:
                    heapq.heappush(heap, (*merges[pair], left))
        found = tuple(i for i in ids if i >= 0)
        if len(self.known) < REMEMBERED_WORDS:
            self.known[word] = found
        return found

    def _plain(self, text: str) -> Iterable[int]:
        if not text.isascii():
            # Lower case letter by letter: a sigma at a word's end is no special case.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known = self.known
        return chain.from_iterable([known[w] if w in known else self.word(w) for w in self.pieces.findall(text.lower())])

    def encode(self, text: str) -> Iterable[int]:
        if "<" not in text or not self.specials.search(text):
            return self._plain(text)
        parts = self.specials.split(text)
        return chain.from_iterable((self.special[p],) if i % 2 else self._plain(p) for i, p in enumerate(parts))

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def _worker_codec(definition: str) -> WordBpe:
    """A worker makes its encoder once and keeps the words that it knows."""
    return WordBpe(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns (all, by default) in a struct ``row``, with ``token_ids`` and the ``decoded`` text.

    ``tokenizer_file`` is read where this is called.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    keep = docs.columns if keep is None else keep

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(shared.value)
        for batch in small_batches(batches, 500):
            values, ends, decoded = array("i"), [0], []
            for value in batch.column(1):
                values.extend(codec.encode(value.as_py() or ""))
                decoded.append(codec.decode(values[ends[-1]:]))
                ends.append(len(values))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, np.int32) if values else [], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(decoded, pa.string())], ["row", "token_ids", "decoded"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(encoded, schema)
