"""Benchmark questions in the corpus, also with other names, numbers or units.

Texts become templates: capitalised words turn into a name placeholder, numbers
into a number placeholder and units after a number into a unit placeholder; the
other words stay, in lower case and without punctuation. Windows of ``window``
template words are joined by their hash. The values behind the placeholders
(slots) must then fit: one name or number of the question stands for one in the
document throughout, and the other way round. A question that only shares its
wording by chance has values that contradict each other.

A copy in another letter case has other placeholders, or none. So windows of the
words themselves, whatever their case, are joined as well; these are verbatim and
need no slots. Changed names are only found where they are capitalised.

A document is contaminated by a question when the windows found, fitting or
verbatim, cover half of it or are ``enough`` of a long one, or when fitting ones
cover half of its templates. Templates with fewer than ``literals`` ordinary words
say too little and are left out; verbatim windows may have any words, so sums and
lists of names are found too. A question shorter than a window is a window of its
own length, for which documents are searched as well. Questions of fewer than
``shortest`` words ("Why?") are part of ordinary text, and so only match documents
that consist of nothing else, like templates too short for ``literals`` words.
Questions that share an id count as one. Null and empty texts match nothing; a null
id is reported as null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import tee

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.llm.shingles import Shingler
from flowlane.llm.staging import materialize, with_row_numbers

#: Units that may follow a number.
UNITS = (
    "mm cm m km inch inches foot feet mile miles mg g kg ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years dollar dollars cent cents euro euros percent degree degrees"
).split()
NAME, NUMBER, UNIT = "\x01n", "\x01d", "\x01u"
TOKEN = regex.compile(rf"(?P<number>\p{{N}}+(?:[.,:/]\p{{N}}+)*)(?:\s?(?P<unit>%|°|(?:{'|'.join(UNITS)})\b))?|(?P<name>\p{{Lu}}[\w]*)|(?P<word>\w+)")
#: The filter of known windows has this many bits, whatever the size of the benchmark.
FILTER_BITS = 1 << 24
WINDOW_SCHEMA = "owner {key}, window long, length int, position int, verbatim boolean, slots array<string>"
#: Sets the hashes of verbatim windows apart from those of templates.
VERBATIM = np.uint64(0x5851F42D4C957F2D)


def template(text: str) -> tuple[list[str], list[str | None]]:
    """The template's words, and for each placeholder the value that it stands for."""
    words, slots = [], []
    for number, unit, name, word in TOKEN.findall(text):
        if word:
            words.append(word.lower())
            slots.append(None)
        elif name:
            words.append(NAME)
            slots.append(name.lower())
        else:
            words.append(NUMBER)
            slots.append(number)
            if unit:
                words.append(UNIT)
                slots.append(unit)
    return words, slots


def _both_forms(text: str) -> tuple[str, str]:
    """The words of ``template``, and in their places the text's own words without letter case; both joined by spaces."""
    found = TOKEN.findall(text)
    return (
        " ".join([w.lower() or (NAME if name else f"{NUMBER} {UNIT}" if unit else NUMBER) for _, unit, name, w in found]),
        " ".join([w or name or (f"{number} {unit}" if unit else number) for number, unit, name, w in found]).casefold(),
    )


def _windows(window: int, literals: int, shortest: int, known=None):
    """Rows (id, text) to WINDOW_SCHEMA.

    Without ``known`` these are questions, each with windows of one length: ``window`` words, or all if it has fewer.
    Else ``known`` has the lengths that questions need and the filter that a document's windows must pass.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, bits = (range(1, window + 1), None) if known is None else known.value
        shinglers = [Shingler(n) for n in lengths]

        def hits(runs: np.ndarray) -> np.ndarray:
            if bits is None:
                return np.arange(len(runs))
            where = (runs % np.uint64(FILTER_BITS)).astype(np.int64)
            return np.flatnonzero(bits[where >> 3] >> (where & 7) & 1)

        for batch in batches:
            at, hashes, sizes, positions, verbatim, values = [], [], [], [], [], []

            def add(i: int, run: np.uint64, n: int, position: int, own: list[str | None] | None) -> None:
                at.append(i)
                hashes.append(run)
                sizes.append(n)
                positions.append(position)
                verbatim.append(own is None)
                values.append(own or [])

            texts = [v.as_py() or "" for v in batch.column(1)]
            forms, *copies = tee((form.encode() for t in texts for form in _both_forms(t)), len(lengths) + 1)
            runs = zip(*(s.runs(c) for s, c in zip(shinglers, copies)))
            for i, (templates, words, form, _) in enumerate(zip(runs, runs, forms, forms)):
                total, slots = form.count(b" ") + 1 if form else 0, None
                for n, of_template, of_words in zip(lengths, templates, words):
                    if total < n or bits is None and n != min(window, total):
                        continue
                    needed = literals if n < min(window, total) else min(literals, n - 1)
                    for j in hits(of_template).tolist():
                        slots = slots or template(texts[i])[1]
                        own = slots[j : j + n]
                        if own.count(None) >= needed:
                            add(i, of_template[j], n, j, own)
                    if n < shortest and n != total:
                        continue
                    of_words = of_words ^ VERBATIM
                    found = hits(of_words)
                    if bits is not None:  # a document needs each verbatim window once
                        found = found[np.unique(of_words[found], return_index=True)[1]]
                    for j in found.tolist():
                        add(i, of_words[j], n, j, None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(sizes, pa.int32()),
                 pa.array(positions, pa.int32()), pa.array(verbatim, pa.bool_()), pa.array(values, pa.list_(pa.string()))],
                ["owner", "window", "length", "position", "verbatim", "slots"])

    return windows


def contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, literals: int = 4, enough: int = 12, shortest: int = 3,
    key: str = "doc_id", text: str = "text", item: str = "item_id",
) -> DataFrame:
    """One row for each document and question that it contains.

    ``windows`` of the question's ``of_windows`` were found, fitting or verbatim; ``changed_values``
    counts the names, numbers and units that differ from the question's.
    """

    def rows(table: DataFrame, own: str) -> DataFrame:
        return table.select(F.col(own).alias("owner"), F.col(text).cast("string").alias("text"))

    def schema(table: DataFrame) -> T.StructType:
        return T._parse_datatype_string(WINDOW_SCHEMA.format(key=table.schema["owner"].dataType.simpleString()))

    asked, corpus = rows(benchmark, item), rows(docs, key)
    questions = materialize(asked.mapInArrow(_windows(window, literals, shortest), schema(asked)), "benchmark-windows")
    wanted = questions.select("length", F.pmod("window", F.lit(FILTER_BITS)).alias("place")).distinct().toArrow()
    places = wanted["place"].to_numpy()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    np.bitwise_or.at(bits, places >> 3, (1 << (places & 7)).astype(np.uint8))
    known = docs.sparkSession.sparkContext.broadcast((sorted(set(wanted["length"].to_pylist())), bits))

    found = corpus.mapInArrow(_windows(window, literals, shortest, known), schema(corpus)).drop("verbatim", "length").withColumnsRenamed({"owner": "doc", "position": "doc_position", "slots": "doc_slots"})
    asked = questions.withColumnsRenamed({"owner": "item"})
    # A passage keeps its distance to the question's beginning, so each row of the next step is one unbroken alignment,
    # or all verbatim windows, which have no values to compare.
    values = F.filter(F.arrays_zip("slots", "doc_slots"), lambda v: v["slots"].isNotNull())
    aligned = (
        found.join(asked, "window")
        .groupBy("doc", "item", "verbatim", F.when(~F.col("verbatim"), F.col("doc_position") - F.col("position")).alias("shift"))
        .agg(F.collect_set("position").alias("positions"), F.array_distinct(F.flatten(F.collect_set(values))).alias("pairs"))
    )
    names = lambda field: F.size(F.array_distinct(F.transform("pairs", lambda p: p[field])))
    fitting = aligned.where((4 * names("slots") >= 3 * F.size("pairs")) & (4 * names("doc_slots") >= 3 * F.size("pairs")))
    templates = lambda column: F.when(~F.col("verbatim"), F.col(column))
    covered = lambda positions: F.size(F.array_distinct(F.flatten(F.collect_set(positions)))).cast("long")
    totals = questions.groupBy(F.col("owner").alias("of_item")).agg(
        F.countDistinct("position").alias("of_windows"), F.count(templates("position")).alias("of_templates"))
    return (
        fitting.groupBy("doc", "item")
        .agg(covered("positions").alias("windows"), covered(templates("positions")).alias("templates"),
             F.max(F.size(F.filter("pairs", lambda p: p["slots"] != p["doc_slots"]))).cast("long").alias("changed_values"))
        .join(totals, F.col("item").eqNullSafe(F.col("of_item")))
        .where((2 * F.col("windows") >= F.col("of_windows")) | (F.col("windows") >= enough)
               | (F.col("templates") > 0) & (2 * F.col("templates") >= F.col("of_templates")))
        .select(F.col("doc").alias(key), F.col("item").alias(item), "windows", "of_windows", "changed_values")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without any benchmark question, with all their columns; each row is judged by itself, whatever its id."""
    rows, row = with_row_numbers(docs, "documents-to-search")
    found = contaminated(rows, benchmark, key=row, text=text, **options).select(row).distinct()
    return rows.join(found, row, "left_anti").select(*docs.columns)
