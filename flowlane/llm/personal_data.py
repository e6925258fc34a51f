"""Personal data: exact patterns, and a semi-Markov conditional random field for what they miss.

Emails, IP addresses, payment cards and international phone numbers in their
plain form are found by patterns with checks, each kind on its own, leftmost
first. The random field then reads the places around digits and @ signs that
are left: it scores whole candidate spans (their digits, checksum, separators,
edges and the word before) for each kind, and one dynamic program chooses
boundaries and kinds together. A span has at most ``LONGEST`` tokens and, unless
it is a single one, 19 digits.

The field is fitted to what the patterns find in a bounded sample, and to copies
of it in forms that they don't know: addresses with "[at]" or "[dot]", numbers
without a plus sign, cards written with dots, and credentials named as such
(kind ``secret``). Cards with a wrong checksum and hashes of another purpose are
its counterexamples. Only spans that are ``sure`` enough are added, and none that
overlaps a pattern's.

Spans count code points; their end is exclusive. Null counts as empty, and empty
texts have no spans. Every row is read by itself, whatever its id. Long texts are
read in overlapping pieces, so the field's memory doesn't grow with them; an added
span has at most ``OVERLAP`` code points.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds with a pattern, in the order of spans that start at the same place.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
PATTERNS = {
    "ip": re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_DIGIT = re.compile(r"[^0-9]+")
MARK = re.compile(r"[0-9@]|[\[({][Aa][Tt][\])}]")
#: What stands for an @ sign or a dot in addresses that are hidden from programs.
HIDDEN = re.compile(r" ?[\[({](at|dot|\.)[\])}] ?", re.IGNORECASE)
TOKEN = re.compile(r"[\[({](?:at|dot|\.)[\])}]|[A-Za-z0-9]{20,}|[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]", re.IGNORECASE)
ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MIXED = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{20}")
LONGEST = 14
#: Code points around a digit or @ that belong to the same place.
REACH = 24
#: Code points that the random field reads at once, and how far neighbouring pieces overlap.
PIECE, OVERLAP = 2000, 200
#: Words that announce a kind.
HINTS = {
    "email": {"mail", "email", "contact", "write"}, "ip": {"ip", "host", "server", "address"},
    "card": {"card", "visa", "mastercard", "amex", "credit"}, "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "cell"},
    "secret": {"token", "secret", "key", "password", "passwd", "apikey"},
}
#: Words before hashes that are no secret.
PUBLIC_HASHES = ("commit", "digest", "checksum", "revision", "etag", "version")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a kind's pattern, in time that grows with the text even if it is a single endless word."""
    if kind == "email":
        done, at = 0, text.find("@")
        while at >= 0:
            head = text[done:at]
            start = done + len(head.rstrip(LOCAL_PART))
            domain = DOMAIN.match(text, at) if start < at else None
            done = domain.end() if domain else at + 1
            if domain:
                yield start, done
            at = text.find("@", done)
    else:
        # A number that no other three follow can't be part of an address.
        yield from (m.span() for m in PATTERNS[kind].finditer(text) if kind != "ip" or m[1])


def _holds(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:] if len(p) > 3 else p) <= 255 for p in match.split("."))
    digits = NOT_DIGIT.sub("", match)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every plain match, by start and then by kind."""
    found = [(start, number, end) for number, kind in enumerate(PATTERN_KINDS) for start, end in _matches(kind, text) if _holds(kind, text[start:end])]
    return [(start, KINDS[number], end) for start, number, end in sorted(found)]


def places(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and @ signs, cut at white space."""
    found: list[list[int]] = []
    for m in MARK.finditer(text):
        if found and m.start() - REACH <= found[-1][1]:
            found[-1][1] = m.end()
        else:
            found.append([m.start(), m.end()])
    stretches = []
    for start, end in found:
        left, right = max(0, start - REACH), min(len(text), end + REACH)
        while left and left > start - 3 * REACH and not text[left - 1].isspace():
            left -= 1
        while right < len(text) and right < end + 3 * REACH and not text[right].isspace():
            right += 1
        stretches.append((left, right))
    return stretches


# -- the random field --------------------------------------------------------------


def span_features(text: str, start: int, end: int, before: str) -> list[int]:
    """Numbers of the features (below FEATURES) that hold for text[start:end] as a whole."""
    span = text[start:end]
    plain = HIDDEN.sub(lambda m: "@" if m[1] in "atAT" else ".", span).replace(" @", "@").replace("@ ", "@")
    digits = NOT_DIGIT.sub("", plain)
    letters = sum(map(str.isalpha, plain))
    at, dots, n = plain.count("@"), plain.count("."), len(digits)
    groups = [g for g in NOT_DIGIT.split(plain) if g]
    octets = len(groups) == 4 and dots == 3 and len(plain) == n + 3 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    other = len(plain) - letters - n - at - dots - sum(map(plain.count, " +-()"))
    mixed = len(span) >= 20 and span.isalnum() and letters > 0 and len(groups) > 3
    cut_left = start > 0 and text[start - 1].isalnum() and span[0].isalnum()
    cut_right = end < len(text) and text[end].isalnum() and span[-1].isalnum()
    open_left = start > 0 and text[start - 1] in "+(@-._" or text[max(0, start - 2) : start] in ("@ ", "] ", ") ")
    open_right = end + 1 < len(text) and text[end] in "@-._" and text[end + 1].isalnum() or text[end : end + 2] == " @" or bool(HIDDEN.match(text, end))
    number = not letters and not at
    flags = [
        True, at == 1, at > 1, bool(ADDRESS.fullmatch(plain)), at == 0 and letters > 0, octets, n < 7, 7 <= n < 10, 10 <= n <= 13, n in (10, 11),
        14 <= n <= 19, n > 19, number and 14 <= n <= 19 and passes_luhn(digits), len(groups) == 1, len(groups) in (3, 4), span[0] == "+", "(" in plain,
        plain.count("(") != plain.count(")"), " " in plain, other > 0, cut_left or cut_right, open_left, open_right,
        number and 10 <= n <= 13 and len(groups) in (3, 4, 5) and len(groups[-1]) == 4, mixed, mixed and before in HINTS["secret"],
    ]
    return [i for i, f in enumerate(flags) if f] + [len(flags) + i for i, k in enumerate(KINDS) if before in HINTS[k]]


FEATURES = 26 + len(KINDS)


class Lattice:
    """All candidate spans of one place: tokens i to j, with their features."""

    def __init__(self, text: str):
        self.tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
        self.ends: list[tuple[int, int]] = []
        words = [text[a:b] for a, b in self.tokens]
        digits = [sum(map(str.isdigit, w)) for w in words]
        marks = [w == "@" or len(w) == 4 and bool(MARK.fullmatch(w)) for w in words]
        rows = []
        for j in range(1, len(words) + 1):
            if not (words[j - 1][-1].isalnum() or words[j - 1] == ")"):
                continue
            n = at = 0
            for i in range(j - 1, max(-1, j - 1 - LONGEST), -1):
                n, at = n + digits[i], at + marks[i]
                start, end = self.tokens[i][0], self.tokens[j - 1][1]
                if n > 19 and i < j - 1 or "\n" in text[start : self.tokens[i + 1][0] if i < j - 1 else end]:
                    break
                if n < 4 and not at or not (words[i][0].isalnum() or words[i] in "+("):
                    continue
                before = next((w.lower() for w in words[max(0, i - 4) : i][::-1] if w.isalpha()), "")
                self.ends.append((i, j))
                rows.append(span_features(text, start, end, before))
        self.features = np.zeros((len(rows), FEATURES))
        for row, own in zip(self.features, rows):
            row[own] = 1.0

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Probability of every (span, kind), and the log of the sum over all segmentations; other tokens score 0."""
        scores = self.features @ weights
        best = scores.max(1, initial=-math.inf)
        total = best + np.log(np.exp(scores - best[:, None]).sum(1)) if len(scores) else best
        n = len(self.tokens)
        forward, backward = np.zeros(n + 1), np.zeros(n + 1)
        into: list[list[int]] = [[] for _ in range(n + 1)]
        out: list[list[int]] = [[] for _ in range(n + 1)]
        for s, (i, j) in enumerate(self.ends):
            into[j].append(s)
            out[i].append(s)
        add = lambda values: (m := max(values)) + math.log(sum(math.exp(v - m) for v in values))
        for j in range(1, n + 1):
            forward[j] = add([forward[j - 1], *(forward[self.ends[s][0]] + total[s] for s in into[j])])
        for i in range(n - 1, -1, -1):
            backward[i] = add([backward[i + 1], *(backward[self.ends[s][1]] + total[s] for s in out[i])])
        outside = np.array([forward[i] + backward[j] for i, j in self.ends]) - forward[n] if self.ends else np.zeros(0)
        return np.exp(np.minimum(scores + outside[:, None], 0)), float(forward[n])

    def best(self, weights: np.ndarray) -> list[tuple[int, int]]:
        """The best segmentation's spans: (number of the span, kind)."""
        scores = self.features @ weights
        n, into = len(self.tokens), {}
        for s, (_, j) in enumerate(self.ends):
            into.setdefault(j, []).append(s)
        value, choice = [0.0] * (n + 1), [None] * (n + 1)
        for j in range(1, n + 1):
            value[j] = value[j - 1]
            for s in into.get(j, ()):
                k = int(scores[s].argmax())
                if value[self.ends[s][0]] + scores[s, k] > value[j]:
                    value[j], choice[j] = value[self.ends[s][0]] + scores[s, k], (s, k)
        found, j = [], n
        while j:
            if choice[j]:
                found.append(choice[j])
            j = self.ends[choice[j][0]][0] if choice[j] else j - 1
        return found[::-1]


def rewritten(text: str, spans: list[tuple[int, str, int]]) -> Iterator[tuple[str, list[tuple[int, str, int]]]]:
    """The place as it is, and with its first span written in ways that the patterns don't know."""
    yield text, spans
    if len(spans) != 1:
        return
    start, kind, end = spans[0]
    span, head, tail = text[start:end], text[:start], text[end:]
    digits = NOT_DIGIT.sub("", span)
    forms: list[str] = []
    if kind == "phone":
        local = re.sub(r"^\+[0-9]{1,2}[ .-]?", "", span)
        digits = NOT_DIGIT.sub("", local)
        forms = [local, f"{digits[:3]}-{digits[3:6]}-{digits[6:]}", f"{digits[:3]}.{digits[3:6]}.{digits[6:]}"] if len(digits) == 10 else []
    elif kind == "card":
        yield head + digits[:-1] + str((int(digits[-1]) + 5) % 10) + tail, []
        forms = [mark.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for mark in "._"]
    elif kind == "email":
        user, _, domain = span.partition("@")
        forms = [f"{user} @ {domain}", f"{user}(at){domain}", f"{user} [at] {domain.replace('.', ' [dot] ')}"]
    elif kind == "ip":
        forms = [span.replace(".", "[.]"), span.replace(".", " [dot] ")]
    for form in forms:
        yield head + form + tail, [(start, kind, start + len(form))]
    made_up = hashlib.sha256(span.encode()).hexdigest()
    pick = int(made_up[:8], 16)
    secret, length = sorted(HINTS["secret"])[pick % len(HINTS["secret"])], (32, 40, 64)[pick % 3]
    opening = f'{head}{secret} = "'
    yield f'{opening}{made_up[:length]}"{tail}', [(len(opening), "secret", len(opening) + length)]
    yield f"{head}{PUBLIC_HASHES[pick % len(PUBLIC_HASHES)]} {made_up[:length]}{tail}", []


@dataclass(frozen=True)
class SpanModel:
    weights: np.ndarray
    sure: float = 0.9

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        lattice = Lattice(text)
        found = lattice.best(self.weights)
        if not found:
            return []
        probability, _ = lattice.marginals(self.weights)
        places_of = [(lattice.ends[s], KINDS[k]) for s, k in found if probability[s, k] >= self.sure]
        return [(lattice.tokens[i][0], kind, lattice.tokens[j - 1][1]) for (i, j), kind in places_of]

    def spans_between(self, text: str, start: int, end: int) -> Iterator[tuple[int, str, int]]:
        """Spans of text[start:end], read piece by piece; one that a piece cuts off is found in the next."""
        free = start
        for at in range(start, end, PIECE):
            left, right = max(start, at - OVERLAP), min(end, at + PIECE + OVERLAP)
            for first, kind, last in self.spans(text[left:right]):
                first, last = left + first, left + last
                whole = (first > left or left == start) and (last < right or right == end)
                if whole and max(at, free) <= first < at + PIECE:
                    free = last
                    yield first, kind, last


def fit(texts: list[str], steps: int = 50, ridge: float = 0.001) -> SpanModel:
    """Maximum likelihood by gradient steps; the labels are what the patterns find."""
    examples = []
    for text in texts:
        for version, spans in rewritten(text, pattern_spans(text)):
            lattice = Lattice(version)
            wanted = np.zeros((len(lattice.ends), len(KINDS)))
            by_place = {(lattice.tokens[i][0], lattice.tokens[j - 1][1]): s for s, (i, j) in enumerate(lattice.ends)}
            for start, kind, end in spans:
                if (start, end) in by_place:
                    wanted[by_place[start, end], KINDS.index(kind)] = 1.0
            if len(wanted):
                examples.append((lattice, wanted))
    weights = np.zeros((FEATURES, len(KINDS)))
    weights[0] = -4.0
    squares = np.full_like(weights, 1e-6)
    for _ in range(steps if examples else 0):
        gradient = -ridge * weights * len(examples) / 10
        for lattice, wanted in examples:
            gradient += lattice.features.T @ (wanted - lattice.marginals(weights)[0])
        squares += gradient**2
        weights = weights + 1.0 * gradient / np.sqrt(squares)
    return SpanModel(weights)


def train(docs: DataFrame, max_documents: int = 8000, max_places: int = 300, key: str = "doc_id", text: str = "text") -> SpanModel:
    """Fit on at most ``max_places`` places of at most ``max_documents`` documents, both chosen by hashes.

    Left out are places of 300 code points or more, which would outweigh the others, and those
    with long mixed runs of letters and digits, of which the patterns can't say what they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t[a:b] for t in (v.as_py() or "" for v in batch.column(0)) for a, b in places(t) if b - a < 300 and not MIXED.search(t, a, b)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["place"])

    chosen = docs.where(F.col(key).isNotNull()).select(key).distinct().orderBy(F.xxhash64(key), key).limit(max_documents)
    texts = docs.join(F.broadcast(chosen), key).select(F.col(text).cast("string"))
    found = texts.mapInArrow(cut, "place string").distinct().orderBy(F.xxhash64("place"), "place").limit(max_places)
    return fit([r.place for r in found.collect()])


def all_spans(text: str, model: SpanModel) -> list[dict]:
    """The patterns' spans and those that the model adds, by start and then by kind."""
    plain = pattern_spans(text)
    taken = sorted((start, end) for start, _, end in plain)
    added, first = [], 0
    for left, right in places(text):
        pieces, at = [], left  # what the patterns leave of this place
        while first < len(taken) and taken[first][1] <= left:
            first += 1
        for start, end in takewhile(lambda span: span[0] < right, map(taken.__getitem__, range(first, len(taken)))):
            if end > left:
                pieces.append((at, max(at, start)))
                at = max(at, end)
        for a, b in [*pieces, (at, right)]:
            if MARK.search(text, a, b):
                added += model.spans_between(text, a, b)
    both = [(s, KINDS.index(k), e, True) for s, k, e in plain] + [(s, KINDS.index(k), e, False) for s, k, e in added]
    return [{"kind": KINDS[k], "start": s, "end": e, "pattern": p} for s, k, e, p in sorted(both)]


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns (all, by default) in a struct ``row``, and ``spans``: kind, start, end, and whether a pattern found it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = docs.columns if keep is None else keep

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [all_spans(v.as_py() or "", shared.value) for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], ["row", "spans"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).cast("string").alias("text"))
    span = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"
    return rows.mapInArrow(marked, T.StructType([rows.schema["row"], T.StructField("spans", T._parse_datatype_string(span))]))
