"""Personal data. All addresses, numbers and texts are made up for the tests."""

import re

import numpy as np

from flowlane.llm.personal_data import KINDS, PIECE, Lattice, all_spans, find_personal_data, fit, passes_luhn, pattern_spans, places

CARD = "4041894974608795"
SAMPLE = [
    f"{before} {value} {after}" for before, after in (("the", "and so on"), ("call", "now"), ("with", "there"))
    for value in ("+1 (269) 555-3296", "+1 (383) 555-6083", CARD, "ann.42@mail8.example.com", "44.161.181.40", "under CC BY 4.0.", "version 3.", "in 1999 or 2001")
]


def test_patterns():
    text = f"a.b@c-d.e.f_x 1.2.3.4.5 256.1.1.1 {CARD} {CARD[:-1]}6 +49 (0) 30-1234567 +1234 a@b x@y.zé 4041 8949 7460 8795"
    got = [(k, text[s:e]) for s, k, e in pattern_spans(text)]
    assert got == [("email", "a.b@c-d.e.f"), ("ip", "1.2.3.4"), ("phone", "+49 (0) 30-1234567"), ("email", "x@y.z"), ("card", "4041 8949 7460 8795")]
    assert pattern_spans("a" * 300_000 + " x@y.z") == [(300_001, "email", 300_006)]
    assert pattern_spans("") == [] and pattern_spans("1" * 20_000 + ".1.1.1") == []


def test_the_random_field_adds_what_patterns_miss(spark):
    model = fit(SAMPLE * 5)
    texts = ["é ring (269) 555-7711 soon", "pay 4041.8949.7460.8795 now", "nothing here", None, "", "in 2024 or 2025, 12 of 30", "x 7 " * 20_000, f"{CARD}, " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: [(s.kind, texts[r.row.doc_id][s.start : s.end], s.pattern) for s in r.spans] for r in find_personal_data(docs, model).collect()}
    assert got[0] == [("phone", "(269) 555-7711", False)]
    assert got[1] == [("card", "4041.8949.7460.8795", False)]
    assert got[2] == got[3] == got[4] == got[5] == got[6] == []
    assert [k for k, _, _ in got[7]] == ["card"] * 3
    assert find_personal_data(docs.limit(0), model).collect() == []


def made_up_places(count, seed=4):
    """Texts with (kind, span) in forms that no pattern knows, or with numbers that are nobody's."""
    rng = np.random.default_rng(seed)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *values: str(rng.choice(values))
    for i in range(count):
        before, after = pick("the river", "und dann", "see also", "a green"), pick("and so on", "there", ", then", "mit dem")
        host, octets = f"{pick('mail', 'post', 'web')}{digits(1)}.example.{pick('org', 'net')}", [str(x) for x in rng.integers(1, 255, 4)]
        card = next(c for c in iter(lambda: "4" + digits(15), None) if passes_luhn(c))
        word, number = pick("token", "password", "key"), f"{rng.integers(200, 999)}"
        kind, span = [
            ("email", f"{pick('ben', 'cleo')}.{digits(2)} [at] {host.replace('.', ' [dot] ')}"), ("email", f"{pick('ben', 'cleo')}_{digits(2)} @ {host}"),
            ("ip", "[.]".join(octets)), ("phone", f"({number}) 555-{digits(4)}"), ("phone", f"{number}.555.{digits(4)}"),
            ("card", ".".join(card[j : j + 4] for j in range(0, 16, 4))), ("secret", rng.bytes(20).hex()),
            (None, f"version {digits(1)}.{digits(1)} of {digits(4)}"), (None, card[:-1] + str((int(card[-1]) + 3) % 10)), (None, f"commit {rng.bytes(20).hex()}"),
        ][i % 10]
        yield f'{before} {word} = "{span}" {after}' if kind == "secret" else f"{before} {span} {after}", {(kind, span)} if kind else set()


def test_held_out_forms_are_found_precisely():
    model, right, found, wanted = fit(SAMPLE * 5), 0, 0, 0
    for text, spans in made_up_places(600):
        got = {(s["kind"], text[s["start"] : s["end"]]) for s in all_spans(text, model) if not s["pattern"]}
        right, found, wanted = right + len(got & spans), found + len(got), wanted + len(spans)
    assert right >= 0.9 * found and right >= 0.9 * wanted, (right, found, wanted)


def test_long_places_are_read_in_pieces():
    model, phone = fit(SAMPLE * 5), "(269) 555-7711"
    unit = "7 12 x 31 " * 19 + f"call {phone} now "
    text = unit * (5 * PIECE // len(unit))
    assert len(places(text)) == 1
    assert [text[s["start"] : s["end"]] for s in all_spans(text, model)] == [phone] * text.count(phone)
    assert all_spans("1" * 100_000, model) == []


def brute_pattern_spans(text):
    """The kinds' definitions as plain expressions."""
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for number, (kind, pattern) in enumerate(kinds.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                yield m.start(), number, kind, m.end()


def test_pattern_spans_equal_the_plain_expressions():
    rng = np.random.default_rng(9)
    parts = ["1", "25", "4041", "+", "-", ".", " ", "@", "a", "x.org", CARD, "(", ")", "10.0.0.1", "+1 269 555 7711", "b%c@d"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, 12))
        assert pattern_spans(text) == [(s, k, e) for s, _, k, e in sorted(brute_pattern_spans(text))], text


def test_marginals_and_best_spans_equal_all_segmentations_listed():
    lattice = Lattice("a 12 b@c 3456 7")
    weights = np.random.default_rng(1).normal(size=(lattice.features.shape[1], len(KINDS)))
    scores, n = lattice.features @ weights, len(lattice.tokens)
    by_start = {}
    for s, (i, j) in enumerate(lattice.ends):
        by_start.setdefault(i, []).append((s, j))

    def segmentations(at):
        if at == n:
            yield 0.0, ()
            return
        for total, rest in segmentations(at + 1):
            yield total, rest
        for s, j in by_start.get(at, ()):
            for total, rest in segmentations(j):
                for k in range(len(KINDS)):
                    yield total + scores[s, k], ((s, k), *rest)

    listed = list(segmentations(0))
    probability, log_sum = lattice.marginals(weights)
    assert np.isclose(log_sum, np.log(sum(np.exp(t) for t, _ in listed)))
    s = len(scores) // 2
    assert np.isclose(probability[s, 1], sum(np.exp(t - log_sum) for t, spans in listed if (s, 1) in spans))
    assert np.isclose(sum(scores[s, k] for s, k in lattice.best(weights)), max(listed)[0])


def test_places_cover_every_digit():
    text = "x" * 500 + "1" + " y" * 100 + "2 3@" + "z" * 90
    found = places(text)
    assert all(any(a <= m.start() < b for a, b in found) for m in re.finditer(r"[0-9@]", text))
