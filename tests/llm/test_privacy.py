import math
import random
import re

import pytest

from trellis.llm.privacy import disclosing_terms, find_personal_data, redact

# All addresses and numbers here are made up for the test.


def luhn(digits):
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain(text):
    """The same entities by Python's own patterns."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, m.end(), "email"))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end(), "phone"))
    return [(s, e, k) for s, _, e, k in sorted(out)]


def texts():
    rng = random.Random(6)
    some = ["a.b@c.d", "x@y", "é1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111--1111", "+1 (555) 010-9999", "+12", "üü", "🎉", " ", "\n", "@", "a%", "000000000000", "0255.0.0.1", "9" * 45 + ".1.1.1"]
    out = ["".join(rng.choices(some, k=rng.randrange(1, 12))) for _ in range(400)]
    return [*out, "", "1 " * 20_000, "a" * 100_000, "a.b@" * 3_000 + "c.d", "a@b" + ".c" * 20_000, "x@y.z " * 2_000]


def test_entities_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())] + [(9999, None, "x")], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s["start"], s.end, s.kind) for s in r.spans if s.kind != "term"] for r in find_personal_data(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts())} | {9999: []}


def test_terms_that_give_entities_away(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=3))
    body = lambda n=200: " ".join(word() for _ in range(n))
    rows = [(i, f"{body()} Kontakt: user{i}@mail.example {body()}") for i in range(40)] + [(100 + i, body()) for i in range(40)]
    rows += [(200 + i, f"{body(5)} singular one@mail.example") for i in range(30)]
    # One text in many copies says no more than one of them.
    copied = f"{body(5)} repeated two@mail.example"
    rows += [(300 + i, copied) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.term for r in disclosing_terms(docs).collect()} == {"kontakt", "singular"}
    got = {r.doc_id: r.text for r in redact(docs).collect()}
    assert " [TERM]: [EMAIL] " in got[0] and len(got) == len(rows)
    assert got[100] == dict(rows)[100] and got[200].endswith(" [TERM] [EMAIL]") and got[300].endswith("repeated [EMAIL]")


def test_redaction_joins_overlaps_and_keeps_columns(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "ip +1.2.3.45678901 end", "c"), (3, "ip +1.2.3.45678901 end", "c"), (4, "é a@b.c", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    got = sorted((tuple(r) for r in redact(docs).collect()), key=repr)
    assert got == [(1, None, "a"), (2, "", "b"), (3, "ip [PHONE] end", "c"), (3, "ip [PHONE] end", "c"), (4, "é [EMAIL]", "d")]
    assert redact(docs.limit(0)).count() == 0


def test_strings_beside_a_disclosing_term_are_secrets(spark):
    # Made-up keys: the digits of powers in base 16.
    key = lambda n: f"{(n + 30) ** 31:x}"[:24] + "a1"
    texts = [f"some words and a token = \"{key(n)}\" then more of them number {n}" for n in range(9)]
    harmless = [f"see item {key(n + 50)} of list {word}" for n, word in enumerate(("red", "green", "blue", "grey"))]
    harmless += ["see the item of a list, some words and then more of them"] * 20
    docs = spark.createDataFrame([*enumerate([*texts, *harmless]), (None, texts[0])], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in find_personal_data(docs).collect()}
    for n in range(9):
        assert found[n] == [("term", "token"), ("secret", key(n))]
    assert found[None] == found[0]
    assert all(found[9 + n] == [] for n in range(len(harmless)))
    clean = {r.text for r in redact(docs).where("doc_id < 9").collect()}
    assert 'some words and a [TERM] = "[SECRET]" then more of them number 4' in clean


def test_disclosure_equals_a_plain_count(spark):
    texts = [f"so ring phone +1 (555) 010-{n:04d} now or walk." for n in range(20)] + ["ring me by phone or walk now"] * 3 + ["ring the bell now"] * 30
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words = [w for t in texts for w in re.findall("[a-z]{3,}", t)]
    beside = [w for t in texts if "+1" in t for w in ("ring", "phone", "now", "walk")]
    usual = len(beside) / len(words)
    expected = {}
    for word in set(beside):
        share = min(1.0, beside.count(word) / words.count(word))
        expected[word] = 1 - math.log(share) / math.log(usual)
    got = {r.term: r.disclosure for r in disclosing_terms(docs, limit=-10.0).where("kind = 'phone'").collect()}
    assert got == {w: pytest.approx(d) for w, d in expected.items()}
