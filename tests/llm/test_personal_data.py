"""Personal data against Python's regular expressions, and identifiers learned from context."""

import hashlib
import re

from tripstar.llm.personal_data import document_personal_data, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def expected(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(k, m[0])]


# invented for the test; no real person, address or number
TEXTS = [
    None,
    "",
    "a@b.c_d@e.f.g, .x%+@y-z.com. @no.user, user@nodot; é@b.cd ü.ö@a.b",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004 1.2.3 12.34.56.78",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 12 4111  1111 000000000000000000",
    "😀 +1 (017) 555-7713 and +49 30 1234567. +1 2 +123456789012345678 ++44.20.7946.0958)",
    "a" * 3_000 + " " + "7" * 3_000 + " " + "1 " * 3_000 + "1." * 2_000,
    "x@y.zz x@y.zz",
]


def test_spans_of_known_formats(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, row int")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id]
        assert sorted(f"{s.kind}:{s.start}:{s.end}" for s in r.base) == sorted(expected(text))
        assert all(text[s.start : s.end] == s.value for s in r.found)
    assert find_personal_data(docs.limit(0)).collect() == []


def test_long_runs_take_linear_time(spark):
    runs = " ".join(c * 100_000 for c in ("a", "7", "1 ", "a7", "1.x", "+"))
    row = find_personal_data(spark.createDataFrame([(1, runs)], "doc_id int, text string")).first()
    assert row.base == []


def test_contexts_lead_to_unknown_identifiers(spark):
    # made-up records: "contact:" introduces addresses, and once a membership number
    known = [f"words here contact: user{i}@mail.example and 77{i}00 things of the day" for i in range(12)]
    other = ["my contact: QX-88412-Z please", "of 123456 things", "the contact was brief"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(known + other)), "doc_id int, text string")).collect()
    assert {r.doc_id: [s.value for s in r.found if s.kind == "context"] for r in rows if len(r.found) > len(r.base)} == {12: ["QX-88412-Z"]}


def test_found_identifiers_lead_to_further_contexts(spark):
    # made-up records: "contact:" introduces addresses and member numbers, "member" only numbers
    texts = [f"contact: user{i}@mail.example" for i in range(6)] + [f"contact: QX-8841{i}-Z" for i in range(30)]
    texts += [f"for member QX-8841{i}-Z today" for i in range(6)] + ["for member QX-99999-Z today", "for 123456 days"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id for r in rows if len(r.found) > len(r.base)} == set(range(6, 43))


def test_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = document_personal_data(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        base = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s.startswith(k) for s in base) for k in PATTERNS)
