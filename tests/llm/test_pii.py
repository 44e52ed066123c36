"""Personal data against Python's own regular expressions; all numbers and names are made up."""

from __future__ import annotations

import re

from emberlens.llm.pii import mask_personal_data, personal_data

TEXTS = [
    None, "", "nothing here", "write to a.b@mail.example.com, or é x@y.org! a@b.c_d@e.f and a@b",
    "1.2.3.4 and 999.1.1.1 and 10.0.0.256 and 1.2.3.4.5.6.7.8 007.08.09.001 1.2.3.",
    "card 4539 1488 0343 6467, 4539148803436468 and 6011-0009-9013-9424 4539148803436467000012345",
    "+1 (743) 555-3824 é +49.30.1234567 +1 2 +123456789012345678 + 1 +1 743 ",
    "日本 a@b.co\n+1 (743) 555-3824\t1.2.3.4", "9" * 20000, "1." * 9000, "a." * 9000 + "@", "<|x|> \\ [EMAIL]",
    "GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "my ssn is 078-05-1120 but 078-05-1121",
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" hash 24be64439e3e49cf46b2d7c90f3602a3d0b907ff',
]


def luhn(digits: str) -> bool:
    values = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def base_spans(text: str) -> list[tuple]:
    def digits(m): return re.sub("[^0-9]", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, valid in rules for m in re.finditer(pattern, text) if valid(m)]


def test_base_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    base = ("email", "ip", "card", "phone")
    for row in personal_data(docs).collect():
        text = TEXTS[row.doc_id] or ""
        spans = [(s.kind, s.start, s.end) for s in row.spans]
        assert [s for s in spans if s[0] in base] == base_spans(text), text


def test_checksums_and_context_decide_further_kinds(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, TEXTS[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in personal_data(docs).where("doc_id >= 12").collect()}
    assert found[12] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[13] == [("national_id", "078-05-1120")]
    assert found[14] == [("secret", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff")]


def test_ibans_end_where_their_country_says(spark):
    # Published sample numbers in sentences made up for the test.
    numbers = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES9121000418450200051332", "CZ65 0800 0000 1920 0014 5399",
               "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    texts = [f"{before}{n}{after}" for n in numbers for before, after in (("", " BIC BKAUATWW"), ("ID07 ", " 12"), ("é ", "."))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "iban"] for r in personal_data(docs).collect()}
    assert found == {i: [numbers[i // 3]] for i in range(len(texts))}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[0] == "[IBAN] BIC BKAUATWW"


def test_masking_replaces_spans_and_keeps_the_rest(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[7] == "日本 [EMAIL]\n[PHONE]\t[IP]"
    assert [masked[i] for i in (0, 1, 2, 11)] == [None, "", "nothing here", TEXTS[11]]


def test_many_matches_in_one_text(spark):
    text = " ".join(f"10.{i // 250}.{i % 250}.7 a{i}@b.org" for i in range(3000))
    row = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.kind, s.start, s.end) for s in row.spans] == base_spans(text)
    masked = mask_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
    assert masked == " ".join(["[IP] [EMAIL]"] * 3000)
