import re

from tripmart.llm.pii import find_personal_data

# All addresses and numbers are made up for the tests.
CARD = "4111 1111 1111 1111"
TEXTS = [
    "mail a.b+c@example.co.uk, then x@y.z@w.com and a@b.c_d@e.fr.",
    f"é😀 card {CARD} or 4111-1111-1111-1112 and 79927398713, ip 10.0.0.255 not 1.2.3.256 1.2.3.4.5.6.7.8",
    "call +44 (0)20 7946 0958 now, +1 22, ++49-30-1234567-- end",
    "IBAN DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00",
    "phone: 555 010 9999 but order 555 010 9999",
    "000000000000001.002.003.004 1.2.3.99999999999999999999",
    "card 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1",
    "card 4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1",
    None,
    "",
    "9" * 30000 + " " + "a" * 30000 + "@b",
    " ".join(f"u{i}@example.com" for i in range(1500)),
]


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def digits(s):
    return re.sub("[^0-9]", "", s)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
}


def expected(text):
    if len(text or "") > 50000:
        return []
    spans = []
    for rank, (kind, (pattern, good)) in enumerate(BASE.items()):
        spans += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "") if good(m[0])]
    return [(kind, a, b) for a, _, kind, b in sorted(spans)]


def test_pattern_kinds_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.pii] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [s for s in rows[i] if s[0] in BASE] == expected(text), text and text[:80]
    assert [s for s in rows[3] if s[0] == "iban"] == [("iban", 5, 32)]
    assert [s for s in rows[4] if s[0] == "local_phone"] == [("local_phone", 7, 19)]


def test_account_numbers_end_at_their_country_length(spark):
    accounts = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = ["", " Please pay", " THANKS", " 12345", " 7", ", A", " " + accounts[0]]
    cases = [(f"é {before}{account}", account, after) for account in accounts for before in ("", "Pay ", "BE12 ") for after in ("", " Please pay", " THANKS", " 12345", " 7", ", A", f" {accounts[0]}")]
    docs = spark.createDataFrame([(i, start + after) for i, (start, _, after) in enumerate(cases)], "doc_id long, text string")
    rows = {r.doc_id: [(s.start, s.end) for s in r.pii if s.kind == "iban"] for r in find_personal_data(docs).collect()}
    for i, (start, account, after) in enumerate(cases):
        second = [(len(start) + 1, len(start + after))] if accounts[0] in after else []
        assert rows[i] == [(len(start) - len(account), len(start)), *second], start + after
    wrong = spark.createDataFrame([("DE893704004405320130001",), ("XDE89370400440532013000",), ("DE8937040044053201300 Please",)], "text string")
    assert not [s for r in find_personal_data(wrong).collect() for s in r.pii if s.kind == "iban"]


def test_empty_table_and_clashing_column(spark):
    docs = spark.createDataFrame([("x@y.zz", 1)], "text string, pii long")
    assert [len(r.pii) for r in find_personal_data(docs).collect()] == [1]
    assert find_personal_data(docs.limit(0)).collect() == []
