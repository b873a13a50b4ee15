import re

from pyspark.sql import functions as F

from petledger.llm.private_data import FORMATS, find_private_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for k, kind in enumerate(PLAIN):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), k, m.end()))
    return sorted(out)


# Invented addresses and numbers.
TEXTS = [
    None, "", "é", "é a@b.c_d@e.f x@y..z @a.b a@b a.b@c-d.e.", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.4 1.2.3 10.0.0.255.",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111 41111  11111111111", "call +1 (017) 555-7713. or +49 30 1234567-- +1",
    "+4111 1111 1111 1111 +1 2", "x" * 5000 + "@" + "a." * 3000, "9" * 4000, "é" * 70 + "a@b.cc\n1.1.1.1",
]


def test_formats_equal_a_plain_search(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("x"))
    got = find_private_data(docs).collect()
    found = [(r["doc_id"], [(x["start"], x["kind"], x["end"]) for x in r["spans"] if x["kind"] < len(FORMATS)]) for r in got]
    assert sorted(map(str, found)) == sorted(str((i, plain(t))) for i, t in rows)
    assert find_private_data(docs.limit(0)).count() == 0


def test_contexts_find_identifiers_without_a_format(spark):
    seeds = [f"text {i} my contact is user{i}@example.com today" for i in range(8)]
    docs = spark.createDataFrame(
        [*enumerate([*seeds, "here my contact is AB-1234567 ok", "the part has 1234567 pieces", None])], "doc_id long, text string"
    )
    docs = docs.withColumn("spans", F.lit("own")).withColumn("tokens", F.lit(7))
    redacted = redact(docs)
    assert redacted.columns == docs.columns
    rows = redacted.collect()
    assert {(r["spans"], r["tokens"]) for r in rows} == {("own", 7)}
    left = {r["doc_id"]: r["text"] for r in rows}
    assert left[0] == "text 0 my contact is [email] today"
    assert left[8] == "here my contact is [identifier] ok"
    assert left[9] == "the part has 1234567 pieces" and left[10] is None


def test_listed_and_short_identifiers_are_found(spark):
    # Invented addresses and identifiers.
    seeds = [f"text {i} my contact is user{i}@example.com today" for i in range(12)]
    more = ["my contact is AB-1234567, CD-2345678", "my contact is x@example.org, EF-3456789", "my contact is jdoe7", "the part has 12 pieces"]
    docs = spark.createDataFrame([*enumerate([*seeds, *more])], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert left[12] == "my contact is [identifier], [identifier]"
    assert left[13] == "my contact is [email], [identifier]"
    assert left[14] == "my contact is [identifier]" and left[15] == "the part has 12 pieces"
