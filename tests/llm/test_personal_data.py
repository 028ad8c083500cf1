"""Personal data finder against a plain search. All addresses and numbers are made up for these tests."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import personal_data


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
]

TEXTS = [
    None, "", "a@b.com_x@y.org a@b@c.de, 1.2.3.4.5.6.7.8 and 300.1.1.1 or 0001.02.3.255", "😀 é x@y.de\n4111-1111-1111-1111 4111 1111 1111 1112",
    "4111 1111 1111 1111 4111 1111 1111 1111", "+1 (469) 555-3334 +1+12345678901 +123", "a@b a.b@c. @x.y", "q@w.de " * 3000, "9" * 30000, "x@" + "a." * 30000 + "com",
]


def find(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("email", F.lit("a column of the table"))
    rows = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    return [[(s.name, s.start, s.end) for s in row.spans] for row in rows]


def test_certain_kinds_equal_a_plain_search(spark):
    for text, spans in zip(TEXTS, find(spark, TEXTS), strict=True):
        wanted = [(m.start(), order, name, m.end()) for order, (name, pattern, valid) in enumerate(PLAIN)
                  for m in re.finditer(pattern, text or "") if valid(m[0])]
        assert spans == [(name, start, end) for start, _, name, end in sorted(wanted)]


@pytest.mark.parametrize("text, kinds", [
    ("to GB82 WEST 1234 5698 7654 32", ["iban"]),
    ("to GB83 WEST 1234 5698 7654 32", []),
    ("call (212) 555-0199", ["local_phone"]),
    ("part (212) 555-0199", []),
])
def test_checksums_and_nearby_words_decide_on_further_kinds(spark, text, kinds):
    assert [name for name, _, _ in find(spark, [text])[0]] == kinds
