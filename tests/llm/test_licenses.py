import re
import time

import pytest

from petledger.llm.licenses import BASE, find_licenses, rules, scan


def plain_base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


TEXTS = [
    None, "", " .", "Released under the MIT License.", "UNDER the\nMIT-License under the mit license", "Apache License, Version 2.0",
    "apache license version 20", "CC_BY__NC 4.0", "xcc by nc", "cc by nc cc by nc", "É under the mit licensé", "cc by ncé", "under the mit license2",
]


@pytest.mark.parametrize("text", TEXTS)
def test_base_phrases_equal_a_plain_search(text):
    assert scan(text)[:5] == plain_base(text)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
        ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc,cc-by-nc-sa"),
        ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
        ("They sat under the tree and licensed nothing.", ""),
    ],
)
def test_specific_rules_suppress_general_ones(text, labels):
    assert scan(text)[5] == labels


def test_rules_are_many_and_ordered():
    assert len(rules()) > 300
    assert [r.confidence for r in rules()] == sorted((r.confidence for r in rules()), reverse=True)


def test_scan_in_spark(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "a"), (3, TEXTS[3])], "doc_id long, text string").selectExpr("*", "1 labels")
    got = [tuple(r)[:6] for r in find_licenses(docs).collect()]
    assert sorted(map(str, got)) == sorted(str((i, *plain_base(t))) for i, t in [*enumerate(TEXTS), (None, "a"), (3, TEXTS[3])])
    assert find_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
        ("Redistribution and use in source and binary forms, with or without modification", "bsd"),
        ("See https://creativecommons.org/licenses/by-nc/4.0/.", "cc-by-nc"),
        ("Licensed under the Apache License v2.0", "apache-2"),
        ("Licensed under the GNU General Public License v3", "gpl-3"),
        ("Permission was granted, free of charge, to enter.", ""),
    ],
)
def test_license_texts_and_addresses_are_known(text, labels):
    assert scan(text)[5] == labels and (scan(text)[6] > 0) == bool(labels)


def test_many_statements_take_linear_time():
    text = '"license": "MIT" under the mit license, Apache-2.0.\n' * 8_000
    start = time.time()
    assert scan(text)[:5] == plain_base(text) and scan(text)[5] == "apache-2,mit"
    assert time.time() - start < 12
