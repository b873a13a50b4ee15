"""License statements in texts, by ordered signature rules.

Three base phrases always count. Beyond them, every way of naming a license is
combined with every way of granting one into a rule: a regular expression over
the text's words. Licenses are also known by sentences of their own text, by
the headers they ask for and by their web addresses. A rule is tried only on texts that hold its keyword. Where
detections overlap, the more specific rule wins: one that lies within a
detection of higher priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from petledger.llm.text import read_table

#: Phrase -> label; they count wherever their words stand in a row.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label -> the ways to name the license, as expressions over lower-case words.
NAMES = {
    "mit": ["mit", "mit expat", "expat"],
    "apache-2": ["apache(?: software)?(?: license)?(?: version | v ?| )2(?: 0)?", "apache 2(?: 0)?"],
    "apache-1.1": ["apache(?: software)?(?: license)?(?: version | v ?| )1 1"],
    "gpl-2": ["gnu general public license(?: version | v ?| )2(?: 0)?", "gpl ?v? ?2(?: 0)?"],
    "gpl-3": ["gnu general public license(?: version | v ?| )3(?: 0)?", "gpl ?v? ?3(?: 0)?"],
    "gpl": ["gnu general public license", "gpl"],
    "lgpl-2.1": ["gnu lesser general public license(?: version | v ?| )2 1", "lgpl ?v? ?2 1"],
    "lgpl-3": ["gnu lesser general public license(?: version | v ?| )3(?: 0)?", "lgpl ?v? ?3(?: 0)?"],
    "agpl-3": ["gnu affero general public license(?: version | v ?| )3(?: 0)?", "agpl ?v? ?3(?: 0)?"],
    "fdl": ["gnu free documentation license", "gfdl"],
    "bsd-2-clause": ["bsd 2 clause", "simplified bsd", "freebsd"],
    "bsd-3-clause": ["bsd 3 clause", "new bsd", "modified bsd", "revised bsd"],
    "bsd": ["bsd", "bsd style"],
    "isc": ["isc", "internet systems consortium"],
    "mpl-2": ["mozilla public license(?: version | v ?| )2(?: 0)?", "mpl ?v? ?2(?: 0)?"],
    "mpl-1.1": ["mozilla public license(?: version | v ?| )1 1", "mpl ?v? ?1 1"],
    "epl-2": ["eclipse public license(?: version | v ?| )2(?: 0)?", "epl ?v? ?2(?: 0)?"],
    "epl-1": ["eclipse public license(?: version | v ?| )1(?: 0)?", "epl ?v? ?1(?: 0)?"],
    "cddl": ["common development and distribution license", "cddl"],
    "artistic-2": ["artistic license(?: version | v ?| )2(?: 0)?", "perl artistic"],
    "zlib": ["zlib", "zlib libpng"],
    "boost": ["boost software", "bsl 1 0"],
    "unlicense": ["unlicense"],
    "wtfpl": ["wtfpl", "do what the fuck you want to public license"],
    "cc0": ["cc0(?: 1 0)?", "cc zero", "creative commons zero"],
    "cc-by-nc-nd": ["cc by nc nd(?: \\d \\d)?", "creative commons attribution non ?commercial no ?deriv\\w+(?: \\d \\d)?"],
    "cc-by-nc-sa": ["cc by nc sa(?: \\d \\d)?", "creative commons attribution non ?commercial share ?alike(?: \\d \\d)?"],
    "cc-by-nc": ["cc by nc(?: \\d \\d)?", "creative commons attribution non ?commercial(?: \\d \\d)?"],
    "cc-by-nd": ["cc by nd(?: \\d \\d)?", "creative commons attribution no ?deriv\\w+(?: \\d \\d)?"],
    "cc-by-sa": ["cc by sa(?: \\d \\d)?", "creative commons attribution share ?alike(?: \\d \\d)?"],
    "cc-by": ["cc by(?: \\d \\d)?", "creative commons attribution(?: \\d \\d)?"],
    "odbl": ["open database license", "odbl"],
    "ofl": ["sil open font license", "ofl 1 1"],
    "ms-pl": ["microsoft public license", "ms pl"],
}

#: Ways to grant a license, most specific first: the expression around its name, a keyword in it, its confidence.
GRANTS = [
    ("spdx license identifier {}", "spdx", 1.0),
    ("(?:re|sub)?licen[sc]ed (?:to you )?under (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?", "under", 0.95),
    ("(?:released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?", "under", 0.9),
    ("under the terms (?:and conditions )?of (?:the )?{}(?: licen[sc]e)?", "under", 0.9),
    ("subject to (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)", "subject", 0.8),
    ("licen[sc]e {}", "licen", 0.7),
    ("(?:the )?{} licen[sc]e", "licen", 0.6),
]

#: Statements that name no license text of their own.
OTHERS = [
    ("(?:dedicated to|in|into) the public domain", "public domain", "public-domain", 0.7),
    ("all rights reserved", "rights reserved", "all-rights-reserved", 0.6),
]

_GNU = "general public license as published by the free software foundation (?:either )?version"
_CC = "creativecommons org licen[sc]es"
#: Sentences of license texts and headers, titles and web addresses: expression, keyword, label, confidence. Of equal confidence, the more specific one comes first.
SIGNATURES = [
    ("permission is hereby granted free of charge to any person or organization obtaining a copy", "permission is hereby", "boost", 0.95),
    ("permission is hereby granted free of charge", "permission is hereby", "mit", 0.9),
    ("permission to use copy modify and (?:or )?distribute this software for any purpose", "permission to use", "isc", 0.9),
    ("neither the name of (?:\\S+ ){1,20}?(?:nor the names of its|contributors|may be used)", "neither the name", "bsd-3-clause", 0.9),
    ("redistribution and use in source and binary forms", "redistribution and use", "bsd", 0.85),
    (f"gnu affero {_GNU} 3", "free software foundation", "agpl-3", 0.95),
    (f"gnu lesser {_GNU} 3", "free software foundation", "lgpl-3", 0.95),
    (f"gnu lesser {_GNU} 2 1", "free software foundation", "lgpl-2.1", 0.95),
    (f"gnu {_GNU} 3", "free software foundation", "gpl-3", 0.95),
    (f"gnu {_GNU} 2", "free software foundation", "gpl-2", 0.95),
    ("gnu affero general public license(?: version | v ?| )3", "gnu affero", "agpl-3", 0.8),
    ("gnu lesser general public license(?: version | v ?| )3", "gnu lesser", "lgpl-3", 0.8),
    ("gnu lesser general public license(?: version | v ?| )2 1", "gnu lesser", "lgpl-2.1", 0.8),
    ("gnu general public license(?: version | v ?| )3", "gnu general", "gpl-3", 0.8),
    ("gnu general public license(?: version | v ?| )2", "gnu general", "gpl-2", 0.8),
    ("apache license(?: version | v ?| )2(?: 0)?", "apache license", "apache-2", 0.8),
    ("subject to the terms of the mozilla public license(?: version | v ?| )2(?: 0)?", "mozilla public", "mpl-2", 0.95),
    ("subject to the (?:terms of the )?mozilla public license(?: version | v ?| )1 1", "mozilla public", "mpl-1.1", 0.95),
    ("this is free and unencumbered software released into the public domain", "free and unencumbered", "unlicense", 0.95),
    ("altered source versions must be plainly marked as such", "altered source versions", "zlib", 0.9),
    ("you just do what the fuck you want to", "you just do what", "wtfpl", 0.9),
    *[(f"{_CC} {x.replace('-', ' ')}(?: \\d \\d)?", "creativecommons org", f"cc-{x}", 0.95) for x in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")],
    ("creativecommons org publicdomain zero(?: 1 0)?", "creativecommons org", "cc0", 0.95),
    ("creativecommons org publicdomain mark(?: 1 0)?", "creativecommons org", "public-domain", 0.9),
    ("apache org licenses license 2 0", "apache org", "apache-2", 0.95),
    ("gnu org licenses (?:old licenses )?agpl(?: 3 0)?", "gnu org", "agpl-3", 0.95),
    ("gnu org licenses (?:old licenses )?lgpl 2 1", "gnu org", "lgpl-2.1", 0.95),
    ("gnu org licenses lgpl 3 0", "gnu org", "lgpl-3", 0.95),
    ("gnu org licenses (?:old licenses )?gpl 2 0", "gnu org", "gpl-2", 0.95),
    ("gnu org licenses gpl 3 0", "gnu org", "gpl-3", 0.95),
    ("gnu org licenses fdl(?: 1 \\d)?", "gnu org", "fdl", 0.95),
    ("mozilla org (?:en us )?mpl 2 0", "mozilla org", "mpl-2", 0.95),
    ("mozilla org (?:en us )?mpl 1 1", "mozilla org", "mpl-1.1", 0.95),
    ("eclipse org legal epl (?:v20|2 0)", "eclipse org", "epl-2", 0.95),
    ("eclipse org legal epl v10", "eclipse org", "epl-1", 0.95),
    ("boost org license 1 0", "boost org", "boost", 0.95),
    ("opendatacommons org licenses odbl", "opendatacommons org", "odbl", 0.95),
    ("scripts sil org ofl", "sil org", "ofl", 0.95),
    ("unlicense org", "unlicense org", "unlicense", 0.9),
    *[
        (f"opensource org licenses? {x}", "opensource org", label, 0.95)
        for x, label in (("mit", "mit"), ("isc", "isc"), ("zlib", "zlib"), ("apache 2 0", "apache-2"), ("bsd 2 clause", "bsd-2-clause"), ("bsd 3 clause", "bsd-3-clause"))
    ],
]

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: ASCII capitals to lower case, other ASCII characters that are no letters or digits to spaces.
_TO_WORDS = bytes(c if (b < 128 and chr(c).isalnum()) or b > 127 else 32 for b, c in enumerate(_LOWER))


class Rule(NamedTuple):
    keyword: str
    pattern: re.Pattern[str]
    label: str
    confidence: float


@cache
def rules() -> list[Rule]:
    """All rules, by falling priority: the surer grant, then the name listed first."""
    made = [
        (confidence, Rule(keyword, re.compile(f"(?<= ){grant.format(f'(?:{name})')}(?= )"), label, confidence))
        for grant, keyword, confidence in GRANTS
        for label, names in NAMES.items()
        for name in names
    ]
    made += [(c, Rule(keyword, re.compile(f"(?<= ){x}(?= )"), label, c)) for x, keyword, label, c in SIGNATURES + OTHERS]
    return [rule for _, rule in sorted(made, key=lambda x: -x[0])]


def words_of(text: str | None) -> bytes:
    """The text's lower-case words, each with a space on either side."""
    found = (text or "").encode().translate(_TO_WORDS).split()
    return b" %b " % b" ".join(found) if found else b" "


#: A text without any of these has no license statement.
_HINTS = tuple(
    {b"licen", b" cc ", b"spdx", b"public domain", b"under ", b"rights reserved", b"subject to"} | {x[1].encode() for x in SIGNATURES}
)


class Detection(NamedTuple):
    first: int
    last: int
    label: str
    confidence: float


def detect(joined: str) -> list[Detection]:
    """Detections that no more specific one contains, as places in the joined words."""
    kept: list[Detection] = []
    # Starts of the kept detections, ascending, and the furthest end of any that starts there or before.
    starts: list[int] = []
    ends: list[int] = []
    for rule in rules():
        if rule.keyword in joined:
            # Matches of one rule do not overlap, so only those of earlier rules can contain one.
            new = []
            for match in rule.pattern.finditer(joined):
                at = bisect_right(starts, match.start()) - 1
                if at < 0 or ends[at] < match.end():
                    new.append(Detection(match.start(), match.end(), rule.label, rule.confidence))
            if new:
                kept += new
                spans = sorted((x.first, x.last) for x in kept)
                starts, ends = [first for first, _ in spans], list(accumulate((last for _, last in spans), max))
    return kept


def _base_places(read: str) -> list[tuple[int, str]]:
    """The word at which each base phrase starts, with its label."""
    places = []
    for phrase, label in BASE.items():
        word = at = 0
        for match in re.finditer(f" (?={phrase} )", read):
            word, at = word + read.count(" ", at, match.start()), match.start()
            places.append((word, label))
    return places


def scan(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of a text."""
    joined = words_of(text)
    n_words = joined.count(b" ") - 1
    if not any(x in joined for x in _HINTS):
        return n_words, 0, None, None, "", "", 0.0
    read = joined.decode()
    base = _base_places(read)
    found = detect(read)
    labels = {label for _, label in base}
    places = [place for place, _ in base]
    score = max([1.0 if base else 0.0, *(x.confidence for x in found)])
    return (
        n_words, len(base), min(places, default=None), max(places, default=None),
        ",".join(sorted(labels)), ",".join(sorted(labels | {x.label for x in found})), score,
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for each row of ``docs``.

    ``first_word`` and ``last_word`` are the smallest and largest word number
    at which a base phrase starts, null without one. ``score`` is the surest
    detection's confidence, 0 without any. Null texts count as empty. Rows are
    scanned one by one: repeated rows get equal results, an empty table none.
    """
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan(x) for x in batch["text"]], columns=columns).astype({"first_word": "Int64", "last_word": "Int64"})
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield found

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(scanned, schema)


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license statements of every document."""
    return find_licenses(read_table(spark, folder, "documents"))
