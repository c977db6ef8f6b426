"""License detection with ordered signature rules.

A rule is a regular expression over the lower-case words of a text, with a
keyword that must occur before the expression is tried. Rules of higher
priority win: a detection that lies within a stronger one is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame

from papertrail.llm.texts import annotate, reaches, words

# Short names that stand for a license wherever their words occur.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# SPDX identifiers and the names that license texts and notices use.
NAMES = {
    "0bsd": "bsd zero clause license",
    "afl-3.0": "academic free license(?: version)?(?: v)? 3 0",
    "agpl-3.0": "gnu affero general public license(?: version)? (?:v3|3)",
    "apache-1.0": "apache(?: software)? license(?: version)? 1 0",
    "apache-1.1": "apache(?: software)? license(?: version)? 1 1",
    "apache-2.0": "apache(?: software)? license(?: version)?(?: v)? (?:2 0|v2 0|v2)",
    "artistic-1.0": "artistic license(?: version)? 1 0",
    "artistic-2.0": "artistic license(?: version)? 2 0",
    "blueoak-1.0.0": "blue oak model license(?: version)? 1 0 0",
    "bsd-1-clause": "bsd 1 clause license",
    "bsd-2-clause": "(?:simplified bsd|freebsd|bsd 2 clause) license",
    "bsd-3-clause": "(?:new bsd|modified bsd|revised bsd|bsd 3 clause) license",
    "bsd-4-clause": "(?:original bsd|bsd 4 clause) license",
    "bsl-1.0": "boost software license(?: version)? 1 0",
    "busl-1.1": "business source license(?: version)? 1 1",
    "cc-by-1.0": "(?:cc by|creative commons attribution) 1 0",
    "cc-by-2.0": "(?:cc by|creative commons attribution) 2 0",
    "cc-by-2.5": "(?:cc by|creative commons attribution) 2 5",
    "cc-by-3.0": "(?:cc by|creative commons attribution) 3 0",
    "cc-by-4.0": "(?:cc by|creative commons attribution) 4 0",
    "cc-by-nc-3.0": "(?:cc by nc|creative commons attribution non ?commercial) 3 0",
    "cc-by-nc-4.0": "(?:cc by nc|creative commons attribution non ?commercial) 4 0",
    "cc-by-nc-nd-4.0": "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s) 4 0",
    "cc-by-nc-sa-4.0": "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0",
    "cc-by-nd-4.0": "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s) 4 0",
    "cc-by-sa-3.0": "(?:cc by sa|creative commons attribution share ?alike) 3 0",
    "cc-by-sa-4.0": "(?:cc by sa|creative commons attribution share ?alike) 4 0",
    "cc0-1.0": "(?:cc0|creative commons zero)(?: universal)?(?: license)?(?: v1 0| 1 0)",
    "cddl-1.0": "common development and distribution license(?: version)? 1 0",
    "cddl-1.1": "common development and distribution license(?: version)? 1 1",
    "cecill-2.1": "cecill free software license(?: agreement)?(?: version)? (?:v2 1|2 1)",
    "cpl-1.0": "common public license(?: version)? 1 0",
    "ecl-2.0": "educational community license(?: version)? 2 0",
    "epl-1.0": "eclipse public license(?: version)?(?: v)? 1 0",
    "epl-2.0": "eclipse public license(?: version)?(?: v)? 2 0",
    "eupl-1.1": "european union public licen[cs]e(?: version)? 1 1",
    "eupl-1.2": "european union public licen[cs]e(?: version)? 1 2",
    "gfdl-1.2": "gnu free documentation license(?: version)? 1 2",
    "gfdl-1.3": "gnu free documentation license(?: version)? 1 3",
    "gpl-1.0": "gnu general public license(?: version)? (?:v1|1)",
    "gpl-2.0": "gnu general public license(?: version)? (?:v2|2)",
    "gpl-3.0": "gnu general public license(?: version)? (?:v3|3)",
    "isc": "isc license",
    "lgpl-2.0": "gnu (?:library|lesser) general public license(?: version)? (?:v2|2)(?: 0)?(?! 1)",
    "lgpl-2.1": "gnu lesser general public license(?: version)? (?:v2|2) 1",
    "lgpl-3.0": "gnu lesser general public license(?: version)? (?:v3|3)",
    "libpng-2.0": "png reference library license(?: version)? 2",
    "lppl-1.3c": "latex project public license(?: version)? 1 3c?",
    "mit": "(?:mit|expat) license",
    "mit-0": "mit no attribution license",
    "mpl-1.0": "mozilla public license(?: version)?(?: v)? 1 0",
    "mpl-1.1": "mozilla public license(?: version)?(?: v)? 1 1",
    "mpl-2.0": "mozilla public license(?: version)?(?: v)? 2 0",
    "ms-pl": "microsoft public license",
    "ms-rl": "microsoft reciprocal license",
    "mulanpsl-2.0": "mulan permissive software license(?: version)? (?:v2|2)",
    "ncsa": "university of illinois ncsa open source license",
    "odbl-1.0": "open (?:data commons open )?database license(?: version)?(?: v)? 1 0",
    "odc-by-1.0": "open data commons attribution license(?: version)?(?: v)? 1 0",
    "ofl-1.1": "sil open font license(?: version)? 1 1",
    "openssl": "openssl license",
    "osl-3.0": "open software license(?: version)?(?: v)? 3 0",
    "pddl-1.0": "open data commons public domain dedication(?: and| amp)? license(?: version)? 1 0",
    "php-3.01": "php license(?: version)? 3 01",
    "postgresql": "postgresql licen[cs]e",
    "psf-2.0": "python software foundation license(?: version)? 2",
    "qpl-1.0": "q public license(?: version)? 1 0",
    "ruby": "ruby license",
    "sspl-1.0": "server side public license(?: version)? (?:v1|1)",
    "unlicense": "the unlicense",
    "upl-1.0": "universal permissive license(?: version)?(?: v)? 1 0",
    "w3c": "w3c software(?: notice)?(?: and)? license",
    "wtfpl": "do what the fuck you want to public license",
    "zlib": "zlib license",
    "zpl-2.1": "zope public license(?: version)? 2 1",
}

# Sentences of license texts and notices that name no license.
SENTENCES = {
    "apache-2.0": "unless required by applicable law or agreed to in writing software distributed under the license",
    "bsd-3-clause": "redistribution and use in source and binary forms(?: \\S+){0,200}? neither the name",
    "bsd-2-clause": "redistribution and use in source and binary forms with or without modification are permitted",
    "boost": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "public-domain": "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib": "this software is provided as is without any express or implied warranty in no event will the authors",
    "all-rights-reserved": "all rights reserved",
}

# Texts with none of these words hold no detection.
KEYWORDS = (b" license", b" licence", b" cc ", b" cc0", b" spdx", b" permission", b" redistribution", b" unlicense",
            b" public domain", b" rights reserved", b" creative commons", b" software ")


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    keyword: bytes
    priority: int
    confidence: float
    phrase: bool = False


def rule(label: str, pattern: str, priority: int, confidence: float, keyword: str = "", phrase: bool = False) -> Rule:
    """A rule whose keyword is, unless given, the longest plain word of its pattern."""
    plain = re.sub(r"\(\?[^()]*(?:\([^()]*\)[^()]*)*\)[?]?|\[[^]]*\]|\S*\\S*", " ", pattern)
    keyword = keyword or max(re.findall(r"(?<!\S)[0-9a-z]+(?!\S)", plain), key=len, default="")
    # Words stand between single spaces; the closing one may open the next match.
    return Rule(label, re.compile(f" (?:{pattern})(?= )".encode()), keyword.encode(), priority, confidence, phrase)


def signature_rules() -> list[Rule]:
    """All rules: for each license its tag, link, grant and name, then sentences and phrases."""
    rules = []
    for label, name in NAMES.items():
        tag = re.escape(" ".join(re.findall("[0-9a-z]+", label))).replace("\\ ", " ")
        rules += [
            rule(label, f"spdx license identifier {tag}(?: or later| only)?", 100, 0.99, "spdx"),
            rule(label, f"(?:opensource|spdx) org licenses? {tag}", 90, 0.95, "org"),
            rule(label, f"(?:under|by|with|of) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}", 80, 0.9),
            rule(label, name, 60, 0.7),
        ]
    rules += [rule(label, text, 70, 0.9) for label, text in SENTENCES.items()]
    rules += [rule(label, text, 40, 0.6, phrase=True) for text, label in PHRASES.items()]
    return sorted(rules, key=lambda r: -r.priority)


def detections(text: bytes | None, rules: list[Rule]) -> tuple[int, list[dict]]:
    """Number of words, and all detections in order of their rules."""
    found = words(text)
    line = b" " + b" ".join(found) + b" "
    if not any(k in line for k in KEYWORDS):
        return len(found), []
    hits, spaces = [], None
    for r in rules:
        if r.keyword not in line:
            continue
        starts, ends = reaches((h["start"], h["end"]) for h in hits if h["kept"])
        for m in r.pattern.finditer(line):
            if spaces is None:
                spaces = [i for i, c in enumerate(line) if c == 32]
            start, end = bisect_left(spaces, m.start()), bisect_left(spaces, m.end())
            stronger = bisect_right(starts, start)
            within = stronger > 0 and ends[stronger - 1] >= end
            hits.append({"label": r.label, "start": start, "end": end, "confidence": r.confidence,
                         "phrase": r.phrase, "kept": not within})
    return len(found), hits


def scan_licenses(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``n_words`` and ``licenses`` to every document.

    ``licenses`` lists each detection's label, first word, end word,
    confidence, whether its rule is a plain phrase, and whether it was kept;
    one that lies within an earlier kept detection was not. Null and empty
    texts have no words and no detections; existing columns of these names are
    replaced.
    """
    rules: list[Rule] = []

    def scan(texts):
        if not rules:
            rules.extend(signature_rules())
        return list(zip(*(detections(t, rules) for t in texts), strict=True)) if texts else ((), ())

    hit = "label: string, start: long, end: long, confidence: double, phrase: boolean, kept: boolean"
    return annotate(docs, "text", f"n_words long, licenses array<struct<{hit}>>", scan, keep_text)
