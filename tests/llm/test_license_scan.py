import re

import pytest

from ledgerlake.llm.license_scan import BASE_PHRASES, keyword_phrases, scan_licenses, signature_rules

# made up for the test
TEXTS = [
    None, "", "...", "Nothing to see", "Released under the MIT License.", "under the\nMIT-license under THE mit license",
    "Licensed under the Apache License, Version 2.0. (c)", "CC BY-NC 4.0, cc by nc", "the GNU General Public License, version 3.",
    "Licensed under the Mozilla Public License 2.0", "under the mit licenses", "SPDX-License-Identifier: ISC license", "mit ohne licence",
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate([*TEXTS, TEXTS[4]])], "doc_id long, text string, key string")
    docs = docs.unionByName(docs.where("doc_id = 4"))
    counts, notices = scan_licenses(docs)
    keys = {r.key: r.doc_id for r in counts.collect()}
    found = [(keys[r.key], r) for r in notices.collect()]
    return {r.doc_id: r.n_words for r in counts.collect()}, found


def test_base_phrases_match_brute_force(scanned):
    words, found = scanned
    for i, text in enumerate(TEXTS):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        assert words[i] == len(tokens)
        expected = sorted((at, label) for phrase, label in BASE_PHRASES for at in range(len(tokens)) if tokens[at : at + len(phrase.split())] == phrase.split())
        assert sorted((r.start, r.label) for doc, r in found if doc == i and r.base) == expected, text


def test_stronger_and_longer_rules_hide_others(scanned):
    labels = lambda doc: sorted(r.label for d, r in scanned[1] if d == doc and not r.base)
    assert labels(8) == ["gpl-3"]
    assert labels(9) == ["mpl-2"]
    assert labels(11) == ["isc"]
    assert labels(6) == ["apache-2"]
    assert labels(3) == labels(12) == []


def test_rules_are_many_and_valid():
    rules = signature_rules()
    assert len(rules) > 250
    assert all(re.compile(r[4]) for r in rules)


# made up for the test
NOTICES = {
    "released under the GNU GPL v3": "gpl-3", "published under Creative Commons Attribution 4.0": "cc-by", "CC0 1.0": "cc0", "BSD 3-Clause": "bsd-3-clause",
    "Apache 2.0": "apache-2", "Unlicense": "unlicense", "licensed under AGPL v3": "agpl-3", "the FreeBSD license": "bsd-2-clause",
    "do what the heck you want to public license": "wtfpl", "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1", "SPDX-License-Identifier: EPL-2.0": "epl-2",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl-2", "SPDX-License-Identifier: BSL-1.0": "boost", "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "boost",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": "isc",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa", "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "see https://opensource.org/license/mit": "mit", "https://www.gnu.org/licenses/old-licenses/gpl-2.0.html": "gpl-2",
}


def test_notices_without_common_words_are_found(spark):
    counts, notices = scan_licenses(spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string"))
    found = {}
    for r in counts.join(notices.where("not base"), "key").collect():
        found.setdefault(r.doc_id, set()).add(r.label)
    assert {text: found.get(i) for i, text in enumerate(NOTICES)} == {text: {label} for text, label in NOTICES.items()}


def test_keywords_shut_out_no_match():
    optional = re.compile(r"\(\?:([^()|]*)(?:\|[^()]*)?\)(\?|\{0,6\})?")

    def shortest(pattern):
        """A text that the pattern matches, without its optional parts."""
        text = pattern.removesuffix("(?= )")
        while optional.search(text):
            text = optional.sub(lambda m: "" if m[2] else m[1], text)
        text = re.sub(r".\?", "", text.replace("[sc]", "s").replace(r"\w*", "").replace(r"\w+", "x"))
        return re.sub(r"\[(.)[^]]*\]", r"\1", text) + " "

    lines = [shortest(r[4]) for r in signature_rules()] + [" " + " ".join(re.findall("[a-z0-9]+", t.lower())) + " " for t in NOTICES]
    for _, _, _, keyword, pattern in signature_rules():
        hits = [line for line in lines if re.search(pattern, line)]
        assert hits, pattern
        assert all(" " + keyword in line for line in hits), pattern
        assert keyword in keyword_phrases()


def test_empty_table(spark):
    counts, notices = scan_licenses(spark.createDataFrame([], "doc_id long, text string"))
    assert counts.count() == notices.count() == 0
