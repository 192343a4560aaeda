"""License notices in documents: ordered signature rules behind a keyword prefilter.

A text is reduced to lower-case words with single spaces. Only texts that hold a keyword are
searched at all, and each rule runs only where its own keyword phrase occurs. Of overlapping
detections the one with the stronger rule, or of equal rules the longer one, hides those that
lie within it.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.columns import fresh, lower_ascii, row_key
from ledgerlake.llm.spans import matches, placed

#: Phrases that are searched in every text, with their labels.
BASE_PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: label, a keyword phrase that every match of the pattern holds, and a pattern of the license's name
LICENSES = (
    ("agpl-3", "affero", r"(?:gnu )?affero general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: version| v)? ?v?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[sc]e(?: gpl)?(?: as published by the free software foundation either)?(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[sc]e(?: gpl)?(?: as published by the free software foundation either)?(?: version| v)? ?2(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("lgpl-3", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?2 1"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1"),
    ("apache-2", "apache", r"apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e(?: version| v)? ?1 1"),
    ("apache", "apache", r"apache(?: software)? licen[sc]e"),
    ("mit", "mit licen", r"mit licen[sc]e"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[sc]e)?"),
    ("bsd-2-clause", "freebsd licen", r"freebsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("mpl-2", "mozilla public", r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla public", r"mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("mpl-2", "mpl", r"mpl ?v?2(?: 0)?"),
    ("mpl", "mozilla public", r"mozilla public licen[sc]e"),
    ("epl-2", "eclipse public", r"eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse public", r"eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "epl", r"epl ?v?2(?: 0)?"),
    ("epl-1", "epl", r"epl ?v?1(?: 0)?"),
    ("cddl", "common development", r"common development and distribution licen[sc]e"),
    ("eupl", "european union public", r"european union public licen[sc]e"),
    ("isc", "isc licen", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("boost", "boost software", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("artistic-2", "artistic licen", r"artistic licen[sc]e(?: version)? ?2(?: 0)?"),
    ("artistic", "artistic licen", r"artistic licen[sc]e"),
    ("psf", "python software", r"python software foundation licen[sc]e"),
    ("php", "php licen", r"php licen[sc]e(?: version)?(?: 3 01)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "you want to public", r"do what the \w+ you want to public licen[sc]e"),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("odbl", "open database", r"open database licen[sc]e"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("bsl", "business source", r"business source licen[sc]e"),
    ("sspl", "server side", r"server side public licen[sc]e"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc0", "creative commons", r"creative commons (?:zero|cc0)"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv\w*"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv\w*"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
)

#: label and identifier, as words, of licenses whose SPDX identifier is not one of the names above
SPDX_IDENTIFIERS = (
    ("mit", "mit"), ("mit-0", "mit 0"), ("isc", "isc"), ("zlib", "zlib"), ("0bsd", "0bsd"), ("apache-1.1", "apache 1 1"), ("apache", "apache 1 0"),
    ("gpl-3", "gpl 3 0(?: only| or later)"), ("gpl-2", "gpl 2 0(?: only| or later)"), ("gpl", "gpl 1 0(?: only| or later)?"),
    ("lgpl-3", "lgpl 3 0(?: only| or later)"), ("lgpl-2.1", "lgpl 2 1(?: only| or later)"), ("lgpl", "lgpl 2 0(?: only| or later)?"),
    ("agpl-3", "agpl 3 0(?: only| or later)"), ("agpl", "agpl 1 0(?: only| or later)?"), ("mpl-1.1", "mpl 1 1"), ("mpl", "mpl 1 0"),
    ("cddl", "cddl 1 [01]"), ("eupl", "eupl 1 [0-2]"), ("boost", "bsl 1 0"), ("bsl", "busl 1 1"), ("artistic-2", "artistic 2 0"), ("artistic", "artistic 1 0"),
    ("psf", "(?:psf|python) 2 0"), ("php", "php 3 01?"), ("postgresql", "postgresql"), ("wtfpl", "wtfpl"), ("ofl", "ofl 1 [01]"),
    ("gfdl", "gfdl 1 [1-3](?: only| or later)?"), ("odbl", "odbl 1 0"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"), ("sspl", "sspl 1 0"),
)

#: priority (1 is strongest), confidence, and the words a notice puts round a license's name
FORMS = (
    (1, 1.0, "spdx license identifier {}"),
    (2, 0.95, r"(?:is |are )?(?:re)?licensed under (?:the )?(?:terms of (?:the )?)?{}"),
    (2, 0.95, r"(?:released|distributed|published|available|shared) under (?:the )?(?:terms of (?:the )?)?{}"),
    (3, 0.9, r"(?:subject to|in accordance with|in compliance with|governed by) (?:the )?(?:terms of (?:the )?)?{}"),
    (4, 0.7, "{}"),
)

#: Sentences of the license texts themselves: label, keyword phrase, pattern
LICENSE_TEXTS = (
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy"),
    ("isc", "with or without fee is hereby granted", "with or without fee is hereby granted provided that the above copyright notice"),
    ("0bsd", "with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms(?: with or without modification)?"),
    ("bsd-3-clause", "contributors may be used to endorse", "contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials mentioning", "all advertising materials mentioning features or use of this software"),
    ("zlib", "in no event will the authors be held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "free and unencumbered software", "free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the", r"you just do what the \w+ you want to"),
    ("artistic", "package may be copied", "conditions under which a package may be copied"),
    ("ofl", "font software", "obtaining a copy of the font software"),
    ("gfdl", "document under the terms of the gnu free", "document under the terms of the gnu free documentation licen[sc]e"),
)

#: Addresses of license texts, as words: label, keyword phrase, pattern
LICENSE_LINKS = (
    ("apache-2", "apache org licenses", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org licenses", "apache org licenses license 1 1"),
    ("gpl-3", "gnu org licenses", "gnu org licenses gpl 3 0"),
    ("gpl-2", "gnu org licenses", "gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl", "gnu org licenses", "gnu org licenses gpl"),
    ("lgpl-3", "gnu org licenses", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu org licenses", "gnu org licenses(?: old licenses)? lgpl 2 1"),
    ("lgpl", "gnu org licenses", "gnu org licenses lgpl"),
    ("agpl-3", "gnu org licenses", "gnu org licenses agpl 3 0"),
    ("gfdl", "gnu org licenses", "gnu org licenses fdl"),
    ("mpl-2", "mozilla org", "mozilla org mpl 2 0"),
    ("mit", "opensource org license", "opensource org licenses? mit"),
    ("isc", "opensource org license", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource org license", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org license", "opensource org licenses? bsd 3 clause"),
    ("cc-by-nc-nd", "creativecommons org", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons org", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org", "creativecommons org licenses by"),
    ("cc0", "creativecommons org", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org", "creativecommons org publicdomain mark"),
)

#: Notices that name no license: label, keyword phrase, pattern, priority, confidence
OTHER_RULES = (
    ("all-rights-reserved", "all rights reserved", r"(?:copyright (?:c )?(?:\w+ ){0,6})?all rights reserved", 5, 0.8),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain", 5, 0.8),
    ("proprietary", "proprietary", r"proprietary (?:and confidential|licen[sc]e|software)", 5, 0.6),
)


def signature_rules() -> list[tuple[int, float, str, str, str]]:
    """priority, confidence, label, keyword and pattern of every rule; a pattern also takes the space before its first word."""
    named = [(p, c, label, word, f" (?:{form.format(name)})(?= )") for (p, c, form), (label, word, name) in product(FORMS, LICENSES)]
    spdx = FORMS[0][2].format("").strip()
    named += [(1, 1.0, label, spdx, f" (?:{spdx} {name}(?: licen[sc]e)?)(?= )") for label, name in SPDX_IDENTIFIERS]
    texts = [(2, 0.95, label, word, f" (?:{pattern})(?= )") for label, word, pattern in LICENSE_TEXTS + LICENSE_LINKS]
    return named + texts + [(p, c, label, word, f" (?:{pattern})(?= )") for label, word, pattern, p, c in OTHER_RULES]


def keyword_phrases() -> list[str]:
    """The keywords of all rules and the base phrases. A text without any of them holds no notice."""
    return sorted({r[3] for r in signature_rules()} | {p for p, _ in BASE_PHRASES})


def word_line(text: Column) -> Column:
    """The text's words (runs of letters and digits; other alphabets whole) in lower case, with one space round each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Word counts of all texts, and the notices found in them.

    The first table has a row for each row of docs: its id, key (of id and text) and n_words.
    The second has a row for each place of a notice: key, label, priority, confidence, base (one
    of BASE_PHRASES), and start and end (exclusive) as word numbers from 0. Notices of the rules
    that lie within another's place are left out unless their rule is stronger. Base phrases all stay.

    A null or empty text has no words and no notices. Repeated rows share one key and one set of
    notices. Only the two named columns are read.
    """
    spark = docs.sparkSession
    name = fresh(docs.select(F.col(f"`{doc_id}`")), "n_words")
    lines = docs.select(
        F.col(f"`{doc_id}`"), row_key(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("key"), word_line(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("line"))
    counts = lines.select(F.col(f"`{doc_id}`"), "key", F.when(F.trim("line") == "", 0).otherwise(_spaces(F.col("line")) - 1).cast("long").alias(name))
    keywords = keyword_phrases()
    gated = lines.where(F.col("line").rlike(f" (?:{'|'.join(keywords)})")).select("key", "line").dropDuplicates(["key"])

    base = [(0, 1.0, label, phrase, f" {phrase}(?= )", True) for phrase, label in BASE_PHRASES]
    rules = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(base + [(*r, False) for r in signature_rules()])],
        "rule int, priority int, confidence double, label string, keyword string, pattern string, base boolean",
    )
    present = F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: F.contains(F.col("line"), F.concat(F.lit(" "), k)))
    tried = gated.withColumn("keywords", present).select("key", "line", F.explode_outer("keywords").alias("keyword")).join(F.broadcast(rules), "keyword")
    hits = tried.where(F.expr("line rlike pattern")).select(
        "key", "rule", "priority", "confidence", "label", "base", matches(F.col("line"), F.col("pattern"), _spaces).alias("found"))
    keys = ["key", "rule", "priority", "confidence", "label", "base"]
    spots = placed(hits, keys, _spaces).drop("match")
    return counts, _uncovered(spots)


def _uncovered(spots: DataFrame) -> DataFrame:
    """Drop the rules' notices that lie within another's place, unless their own rule is stronger."""
    order = [F.col("start"), F.col("end").desc(), F.col("priority"), F.col("rule")]
    earlier = W.partitionBy("key").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    priorities = sorted({f[0] for f in FORMS} | {r[3] for r in OTHER_RULES})
    covered = F.lit(False)
    for p in priorities:
        reach = F.max(F.when(~F.col("base") & (F.col("priority") <= p), F.col("end"))).over(earlier)
        covered = covered | ((F.col("priority") == p) & (F.coalesce(reach, F.lit(-1)) >= F.col("end")))
    return spots.withColumn("covered", covered).where(F.col("base") | ~F.col("covered")).drop("covered", "rule")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document, with the places of the base phrases."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    counts, notices = scan_licenses(docs)
    labels = lambda kept: F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")
    base = F.col("base")
    found = notices.groupBy("key").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.lit(True)).alias("labels"), F.max("confidence").alias("score"))
    return counts.join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
