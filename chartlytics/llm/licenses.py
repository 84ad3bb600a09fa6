"""Licences named or quoted in texts, found by ordered signature rules.

Rules are regular expressions over plain words: A-Z in lower case, everything
but letters, digits and non-ASCII characters as one space. A rule runs only on
texts that hold its keyword. Where detections overlap, one that lies within
another of the same or a higher rank goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlytics.llm.texts import read_table, saved

#: Ranks of rules: a bare name, a name with its version, a notice that grants the licence, and its own wording.
NAME, VERSION, NOTICE, WORDING = 1, 2, 3, 4
#: How sure a detection of each rank is.
CERTAINTY = {NAME: 0.5, VERSION: 0.7, NOTICE: 0.9, WORDING: 1.0}

#: Phrases that always count, wherever they stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence families: label, keyword, name and known versions.
FAMILIES = [
    ("gpl", "general public", "(gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("gpl", " gpl", "(gnu )?gpl", "1.0 2.0 3.0"),
    ("lgpl", "general public", "(gnu )?(lesser|library) general public licen[cs]e", "2.0 2.1 3.0"),
    ("lgpl", " lgpl", "(gnu )?lgpl", "2.0 2.1 3.0"),
    ("agpl", " affero ", "(gnu )?affero general public licen[cs]e", "1.0 3.0"),
    ("agpl", " agpl", "(gnu )?agpl", "1.0 3.0"),
    ("gfdl", "free documentation", "(gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("apache", " apache ", "apache( software)? licen[cs]e", "1.0 1.1 2.0"),
    ("apache", " apache ", "apache(?= v?2 0 )", "2.0"),
    ("mit", " mit licen", "mit licen[cs]e", ""),
    ("mit", " expat ", "expat licen[cs]e", ""),
    ("mit", " x11 ", "(mit )?x11 licen[cs]e", ""),
    ("bsd", " bsd ", "(new |modified |simplified |original )?bsd( style)? licen[cs]e", ""),
    ("bsd-2-clause", " bsd ", "(bsd 2 clause|(2|two) clause bsd)( licen[cs]e)?", ""),
    ("bsd-3-clause", " bsd ", "(bsd 3 clause|(3|three) clause bsd)( licen[cs]e)?", ""),
    ("bsd-4-clause", " bsd ", "(bsd 4 clause|(4|four) clause bsd)( licen[cs]e)?", ""),
    ("0bsd", " 0bsd ", "0bsd( licen[cs]e)?", ""),
    ("isc", " isc ", "isc licen[cs]e", ""),
    ("zlib", " zlib ", "zlib( libpng)? licen[cs]e", ""),
    ("boost", " boost ", "boost software licen[cs]e", "1.0"),
    ("mpl", "mozilla public", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("npl", "netscape public", "netscape public licen[cs]e", "1.0 1.1"),
    ("epl", "eclipse public", "eclipse public licen[cs]e", "1.0 2.0"),
    ("eupl", "union public", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("cddl", "common development", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("cpl", "common public", "common public licen[cs]e", "1.0"),
    ("ipl", "ibm public", "ibm public licen[cs]e", "1.0"),
    ("apsl", "apple public", "apple public source licen[cs]e", "1.0 1.1 1.2 2.0"),
    ("artistic", " artistic ", "(perl )?artistic licen[cs]e", "1.0 2.0"),
    ("afl", "academic free", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open software", "open software licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("ecl", "educational community", "educational community licen[cs]e", "1.0 2.0"),
    ("upl", "universal permissive", "universal permissive licen[cs]e", "1.0"),
    ("zpl", "zope public", "zope public licen[cs]e", "1.1 2.0 2.1"),
    ("lppl", "project public", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("php", " php ", "php licen[cs]e", "3.0 3.01"),
    ("python", "python software", "python software foundation licen[cs]e", "2.0"),
    ("postgresql", " postgresql ", "postgresql licen[cs]e", ""),
    ("openssl", " openssl ", "openssl licen[cs]e", ""),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e", ""),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e", ""),
    ("sspl", "server side public", "server side public licen[cs]e", "1.0"),
    ("busl", "business source", "business source licen[cs]e", "1.1"),
    ("elastic", " elastic ", "elastic licen[cs]e", "2.0"),
    ("ofl", "open font", "(sil )?open font licen[cs]e", "1.0 1.1"),
    ("odbl", "open database", "open database licen[cs]e", "1.0"),
    ("odc-by", "open data commons", "open data commons attribution licen[cs]e", "1.0"),
    ("unlicense", " unlicense ", "unlicense", ""),
    ("wtfpl", " wtfpl ", "wtfpl", "2.0"),
    ("cc0", " cc0 ", "(creative commons )?cc0", "1.0"),
    ("cc0", "creative commons", "creative commons( public domain dedication| zero)", "1.0"),
]

#: Terms of Creative Commons licences and how they are spelt out.
COMMONS = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(ative)?s?"}
COMMONS_KINDS = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

#: Passages of licence texts and file notices: label, keyword and wording.
WORDINGS = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2.0", "in compliance", "you may not use this file except in compliance with the licen[cs]e"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "free software", "this library is free software you can redistribute it and or modify it"),
    ("mpl-2.0", "source code form", "this source code form is subject to the terms of the mozilla public licen[cs]e"),
    ("boost-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy"),
    ("zlib", "as is", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", "(dedicated to|released into|placed in|in) the public domain"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
]

#: What stands before the name of a licence in a notice.
GRANT = "(licen[cs]ed|released|distributed|published|available|provided|shared)( [^ ]+){0,2} under( the)?( terms of( the)?)?"


def rules() -> list[tuple[str, str, str, int]]:
    """All rules in order: label, keyword, expression and rank. Groups only gather; nothing is captured."""
    families = list(FAMILIES)
    for kind in COMMONS_KINDS:
        terms = kind.split("-")
        # The same terms with more behind them are another licence.
        more = "(?! (nc|sa|nd)( |$))"
        families.append((f"cc-{kind}", " cc ", f"(creative commons )?cc {' '.join(terms)}{more}", COMMONS_VERSIONS))
        spelt = " ".join(COMMONS[t] for t in terms)
        rest = "(?! (non|share|no)[ a-z])"
        families.append((f"cc-{kind}", "creative commons", f"creative commons {spelt}{rest}( licen[cs]e)?", COMMONS_VERSIONS))
    found = [(label, keyword, wording, WORDING) for label, keyword, wording in WORDINGS]
    for label, keyword, name, versions in families:
        for version in versions.split():
            whole, part = version.split(".")
            number = f"{whole}( {part})?(?! [0-9])" if part == "0" else f"{whole} {part}"
            full = f"{name}( international)?( licen[cs]e)?( version)?( ?v| )?{number}"
            found += [(f"{label}-{version}", keyword, f"{GRANT} {full}", NOTICE), (f"{label}-{version}", keyword, full, VERSION)]
        found += [(label, keyword, f"{GRANT} {name}", NOTICE), (label, keyword, name, NAME)]
    return found


def plain_words(text: Column) -> Column:
    """The words of ``text`` in lower case with one space before, between and after them."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" "))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _table() -> Column:
    """The rules as one constant array, the phrases that always count first."""
    phrases = [(label, f" {phrase} ", phrase, 0) for phrase, label in PHRASES.items()]
    rows = [
        f"named_struct('label', '{label}', 'keyword', '{keyword}', 'pattern', ' {pattern.replace('(', '(?:').replace('(?:?', '(?')}(?= )', 'rank', {rank})"
        for label, keyword, pattern, rank in [*phrases, *rules()]
    ]
    return F.expr(f"array({', '.join(rows)})")


def scanned_texts(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``row``, ``n_words`` and the ``matches`` of every rule that applies.

    A match gives its rule's label and rank, its place among the rule's matches,
    its words and the words between it and the one before.
    """
    plain = F.col("_plain")
    table, found = _table(), F.col("_found")
    hits = F.filter(F.when(F.size(found) > 0, table).otherwise(F.slice(table, 1, 0)), lambda r: F.array_contains(found, r["keyword"]))

    def matches(rule: Column) -> Column:
        pairs = F.arrays_zip(
            F.split(plain, rule["pattern"], -1).alias("before"), F.regexp_extract_all(plain, rule["pattern"], F.lit(0)).alias("match")
        )
        return F.transform(
            F.filter(pairs, lambda p: p["match"].isNotNull()),
            lambda p, k: F.struct(
                rule["label"].alias("label"),
                rule["rank"].alias("rank"),
                rule["pattern"].alias("rule"),
                k.alias("k"),
                spaces(p["before"]).alias("skipped"),
                spaces(p["match"]).alias("words"),
            ),
        )

    texts = docs.select(*keep, F.trim(plain_words(F.col(text_col))).alias("_trimmed")).select(
        *keep, F.when(F.col("_trimmed") == "", " ").otherwise(F.concat(F.lit(" "), "_trimmed", F.lit(" "))).alias("_plain")
    )
    # Each keyword is looked for once, however many rules it has.
    keywords = F.array(*map(F.lit, sorted({keyword for _, keyword, _, _ in rules()} | {f" {phrase} " for phrase in PHRASES})))
    gated = texts.withColumn("_found", F.filter(keywords, lambda k: F.contains(plain, k)))
    return gated.select(
        *keep,
        F.monotonically_increasing_id().alias("row"),
        (spaces(plain) - 1).cast("long").alias("n_words"),
        F.flatten(F.transform(hits, matches)).alias("matches"),
    )


def detections(scanned: DataFrame) -> DataFrame:
    """One row per match of :func:`scanned_texts`: ``row``, ``label``, ``rank``, ``start`` and ``end`` in words, and ``kept``.

    Matches of the phrases that always count have rank 0 and stay. Of others, one within another of
    the same or a higher rank goes; of equal ones the first rule's stays.
    """
    # A text's matches meet in one task; they are bounded by its length.
    found = scanned.select("row", F.explode("matches").alias("m")).select("row", "m.*").repartition("row")
    so_far = Window.partitionBy("row", "rule", "rank", "label").orderBy("k")
    placed = found.withColumn("end", F.sum(F.col("skipped") + F.col("words")).over(so_far)).withColumn(
        "start", F.col("end") - F.col("words")
    )
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("rank"), "label", "rule").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reach = F.array(*(F.max(F.when(F.col("rank") >= r, F.col("end"))).over(earlier) for r in CERTAINTY))
    marked = placed.withColumn("reach", reach)
    inside = F.when(F.col("rank") > 0, F.get("reach", F.col("rank") - 1) >= F.col("end"))
    return marked.select("row", "label", "rank", "start", "end", (~F.coalesce(inside, F.lit(False))).alias("kept"))


def license_labels(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default ``doc_id``) of ``docs`` with the licences that each text names or quotes.

    Adds ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` for the phrases that always count; ``labels`` of all
    detections; and ``score``, the certainty of the surest one, 0 without any.
    Null and empty texts have no words and empty labels, repeated rows are
    labelled alike, and an empty table stays empty.
    """
    keep = keep or ["doc_id"]
    scanned = saved(scanned_texts(docs, text_col, keep), "license-matches")
    base, label = F.col("rank") == 0, F.col("label")
    sure = F.coalesce(*(F.when(F.col("rank") == r, c) for r, c in CERTAINTY.items()), F.lit(CERTAINTY[NAME]))
    found = (
        detections(scanned)
        .filter("kept")
        .groupBy("row")
        .agg(
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(base, label))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set(label)), ",").alias("labels"),
            F.max(sure).alias("score"),
        )
    )
    blank = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return scanned.drop("matches").join(found, "row", "left").fillna(blank).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_labels(read_table(spark, folder, "documents"))
