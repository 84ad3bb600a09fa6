"""Licence rules against brute force and known notices (all texts made up)."""

from __future__ import annotations

import random
import re

from chartlytics.llm import licenses


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    places = [
        (i, label)
        for phrase, label in licenses.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({k for _, k in places}))


def test_phrases_match_brute_force(spark):
    rng = random.Random(4)
    words = ["MIT", "license", "License,", "apache", "General", "public", "-", "é", "漢字", "mit-license", "limit", "\n", "of", "license's"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 40))) for _ in range(150)] + [None, "", " .\n", "mit license", "MIT License" * 3]
    rows = [(k, t, 5, "old", 1) for k, t in enumerate(texts)] + [(0, texts[0], 5, "old", 1), (None, "mit license", 5, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, labels string, row int").repartition(3)
    out = licenses.license_labels(docs).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in out), key=repr)
    assert got == sorted(((k, *brute(t)) for k, t, *_ in rows), key=repr)
    assert all(set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} and 0 <= r.score <= 1 for r in out)
    assert licenses.license_labels(docs.limit(0)).count() == 0


NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ("apache,apache-2.0", 0.9),
    "This work is licensed under the GNU General Public License, version 3.": ("gpl,gpl-3.0", 0.9),
    "Released under the MIT License.": ("mit", 0.9),
    "Licensed under CC BY-NC 4.0.": ("cc-by-nc-4.0", 0.9),
    "See Creative Commons Attribution-NonCommercial-ShareAlike 2.5": ("cc-by-nc-sa-2.5", 0.7),
    "Apache 2.0 or later": ("apache-2.0", 0.7),
    "GPLv2 code": ("gpl-2.0", 0.7),
    "GNU Lesser General Public License v2.1": ("gpl,lgpl-2.1", 0.7),
    "the Mozilla Public Licence": ("mpl", 0.5),
    "Permission is hereby granted, free of charge, to any person obtaining a copy": ("mit", 1.0),
    "The committee set a speed limit near the apache village": ("", 0.0),
    "BSD 3-Clause License, then the BSD license": ("bsd,bsd-3-clause", 0.5),
}


def test_known_notices(spark):
    docs = spark.createDataFrame(list(NOTICES.items()), "text string, doc_id struct<labels: string, score: double>")
    for r in licenses.license_labels(docs).collect():
        assert (r.labels, r.score) == tuple(r.doc_id)


def test_there_are_hundreds_of_ordered_rules():
    found = licenses.rules()
    assert len(found) > 300 and len({r[2] for r in found}) == len(found)
    assert all(re.compile(pattern) for _, _, pattern, _ in found)


def test_many_matches_in_one_text(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License. " * 20000)], "doc_id long, text string")
    row = licenses.license_labels(docs).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.labels) == (100000, 20000, 3, 99998, "mit")
