"""The audit of text filters against brute force (all texts made up)."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from chartlytics.llm import filter_audit, vocabulary

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def made_up():
    rng = random.Random(5)
    words = ["one", "Two", "drei", "été", "漢字", "a b", "x#", "HELLO", "sun", *(f"w{k}" for k in range(300))]
    texts = [" ".join(rng.choice(words[: rng.choice([9, 309])]) for _ in range(rng.choice([0, 3, 150, 200, 400]))) for _ in range(60)]
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", "", None]), "old") for k in range(150)]
    return [*rows, (150, None, "en", "old"), (150, None, "en", "old"), (None, texts[0], "en", "old"), (None, None, None, "old"), rows[3]]


def brute(rows, labels):
    first = {}
    for k, text, *_ in rows:
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    docs = []
    for k, text, lang, _ in rows:
        text = text or ""
        words = SPACE.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in first and (k is None or k > first[text]),
        }
        docs.append((lang or "", {f for f, v in fails.items() if v}, labels.get(k, (0, 0))))
    out = {}
    for part in {d[0] for d in docs}:
        mine, shapley = [d for d in docs if d[0] == part], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            for k, f in enumerate(order):
                left = [d for d in mine if not d[1] & set(order[:k])]
                gone = [d for d in left if f in d[1]]
                shapley[f] += len(gone)
                out[part, "".join(order), k + 1] = [
                    len(left) - len(gone),
                    len(gone),
                    sum(f in d[1] for d in mine) - len(gone),
                    sum(d[1] == {f} for d in mine),
                    sum(d[2][0] == 1 for d in gone),
                    sum(d[2][1] == 1 for d in gone),
                ]
        for (p, order, step), v in out.items():
            if p == part:
                v.append(shapley[order[step - 1]])
    return out


@pytest.mark.parametrize("size", [1 << 24, 2000])
def test_audit_matches_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", size)
    rows = made_up()
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 150, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(3)
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    out = filter_audit.order_effects(filter_audit.failed_filters(docs, table)).collect()
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): [r[c] for c in names] for r in out} == brute(rows, labels)
    assert filter_audit.order_effects(filter_audit.failed_filters(docs.limit(0), table)).count() == 0


def test_words_have_one_column_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 8)
    texts = ["b a b", "c a", "a a b", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(2)
    columns = collections.defaultdict(set)
    for shard in filter_audit.term_matrix(docs, "text", ["doc_id"]).collect():
        for k, row in enumerate(shard.rows):
            cells = slice(shard.starts[k], shard.starts[k + 1])
            counts = collections.Counter((texts[row.doc_id] or "").split())
            assert sorted(shard.counts[cells]) == sorted(counts.values())
            found = [(shard.columns[p], n) for p, n in zip(shard.places[cells], shard.counts[cells])]
            columns[frozenset(counts.items())].add(tuple(sorted(found)))
    named = [dict(c.pop()) for c in columns.values()]
    # "a" is in every text, "b" in two, "c" in one.
    assert sorted(collections.Counter(c for cells in named for c in cells).values()) == [1, 2, 3]


def test_words_that_share_a_hash_get_codes_of_their_own(spark):
    words = [f"w{k}" for k in range(40)]
    shards = spark.createDataFrame([(words[:25],), (words[15:],)], "words array<string>")
    moved = vocabulary.checked_codes(shards, bits=9)
    assert moved
    coded = shards.select(F.explode("words").alias("word")).withColumn("code", vocabulary.word_code(F.col("word"), moved, 9))
    pairs = {(r.word, r.code) for r in coded.collect()}
    assert len(pairs) == len({code for _, code in pairs}) == 40


def test_rows_are_numbered_without_gaps(spark):
    out = vocabulary.numbered(spark.range(50).repartition(7), "place", "numbered").collect()
    assert sorted(r.place for r in out) == list(range(50))
