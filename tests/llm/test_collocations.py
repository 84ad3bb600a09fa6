"""Mined phrases against brute force (all texts made up)."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from chartlytics.llm import collocations, quotient


def brute(rows, least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in kept.items():
            inside = [b for q, b in kept.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in inside):
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top]):
            out.append((lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("size", "per_range"), [(1 << 23, 1 << 21), (300, 40)])
def test_collocations_match_brute_force(spark, size, per_range, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", size)
    monkeypatch.setattr(collocations, "RANGE_WORDS", per_range)
    rng = random.Random(2)
    words = ["New", "york", "NEW", "été", "漢字", "of", "the", "a\tb", "sun.", "x,y", "city", "\n", "z!", " ", "É", "\x1c"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    texts = [t + rng.choice(["", " the city of new york", " ", "\n"]) for t in texts]
    rows = [(t, rng.choice(["en", "de", "und"])) for t in texts] + [(None, "en"), ("", "fr"), (texts[0], "en"), (texts[0], "en")]
    docs = spark.createDataFrame([(t, k, "old", 1) for t, k in rows], "text string, lang string, word string, n int").repartition(3)
    out = collocations.collocations(docs, "text", "lang", least=5, top=40).collect()
    assert sorted(map(tuple, out)) == brute(rows, 5, 40)
    assert collocations.collocations(docs.limit(0), "text", "lang").count() == 0


def test_score_is_exact_beyond_64_bits(spark):
    query = "cast(2000000 * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0)) as long) s"
    a, l, r = 17 * 10**12 + 1, 18 * 10**12, 19 * 10**12 + 7
    assert spark.createDataFrame([(a, l, r)], "a long, l long, r long").selectExpr(query).first().s == 2000000 * a // (l + r)


@pytest.mark.parametrize("width", [2, 3, 4])
@pytest.mark.parametrize("bits", [12, 19, 32])
def test_filters_keep_every_counter(width, bits):
    rng = np.random.default_rng(width)
    rows = rng.integers(1, min(50, 1 << bits), (4000, width)).astype(np.uint32)
    rows[:5] = (1 << bits) - 1
    by_range = collections.defaultdict(list)
    for part in np.array_split(rows, 3):
        for at, data in quotient.filters(part, bits, 3):
            by_range[at].append(data)
    found = {}
    for at, parts in by_range.items():
        words, counts = quotient.merged(parts, at, bits, width, 3)
        found |= {tuple(map(int, w)): int(n) for w, n in zip(words, counts, strict=True)}
    assert found == collections.Counter(tuple(map(int, w)) for w in rows)
    assert quotient.filters(rows[:0], bits, 3) == []
