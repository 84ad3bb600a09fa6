"""Text operators against brute force, on rows with nulls, ties, repeats and clashing columns (all text made up)."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from chartlytics.llm import (
    bpe,
    components,
    factors,
    fingerprints,
    lines,
    packing,
    pages,
    quality,
    repeats,
    sharding,
    simhash,
    suffixes,
)

SCHEMA = "doc_id long, text string, n_words string, row string, sample string"


def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    words = ["the", "Of", "été", "漢字", "a,", "house", "tree.", "sun", "###", "moon"]
    made = {k: " ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for k in range(40)}
    passage = " ".join(rng.choice(words) for _ in range(60))
    shared = "Shared line \nUp\nand down\nagain"
    made |= {k: f"{made[k]}\n{passage}\n{shared}\n{made[k - 1][:50]}" for k in range(5, 25)}
    made |= {40: None, 41: "", 42: " \n\t\n", 43: made[7], 44: made[7], 45: "x" * 900, 46: "tiny"}
    return made


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "old", "old", None) for k, t in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_covers_every_token_once(docs, empty):
    path = packing.tokenizer_file()
    codes = packing.word_codes(path)
    out = packing.packed_pieces(docs, path, end_id=1, capacity=64).collect()
    by_doc, by_window = collections.defaultdict(list), collections.defaultdict(list)
    for r in out:
        by_doc[r.doc_id].append((r.start, r.length))
        by_window[r.sequence_id].append((r.offset, r.length))
    for k, text in texts().items():
        size = len(codes(packing.chunks(text))[0]) + 1
        assert sum(n for _, n in by_doc[k]) == size
    for spans in [*by_doc.values(), *by_window.values()]:
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [s for s, _ in sorted(spans)] == [0, *ends[:-1]]
    assert max(sum(n for _, n in w) for w in by_window.values()) <= 64
    assert packing.packed_pieces(empty, path, 1, 64).count() == 0


def test_page_text_leaves_out_furniture():
    html = (
        "<html><head><title>No</title><script>var a='</p>'</script></head><body><nav><a href=/>Menu</a></nav>"
        "<div class='ad'>Buy &amp; buy</div><article><h1>Head</h1><p><b>First&nbsp; part<br>more &amp; more text here"
        "<p>Second</p></article><div id=comments><p>me too</p></div><footer>&copy;</footer>"
    )
    assert pages.main_text(html) == "Head\nFirst part more & more text here\nSecond"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""


def test_page_text_keeps_articles_in_wrappers():
    article = "<article><h1>Head</h1><p>Some words of the story</p></article>"
    for start, end in (
        ('<div class="site no-sidebar">', "</div>"),
        ('<div class="sidebar">', "</div>"),
        ("<form>", "</form>"),
    ):
        assert pages.main_text(f"<body>{start}<nav>Menu</nav>{article}{end}</body>") == "Head\nSome words of the story"
    assert pages.main_text("<form><div><p>Some words of the story</p></div></form>") == "Some words of the story"
    teaser = '<div class="related"><article>Another story</article></div>'
    assert pages.main_text(article + teaser) == "Head\nSome words of the story"
    assert pages.main_text(f"<div><p>Some words of the story</p></div>{teaser}") == "Some words of the story"


def test_page_text_keeps_a_short_article_beside_a_long_division():
    menu = "".join(f"<div><a href='/{k}'>Item {k}</a></div>" for k in range(6))
    html = f"<div>{'many words ' * 60}</div>{menu}<article><p>Short</p><p>news</p></article>"
    assert pages.main_text(html) == "Short\nnews"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<p>Good text <span class="ad">Buy <span>now</span> cheap shoes</span> goes on</p>', "Good text goes on"),
        ("<ul><li class=ad>Buy<li>One<ul><li>Inner</ul><li>Two</ul>", "One\nInner\nTwo"),
        ("<p class=promo>Shop<h2>Head</h2>Text", "Head\nText"),
        ("<dl><dt class=ad>Buy<dd>One</dl><table><tr><td class=ad>Buy<td>Two<tr><td>Three</table>", "One\nTwo\nThree"),
        ('<p>Story</p><div class="ad-banner">x</div><ul id="commentList"><li>y</ul><p class="site_footer">z', "Story"),
        ('<div class="no-sidebar has-comments"><p>Story</p></div>', "Story"),
        ("<p>One<script>x</script> block<template><div>y</template></p>", "One block"),
        ("</p></td>Story</div></b>", "Story"),
    ],
)
def test_page_text_ends_elements_as_browsers_do(html, text):
    assert pages.main_text(f"<article>{html}</article>") == text


def test_page_text_prefers_prose_to_links():
    links = "".join(f"<p><a href=/{k}>Item</a> <a href=/more>more</a></p>" for k in range(12))
    prose = [f"Sentence {k} of a story that goes on for quite some time." for k in range(6)]
    html = f"<div>{links}</div><div>{''.join(f'<p>{p}</p>' for p in prose)}</div>"
    assert pages.main_text(html) == "\n".join(prose)


def test_page_text_of_many_unclosed_elements():
    count = 50_000
    assert pages.main_text("<article>" + "<i>a</b> " * count) == " ".join("a" * count)


def test_page_text_of_tables(spark):
    rows = [(1, "<p>a</p>", "old"), (1, "<p>a</p>", "old"), (None, None, "old")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    out = sorted(map(tuple, pages.extract_text(df).select("page_id", "text").collect()), key=str)
    assert out == [(1, "a"), (1, "a"), (None, "")]
    assert pages.extract_text(df.limit(0)).count() == 0


def test_quality_rejects_symbols_and_short_texts(spark):
    good = [f"the house of {w} and a tree in the sun is for it that to the {w} moon and sea of blue and green hills {k} over the wide old land" for k, w in enumerate("abcdefghijklmnopqrst")]
    rows = [*enumerate(good), (100, "ab### cd$$$ " * 1 + " ".join(f"w{k}### v{k}%%%" for k in range(20))), (101, "short"), (102, None)]
    out = {r.doc_id: r for r in quality.judge(quality.text_counts(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert all(out[k].kept for k in range(20))
    assert not out[100].kept and not out[100].base_failed
    assert out[101].base_failed and out[102].base_failed


def test_quality_keeps_clean_texts_of_any_language_and_case(spark):
    english = [f"the house of {w} and a tree in the sun is for it that to the {w} moon and sea of blue and green hills {k} over the wide old land" for k, w in enumerate("abcdefghijklmnopqrst")]
    russian = (
        "Старый дом стоял у реки, и каждое утро туман поднимался над водой. Дети шли в школу через мост, где рыбаки "
        "ждали первую рыбу. Вечером соседи пили чай на веранде и говорили о погоде."
    )
    polish = (
        "Stary dom stał nad rzeką i każdego ranka mgła unosiła się nad wodą. Dzieci szły przez most do szkoły, rybacy "
        "czekali na pierwszą rybę. Było to spokojne miejsce, gdzie wieczorem sąsiedzi pili herbatę i rozmawiali o pogodzie. "
        "Nikt nie wiedział, kiedy dokładnie zbudowano młyn, lecz starsi ludzie opowiadali chętnie dawne historie. Zimą śnieg "
        "przykrywał dachy, potem przychodziła wiosna, kwitły jabłonie, wracały bociany. Chłopcy budowali łódki, dziewczęta "
        "zbierały kwiaty, kupcy przywozili sól, sukno oraz żelazo. Nocą słychać było tylko wodę, wiatr, czasem szczekanie "
        "psów za wzgórzem; nad ranem wszystko zaczynało się od początku, spokojnie, powoli, jak zawsze tutaj bywało."
    )
    # Garbled text, made up for the test.
    rng = random.Random(5)
    consonants = [" ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(60)) for _ in range(10)]
    garbled = [" ".join(f"w{k}### v{k + n}%%%" for k in range(20)) for n in range(10)]
    for copies in (20, 1):
        rows = [*enumerate([*garbled, *consonants, *english * copies, russian, polish, english[0].upper()])]
        counted = quality.text_counts(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.doc_id for r in quality.judge(counted).collect() if not r.kept} == set(range(20))


def test_quality_of_mostly_bad_corpora(spark):
    # Patterns of votes, made up for the test: nine in ten texts break the first rule.
    votes = spark.createDataFrame([(1, 1, 1, 100), (-1, 1, 1, 600), (-1, -1, 1, 300)], "a int, b int, c int, n long")
    share, _ = quality.rule_accuracies(votes, ["a", "b", "c"])
    assert share < 0.3


def test_quality_counts_match_brute_force(docs, empty):
    for r in quality.text_counts(docs).collect():
        text = texts()[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        written = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(written) - len(set(written))
        assert r.n_repeat_words == len(repeated)
    assert quality.judge(quality.text_counts(empty)).count() == 0


def test_simhash_groups_match_all_pairs(docs, empty):
    out = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    ids = sorted(out)
    prints = np.array([out[k].simhash for k in ids]).view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    roots = components.local_roots(len(ids), a, b)
    assert [out[k].component_id for k in ids] == [ids[r] for r in roots]
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_one_of_each_group_stays_without_or_with_shared_ids(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(200)) for w in "abc")
    rows = [(None, one), (None, one + " end"), (None, two), (1, two), (2, two + " end"), (2, three), (3, three)]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text[:2]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(1, "b0"), (2, "c0"), (None, "a0")]


def test_shards_are_even_and_gapless(docs, empty):
    out = sharding.byte_shards(docs, 4).collect()
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for r in out:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in out)
    assert sharding.byte_shards(empty, 4).count() == 0


@pytest.mark.parametrize(("shard_lines", "pass_bytes"), [(lines.SHARD_LINES, lines.PASS_BYTES), (1, 100)])
def test_common_lines_go(docs, empty, shard_lines, pass_bytes, monkeypatch):
    """Also where the index has many shards and takes several passes."""
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(lines, "PASS_BYTES", pass_bytes)
    def key(line: str) -> bytes:
        return line.encode().strip(lines.SPACE).lower()

    counts = collections.Counter(k for t in texts().values() for k in {key(x) for x in (t or "").split("\n")} if k)
    for r in lines.drop_common_lines(docs, 10).collect():
        old = (texts()[r.doc_id] or "").split("\n")
        assert r.text == "\n".join(x for x in old if counts[key(x)] < 10)
        assert r.n_lines == len(old)
    assert lines.drop_common_lines(empty, 10).count() == 0


@pytest.mark.parametrize("group", [2000, 3])
def test_repeated_words_go_but_the_first(docs, empty, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    seen, out = set(), {r.doc_id: r for r in factors.drop_repeats(docs, 20).collect()}
    for k, text in sorted(texts().items()):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone[i : i + 20] |= window in seen
            seen.add(window)
        assert out[k].text.encode().split() == [w for w, g in zip(words, gone, strict=True) if not g]
        assert (out[k].n_words, out[k].n_removed) == (len(words), gone.sum())
    assert factors.drop_repeats(empty, 20).count() == 0


@pytest.mark.parametrize("group", [2000, 3])
def test_repeated_strings_go_altogether(docs, empty, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    raw = {k: (t or "").encode() for k, t in texts().items()}
    counts = collections.Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    for r in suffixes.drop_repeated_strings(docs, 200).collect():
        text = np.frombuffer(raw[r.doc_id], np.uint8)
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            gone[i : i + 200] |= counts[raw[r.doc_id][i : i + 200]] > 1
        assert bytes(r.kept) == text[~gone].tobytes()
        assert r.n_removed == gone.sum()
    assert suffixes.drop_repeated_strings(empty, 200).count() == 0


def test_bpe_matches_the_library_and_round_trips():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    import base64

    with open(path, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=table, special_tokens={})
    import regex

    for text in [*texts().values(), "ab" * 400, " " * 300, "<|endoftext|>"]:
        ids = bpe.codes(path)(regex.findall(bpe.SPLIT, text or ""))[0]
        assert ids.tolist() == library.encode_ordinary(text or "")


def test_fingerprints_ignore_order_and_add_up(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("One a.\nTwo b.", "Two b.\nOne a.", "One a.", "Two b.", None)], "a string, b string, c string, d string, e string")
    row = fingerprints.with_sums(df, {f"s{k}": F.col(k) for k in "abcde"}).withColumns(
        {"both": fingerprints.combine(F.col("sc"), F.col("sd")), "less": fingerprints.combine(F.col("sa"), F.col("sd"), -1)}
    ).first()
    assert row.sa == row.sb == row.both and row.less == row.sc and row.sa != row.sc


def test_fingerprints_tell_likeness(spark):
    text = "\n".join(f"Sentence number {k} is here." for k in range(40))
    half = text[: len(text) // 2] + "\n".join(f"Another text {k}." for k in range(20))
    rows = [(1, text, text, half, "old"), (2, None, "", text, "old")]
    df = spark.createDataFrame(rows, "doc_id long, text string, same string, half string, fingerprint string")
    full, blank = fingerprints.compared_fingerprints(df, "text", {"same": "same", "half": "half"}).orderBy("doc_id").collect()
    assert full.fingerprint == full.same_fingerprint != full.half_fingerprint
    assert full.near_same == blank.near_same == 1 and 0.3 < full.near_half < 0.7


def test_likeness_holds_for_sums_of_many_texts(spark):
    from pyspark.sql import functions as F

    text = "\n".join(f"Sentence number {k} is here." for k in range(100))
    df = spark.createDataFrame([(text, text[: len(text) // 2])], "a string, b string")
    rows = fingerprints.with_sums(df, {"a": F.col("a"), "b": F.col("b")})

    def near(rows):
        a, b = F.col("a"), F.col("b")
        return rows.select(fingerprints.likeness(a, b, fingerprints.directions(a), fingerprints.directions(b))).first()[0]

    once = near(rows)
    # Fifteen doublings make over three million sentences.
    for _ in range(15):
        rows = spark.createDataFrame(
            rows.select(*(fingerprints.combine(F.col(c), F.col(c)).alias(c) for c in "ab")).collect(), "a array<long>, b array<long>"
        )
    assert rows.first().a[1] > 3_000_000 and near(rows) == pytest.approx(once) and 0.5 < once < 1
