"""Quality scores by weak supervision: rules vote or abstain, and their accuracies are estimated."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.llm.texts import read_table, saved

#: Symbols that prose seldom uses.
SYMBOLS = "[#*$%&|<>]"
#: Words of a window whose repetition counts.
WINDOW = 5
#: Frequent short words of English, German, French and Spanish prose.
COMMON_WORDS = (
    "the of and to a in is that it for "
    "der die das und ist von zu mit den nicht "
    "le la les et des de un une est que "
    "el los las y en por con del se para"
).split()
#: Words of four letters or more without a vowel; hardly any language has many.
VOWELLESS = r"(?i)(?<!\p{L})[b-df-hj-np-tv-xz]{4,}(?!\p{L})"
#: Least and greatest share of good texts that is estimated.
SHARES = (0.01, 0.95)
#: Bounds on how often a rule votes good on good texts: a rule is assumed to be seldom wrong there.
ON_GOOD = (0.95, 0.999)
#: Greater lower bounds for rules that good texts hardly ever break, so that frequent rubbish doesn't pass for good.
SURE = {"letters": 0.998}
#: Bounds on how often a rule votes bad on bad texts: bad texts are of many kinds, and each breaks few rules, so
#: the good votes of the others must not outweigh the one that it breaks.
ON_BAD = (0.2, 0.5)
#: Passes of the expectation-maximisation over the vote patterns.
PASSES = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the word, symbol, repeated-line and repeated-window counts of each text.

    Null texts have no words. A repeated line has a word and equals an earlier
    line; a repeated word lies in a five-word window that occurs twice or more
    in its text, the first occurrence included. Columns of the same names are
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), "")
    first = docs.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "_vowelless": F.regexp_count(text, F.lit(VOWELLESS)),
            "_latin": text.rlike("[A-Za-z]{4}"),
            "_words": words,
        }
    )
    hashed = first.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.aggregate("_words", F.lit(0).cast("long"), lambda total, w: total + F.length(w)),
            "_common": F.size(F.filter("_words", lambda w: F.lower(w).isin(COMMON_WORDS))),
            "_words": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    )
    n = F.size("_words")
    windows = F.when(
        n >= WINDOW,
        F.transform(
            F.slice("_words", 1, F.greatest(n - WINDOW + 1, F.lit(0))),
            lambda h, i: F.xxhash64(h, *(F.get("_words", i + k) for k in range(1, WINDOW))),
        ),
    ).otherwise(F.array().cast("array<long>"))
    with_windows = hashed.withColumn("_windows", windows)
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = with_windows.withColumn(
        "_windows",
        F.when(
            repeats,
            F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    twins = F.filter(
        F.zip_with(
            "_windows",
            F.slice("_windows", 2, F.greatest(F.size("_windows"), F.lit(0))),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
        ),
        lambda x: x.isNotNull(),
    )
    placed = ordered.withColumn("_windows", F.array_sort(F.array_distinct(F.flatten(twins))))
    covered = F.aggregate(
        F.zip_with(
            "_windows",
            F.slice("_windows", 2, F.greatest(F.size("_windows"), F.lit(0))),
            lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)),
        ),
        F.lit(0),
        lambda total, x: total + x,
    )
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_words", "_windows")


def base_failed() -> Column:
    """True for texts under ten words or with over a fifth of their words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the counts: 1 for good text, -1 for bad, 0 where it abstains.

    Texts in other languages have few or none of the common words, so their
    lack speaks against a text only where symbols abound. Words without vowels
    tell random letters from prose, and say nothing of other scripts than Latin.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))

    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    symbols = F.col("n_symbols") / words
    length = F.col("word_chars") / words
    lines = F.col("n_dup_lines")
    repeated = F.col("n_repeat_words") / words
    common = F.col("_common") / words
    vowelless = F.col("_vowelless") / words
    lacking = (common < 0.01) & (symbols > 0.3) & (F.col("n_words") >= 20)
    return {
        "symbols": vote(symbols, symbols < 0.05, symbols > 0.3),
        "word_length": vote(length, length.between(3, 9), (length < 2) | (length > 15)),
        "line_repeats": vote(lines, lines == 0, lines > 3),
        "window_repeats": vote(repeated, repeated < 0.02, repeated > 0.15),
        "common_words": vote(common, common > 0.08, lacking),
        "letters": vote(
            vowelless,
            F.col("_latin") & (vowelless < 0.08),
            (vowelless > 0.15) & (F.col("n_words") >= 20),
        ),
        "enough_words": vote(words, words >= 30, words < 10),
    }


def rule_accuracies(votes: DataFrame, names: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good texts and each rule's accuracies, by expectation-maximisation.

    A rule has two accuracies: how often it votes good on good texts, and how
    often it votes bad on bad ones, of the times that it votes. ``votes`` has
    one row per combination of votes with its number of texts ``n``: at most
    three to the power of the rules, whatever the corpus. Each pass is one
    aggregate over it. The start assumes that good texts seldom break a rule
    and that bad texts break about a third of them. The estimates stay within
    ``SHARES``, ``ON_GOOD``, ``SURE`` and ``ON_BAD``.
    """
    share, right = 0.7, dict.fromkeys(names, (0.99, 0.3))
    for _ in range(PASSES):
        good = posterior(share, right)
        sums = {"good": F.sum(F.col("n") * good), "n": F.sum("n")}
        for k in names:
            for vote, side in ((1, "up"), (-1, "down")):
                cast = F.when(F.col(k) == vote, F.col("n")).otherwise(0)
                sums |= {f"{k}_{side}_good": F.sum(cast * good), f"{k}_{side}": F.sum(cast)}
        row = votes.agg(*(v.alias(k) for k, v in sums.items())).first()
        if not row["n"]:
            break
        before = [share, *(p for pair in right.values() for p in pair)]
        share = min(SHARES[1], max(SHARES[0], row["good"] / row["n"]))
        for k in names:
            up, down = row[f"{k}_up_good"], row[f"{k}_down_good"]
            bad_up, bad_down = row[f"{k}_up"] - up, row[f"{k}_down"] - down
            right[k] = (
                min(ON_GOOD[1], max(SURE.get(k.removeprefix("_"), ON_GOOD[0]), (up + 9.9) / (up + down + 10))),
                min(ON_BAD[1], max(ON_BAD[0], (bad_down + 3) / (bad_up + bad_down + 10))),
            )
        after = [share, *(p for pair in right.values() for p in pair)]
        if max(abs(a - b) for a, b in zip(before, after, strict=True)) < 1e-4:
            break
    return share, right


def posterior(share: float, right: dict[str, tuple[float, float]]) -> Column:
    """Probability that a text is good, given the votes in the columns named by ``right``."""
    odds = F.lit(math.log(share / (1 - share)))
    for name, (on_good, on_bad) in right.items():
        odds = odds + (
            F.when(F.col(name) == 1, math.log(on_good / (1 - on_bad)))
            .when(F.col(name) == -1, math.log((1 - on_good) / on_bad))
            .otherwise(0.0)
        )
    return 1 / (1 + F.exp(-odds))


def judge(counted: DataFrame) -> DataFrame:
    """``counted``, as ``text_counts`` returns it, with ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    A text is kept unless it fails the base checks or its posterior probability
    of being good is under a half. The table is written to the shared folder
    once, because its votes are needed twice. Null and empty texts fail,
    repeated rows are judged alike, an empty table stays empty, and columns of
    the same names as the results are replaced.
    """
    counted = saved(counted, "quality")
    votes = rule_votes()
    names = {k: f"_{k}" for k in votes}
    voted = counted.withColumns({names[k]: v for k, v in votes.items()})
    patterns = saved(voted.groupBy(*names.values()).agg(F.count("*").alias("n")), "quality-votes")
    share, right = rule_accuracies(patterns, list(names.values()))
    return (
        voted.withColumns({"quality": posterior(share, right), "base_failed": base_failed()})
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
        .drop("_common", "_vowelless", "_latin", *names.values())
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = text_counts(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return judge(docs).select("doc_id", *COUNTS, "base_failed", "kept", "quality")
