"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every element of a fingerprint vector is a sum modulo this power of two.
MODULUS = 1 << 60
#: Counters packed into one element, and the bits of each.
PACKED, BITS = 2, 30
#: Elements that hold packed counters, and what selects one bit for each counter.
COUNTERS, PICK = 30, sum(1 << (BITS * k) for k in range(PACKED))


def with_sums(docs: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """``docs`` with, under each name of ``texts``, that text's fingerprint vector.

    A vector holds sums modulo 2^60 over the parts of a text, in any order.
    Element 0 sums a hash of every paragraph (line). Element 1 counts the
    sentences, and the other elements count, for 60 hash bits, the sentences
    that have the bit set, two counters to an element, which holds for up to
    2^30 (a billion) sentences in one sum. Sums of two texts add
    up to those of both together, and vectors of texts with common sentences
    point in similar directions. A null text counts as empty, and an empty text
    is one empty paragraph. Columns of the same names are replaced.
    """

    def hashes(text: Column, pattern: str) -> Column:
        return F.transform(F.split(F.coalesce(text, F.lit("")), pattern, -1), lambda p: F.xxhash64(p))

    parts = docs.withColumns(
        {f"_{name}_lines": hashes(text, "\n") for name, text in texts.items()}
        | {f"_{name}_sentences": hashes(text, r"(?<=[.!?])[ \n]|\n") for name, text in texts.items()}
    )

    def total(parts: str, value) -> Column:
        return F.aggregate(
            parts,
            F.lit(0).cast("long"),
            lambda so_far, h: (so_far + value(h)).bitwiseAND(F.lit(MODULUS - 1)),
        )

    def vector(name: str) -> Column:
        counters = [
            total(f"_{name}_sentences", lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(PICK)))
            for k in range(COUNTERS)
        ]
        whole = total(f"_{name}_lines", lambda h: h.bitwiseAND(F.lit(MODULUS - 1)))
        return F.array(whole, F.size(f"_{name}_sentences").cast("long"), *counters)

    return parts.withColumns({name: vector(name) for name in texts}).drop(
        *(f"_{name}_{part}" for name in texts for part in ("lines", "sentences"))
    )


def combine(sums: Column, more: Column, sign: int = 1) -> Column:
    """Insert (``sign`` 1) or delete (-1) the parts summed in ``more`` without reading the text again."""
    return F.zip_with(sums, more, lambda a, b: F.pmod(a + sign * b, F.lit(MODULUS)))


def as_hex(sums: Column) -> Column:
    """The vector as a fixed-length lowercase hexadecimal string."""
    return F.lower(F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def directions(sums: Column) -> Column:
    """The packed counters as signed numbers: sentences with the bit set less those without it."""
    packed = F.slice(sums, 3, COUNTERS)
    return F.flatten(
        F.transform(
            packed,
            lambda x: F.array(
                *(
                    (2 * F.shiftrightunsigned(x, BITS * k).bitwiseAND(F.lit((1 << BITS) - 1)) - sums[1]).cast("double")
                    for k in range(PACKED)
                )
            ),
        )
    )


def likeness(sums: Column, other: Column, own: Column, others: Column) -> Column:
    """The cosine between the ``directions`` of two vectors, 0 to 1; equal vectors give 1.

    It estimates the share of sentences that two texts have in common.
    """

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda n, x: n + x)

    size = F.sqrt(dot(own, own) * dot(others, others))
    cosine = F.when(size > 0, dot(own, others) / size).otherwise(0.0)
    return F.when(sums == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def compared_fingerprints(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` and its likeness to the texts in other columns.

    ``others`` maps a short name to a column. The result adds ``fingerprint``
    and, for each name, ``<name>_fingerprint`` and ``near_<name>`` (0 to 1), and
    replaces columns of these names. Null texts count as empty.
    """
    names = ["own", *others]
    columns = {f"_{name}_sums": F.col(column) for name, column in zip(names, [text, *others.values()], strict=True)}
    ways = with_sums(docs, columns).withColumns({f"_{n}_ways": directions(F.col(f"_{n}_sums")) for n in names})
    sums = {name: F.col(f"_{name}_sums") for name in names}
    found = {"fingerprint": as_hex(sums["own"])}
    for name in others:
        found[f"{name}_fingerprint"] = as_hex(sums[name])
        found[f"near_{name}"] = likeness(sums["own"], sums[name], F.col("_own_ways"), F.col(f"_{name}_ways"))
    return ways.withColumns(found).drop(*(f"_{n}_{part}" for n in names for part in ("sums", "ways")))
