"""Finding the windows of a corpus that may occur twice, and bringing equal ones together.

Both substring operators work on sequences (bytes or words) and on windows of a
fixed number of symbols. Every window has a sample: the least hash among its
short runs of symbols. Equal windows have equal samples, so a window can only
repeat if its sample does. Samples are few (one for tens of symbols), and only
the pieces of text around repeated samples are dealt to shards.

Pieces that share one sample may be a large part of the corpus. They are split
into groups of bounded size. Each group settles its own repeats and passes on one
of each distinct window, and these are then matched across groups by content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.llm.texts import saved, slices, utf8

#: Text bytes that are hashed at once, as each takes several 8-byte numbers.
HASHED_BYTES = 1 << 20
#: Texts with the same sample whose pieces are matched in one group.
GROUP = 2000
STEP = 6364136223846793005
BACK = pow(STEP, -1, 2**64)
#: A random number for each byte value.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
HIGHEST = np.uint64(2**64 - 1)

_powers = {STEP: np.ones(1, np.uint64), BACK: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, HASHED_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any run of ``values`` follows."""
    return np.append(np.uint64(0), np.cumsum(values * powers(STEP, len(values)), dtype=np.uint64))


def run_hashes(running: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` symbols, by its start."""
    ends = len(running) - width
    return mixed((running[width:] - running[:-width]) * powers(BACK, ends))


def sliding(x: np.ndarray, width: int, least: Callable) -> np.ndarray:
    """``least`` (a minimum or maximum) over every ``width`` neighbours of ``x``."""
    size, y = 1, x
    while 2 * size <= width:
        y = least(y[:-size], y[size:])
        size *= 2
    count = len(x) - width + 1
    return least(y[:count], y[width - size : width - size + count])


def byte_symbols(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte is a symbol; returns their values and the first symbol of each text."""
    return BYTE_VALUES[text], offsets


def word_bounds(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of all words, which never cross from one text to the next."""
    inside = (text != 32) & ((text < 9) | (text > 13))
    fresh = np.zeros(len(text) + 1, bool)
    fresh[offsets] = True
    starts = inside & (fresh[:-1] | np.append(True, ~inside[:-1]))
    ends = inside & (fresh[1:] | np.append(~inside[1:], True))
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_symbols(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word is a symbol; returns their hashes and the first symbol of each text."""
    starts, ends = word_bounds(text, offsets)
    running = sums(BYTE_VALUES[text])
    values = mixed((running[ends] - running[starts]) * powers(BACK, len(text) + 1)[starts])
    return values, np.searchsorted(starts, offsets)


class Sampled:
    """The windows of some texts and their samples."""

    def __init__(self, values: np.ndarray, firsts: np.ndarray, width: int, run: int) -> None:
        self.firsts, self.reach = firsts, width - run + 1
        n = len(values)
        self.owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        self.running = sums(values)
        if n < width:
            self.hashes = self.samples = np.zeros(0, np.uint64)
            self.whole = np.zeros(0, bool)
            return
        self.hashes = run_hashes(self.running, run)
        self.hashes[self.owner[run - 1 :] != self.owner[: n - run + 1]] = HIGHEST
        self.samples = sliding(self.hashes, self.reach, np.minimum)
        self.whole = self.owner[width - 1 :] == self.owner[: n - width + 1]

    def chosen(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and value of each sample, at most twice a text."""
        if not len(self.samples):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        edge = np.zeros(self.reach - 1, np.uint64)
        most = sliding(np.concatenate([edge, np.where(self.whole, self.samples, 0), edge]), self.reach, np.maximum)
        at = np.flatnonzero(most == self.hashes)
        owner, value = self.owner[at], self.hashes[at]
        order = np.lexsort((value, owner))
        owner, value = owner[order], value[order]
        third = np.zeros(len(at), bool)
        third[2:] = (owner[2:] == owner[:-2]) & (value[2:] == value[:-2])
        return owner[~third], value[~third]

    def stretches(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last windows of the stretches that have one of the ``wanted`` samples."""
        if not len(self.samples):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner = self.owner[: len(self.samples)]
        cut = np.append(True, (self.samples[1:] != self.samples[:-1]) | (owner[1:] != owner[:-1]) | (self.whole[1:] != self.whole[:-1]))
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(cut)) - 1
        kept = self.whole[first] & np.isin(self.samples[first], wanted)
        return first[kept], last[kept]


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_row``, a 64-bit hash that tells rows of different id or text apart."""
    return docs.withColumns(
        {
            text_col: F.coalesce(F.col(text_col), F.lit("")),
            "_row": F.xxhash64(id_col, F.coalesce(F.col(text_col), F.lit(""))),
        }
    )


def repeated_pieces(
    rows: DataFrame,
    symbols: Callable,
    width: int,
    run: int,
    piece: Callable[[np.ndarray, np.ndarray, Sampled, int, int], bytes],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """The pieces of text whose windows may repeat, dealt to partitions by their sample.

    ``rows`` comes from ``keyed``. Each piece has its sample, the ``row`` and
    ``id`` it is from, ``start``, its first window there, ``windows``, their
    number, and ``piece``, what ``piece`` makes of them. ``part`` is 0 where all
    pieces with the sample are together, else the number of their group; the
    windows of such groups must also be matched ``across_groups``.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, HASHED_BYTES):
            owner, value = Sampled(*symbols(*utf8(batch.column(text_col))), width, run).chosen()
            row = batch.column("_row").to_numpy()[owner]
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(value.view(np.int64))], ["_row", "sample"])

    samples = saved(rows.select("_row", text_col).mapInArrow(sample, "_row long, sample long"), "samples")
    counts = samples.groupBy("sample").agg(F.count("*").alias("n")).filter("n > 1")
    repeated = counts.select("sample", F.ceil(F.col("n") / GROUP).alias("parts"))
    flags = samples.join(repeated, "sample").groupBy("_row").agg(F.collect_set(F.struct("sample", "parts")).alias("_samples"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, HASHED_BYTES):
            text, offsets = utf8(batch.column(text_col))
            sampled = Sampled(*symbols(text, offsets), width, run)
            flagged = batch.column("_samples").flatten()
            wanted, at = np.unique(flagged.field("sample").to_numpy().view(np.uint64), return_index=True)
            first, last = sampled.stretches(wanted)
            owner = sampled.owner[first]
            row, start = batch.column("_row").to_numpy()[owner], first - sampled.firsts[owner]
            parts = flagged.field("parts").to_numpy()[at][np.searchsorted(wanted, sampled.samples[first])].view(np.uint64)
            part = np.where(parts > 1, mixed((row + start).view(np.uint64)) % parts + np.uint64(1), np.uint64(0))
            ends = zip(first.tolist(), last.tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(sampled.samples[first].view(np.int64)),
                    pa.array(part.view(np.int64)),
                    pa.array(row),
                    batch.column(id_col).take(pa.array(owner)).cast(pa.int64()),
                    pa.array(start),
                    pa.array(last - first + 1),
                    pa.array([piece(text, offsets, sampled, a, b) for a, b in ends], pa.binary()),
                ],
                ["sample", "part", "row", "id", "start", "windows", "piece"],
            )

    schema = "sample long, part long, row long, id long, start long, windows long, piece binary"
    return rows.join(flags, "_row").mapInArrow(cut, schema).repartition("sample", "part")


def across_groups(found: DataFrame, match: Callable[[dict[str, np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """The spans in ``found``, and those that ``match`` finds among its open windows.

    A row with a null ``window`` is a span that is settled. Any other row is one
    window of a split group, and ``window`` is the hash of its content, by which
    it meets its equals from other groups. A group passes on each distinct
    window once, so equal ones are few however often they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            settled = batch.column("window").is_null()
            yield batch.filter(settled).drop_columns(["window"])
            waiting.append(batch.filter(pc.invert(settled)))
        if sum(b.num_rows for b in waiting):
            yield match({n: np.concatenate([b.column(n).to_numpy() for b in waiting if b.num_rows]) for n in waiting[0].schema.names})

    return found.repartition(F.coalesce("window", "row")).mapInArrow(run, schema)


def joined_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as separate, sorted ones."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.append(True, starts[1:] > ends[:-1])
    return starts[fresh], ends[np.append(np.flatnonzero(fresh)[1:] - 1, len(ends) - 1)]


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``rows`` with ``_starts`` and ``_ends``, the lists of their ``spans`` (row, start, end), or null."""
    lists = spans.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    return rows.join(lists, "_row", "left")


def span_arrays(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The joined spans of row ``k`` from the column ``_spans``."""
    spans = column[k].values
    if spans is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return joined_spans(*(spans.field(n).to_numpy(zero_copy_only=False) for n in ("start", "end")))
