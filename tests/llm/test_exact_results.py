"""Text operators against plain restatements of their results, and the whole pipeline on odd rows (all text made up)."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken.load
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from chartlytics.llm import bpe, components, fingerprints, packing, sharding, simhash

TEXTS = [
    None,
    "",
    " \n\t",
    "One short text.",
    "One short text.",
    "Été, 漢字 and #tags; don't stop\x0b<html> 12.5%…",
    "a b c d e f g " * 90,
    "x" * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts; the last row repeats the one before it altogether."""
    rows = [*enumerate(TEXTS), (len(TEXTS), "Twice the same row"), (len(TEXTS), "Twice the same row")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3).cache()


def test_packed_ids_are_those_of_the_tokenizer(docs):
    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    pieces = packing.packed_pieces(docs, path, end_id=1, capacity=128).collect()
    for r in pieces:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[r.doc_id]))
    assert sum(r.length for r in pieces) == sum(len(ids[r.doc_id]) for r in docs.collect())


def test_simhash_bits_are_majorities(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in simhash.with_simhash(docs, 4).collect():
        words = (texts[r.doc_id] or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in runs]
        assert r.simhash % 2**64 == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("flips", [2, 6])
def test_trees_connect_what_all_pairs_do(flips):
    """Families of near fingerprints, far more than a leaf holds."""
    rng = random.Random(flips)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    made = {s ^ sum(1 << k for k in rng.sample(range(64), flips)) for s in seeds for _ in range(50)}
    prints = np.array(sorted(made), np.uint64)
    rows = np.arange(len(prints))
    assert len(prints) > 20 * simhash.LEAF
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    found = list(simhash.tree_links(prints, rows, None, 4))
    c, d = (np.concatenate(x) for x in zip(*found, strict=True))
    assert (np.bitwise_count(prints[c] ^ prints[d]) <= 4).all()
    assert (components.local_roots(len(rows), c, d) == components.local_roots(len(rows), a, b)).all()
    assert sum(len(x) for x, _ in found) < len(rows) ** 2 / 4


def test_shards_tell_sizes_and_checksums(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    out = sharding.byte_shards(docs, 3).collect()
    assert len(out) == docs.count()
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in out)


def test_encoded_tables_decode_to_their_texts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT, mergeable_ranks=tiktoken.load.load_tiktoken_bpe(path), special_tokens={}
    )
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    out = bpe.decode(bpe.encode(docs, path), path).collect()
    assert collections.Counter(r.doc_id for r in out) == collections.Counter(r.doc_id for r in docs.collect())
    for r in out:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    assert bpe.decode(bpe.encode(docs.limit(0), path), path).count() == 0


def test_fingerprints_of_repeated_rows_and_empty_tables(docs):
    out = fingerprints.compared_fingerprints(docs.selectExpr("doc_id", "text", "text as same"), "text", {"same": "same"})
    rows = out.collect()
    assert len(rows) == docs.count() and all(r.near_same == 1 and r.fingerprint == r.same_fingerprint for r in rows)
    by_id = {r.doc_id: r.fingerprint for r in rows}
    assert by_id[3] == by_id[4] != by_id[5] and by_id[0] == by_id[1]
    assert out.limit(0).count() == 0


def test_pipeline_on_odd_rows_and_empty_tables(spark, tmp_path):
    rng = random.Random(8)
    words = "the of and to a in is that it for house tree river morning light stone garden winter bread window".split()

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) + str(rng.randint(1, 99)) * (k % 3 == 0) for k in range(n))

    good = [prose(80) for _ in range(30)]
    rows = [(k, f"Shared line\n{t}") for k, t in enumerate(good)]
    rows += [(None, prose(80)), (0, rows[0][1]), (30, rows[1][1] + " end"), (31, None), (32, ""), (33, "### $$$ " * 40)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table = spark.createDataFrame([(k, t, None, "web", None) for k, t in rows], schema)
    table.write.parquet(f"{tmp_path}/full/documents.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert collections.Counter(r.doc_id for r in pieces if r.start == 0) == collections.Counter([None, *range(30)])
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    sizes = {r.doc_id: r.doc_tokens for r in pieces}
    assert all(sizes[k] == len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for k, t in enumerate(good))
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
