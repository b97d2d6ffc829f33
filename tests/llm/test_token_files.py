"""Round trips of token files, and the code against its definition."""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from erpmeld.llm.token_files import MAX_LENGTH, code_lengths, code_words, decode_ids, decoding_table, encode_ids, read_token_files, write_token_files
from erpmeld.llm.tokens import read_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def huffman_cost(counts: list[int]) -> int:
    heap, cost = [c for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    return cost


def test_code_is_optimal_complete_and_limited():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 1000, 500)
    lengths = code_lengths(counts)
    assert (lengths * counts).sum() == huffman_cost(counts.tolist())
    assert sum(2.0 ** -int(x) for x in lengths if x) == 1
    steep = code_lengths(np.array([2**k for k in range(40)]))
    assert steep.max() == MAX_LENGTH and sum(2.0 ** -int(x) for x in steep) <= 1


def test_streams_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 2, 511, 512, 513, 5000):
        for values in (1, 2, 3000):
            ids = np.minimum(rng.geometric(0.01, n), values) - 1
            lengths = code_lengths(np.bincount(ids))
            bits, checkpoints = encode_ids(ids, lengths, code_words(lengths)[1])
            assert (decode_ids(bits, checkpoints, n, decoding_table(lengths)) == ids).all()


def test_documents_come_back_in_order(spark, scratch):
    texts = [None, "", "a b c", "word " * 2000, "日本語 テスト", "x<|endoftext|>y", "  \n\n  a"] * 4
    rows = [(len(texts) - i, t, "other", 5) for i, t in enumerate(texts)] + [(3, "again", None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int")
    write_token_files(docs.repartition(3), f"{scratch}/tokens", read_tokenizer(PATH))
    got = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(PATH)
    want = [(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t, *_ in rows]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=str) == sorted(want, key=str)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    at = 0
    for r in got:
        assert r.start == at and r.n_tokens * 4 == len(r.ids)
        at += r.n_tokens
    sums = {(r.doc_id, r.start, r.ids_crc32) for r in read_token_files(spark, f"{scratch}/tokens", checksums=True).collect()}
    assert sums == {(r.doc_id, r.start, zlib.crc32(bytes(r.ids))) for r in got}


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, f"{scratch}/none", read_tokenizer(PATH))
    assert read_token_files(spark, f"{scratch}/none").count() == 0
