"""Token lengths, context limits and packing against plain Python."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from onramp.llm import packing, token_lengths
from onramp.llm.bpe import load_encoder


@pytest.fixture(scope="module")
def encoded(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts]


def test_every_context_limit(documents, encoded):
    sizes = [len(ids) for _, ids in encoded]
    histogram = token_lengths.length_histogram(documents)
    rows = token_lengths.limit_costs(histogram).collect()
    assert {r["n_tokens"]: r["documents"] for r in rows} == Counter(sizes)
    for r in rows:
        limit = r["n_tokens"]
        assert r["documents_longer"] == sum(s > limit for s in sizes)
        assert r["tokens_kept"] == sum(min(s, limit) for s in sizes)
        assert r["tokens_kept"] + r["tokens_cut"] == sum(sizes)
    asked = token_lengths.costs_at(histogram, [0, 33, 10**6]).collect()
    assert {r["context_limit"]: r["tokens_kept"] for r in asked} == {
        n: sum(min(s, n) for s in sizes) for n in (0, 33, 10**6)}
    half = token_lengths.length_quantiles(histogram, [0.5]).first()[0]
    assert half == sorted(sizes)[(len(sizes) + 1) // 2 - 1]


def test_packed_pieces_restore_the_texts(documents, encoded):
    rows = packing.pack_documents(documents).toPandas()
    assert rows["length"].between(1, 2048).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= 2048
    for i, ids in encoded:
        if i is None:
            continue
        ids = ids + [0]
        pieces = rows[rows["doc_id"] == i].sort_values("piece")
        assert pieces["length"].sum() == len(ids) and (pieces["length"][1:] == 2048).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())


def test_best_fit_prefers_the_fullest_and_closes_it_first():
    assert packing.pack_lengths([6, 5, 4, 5, 9], 10, 8) == [(0, 0), (1, 0), (0, 6), (1, 5), (2, 0)]
    # With one open sequence the fuller one closes, so the last piece finds no room for it.
    assert packing.pack_lengths([6, 7, 3], 10, 1) == [(0, 0), (1, 0), (1, 7)]


def test_no_documents(no_documents):
    assert token_lengths.limit_costs(token_lengths.length_histogram(no_documents)).count() == 0
    assert packing.pack_documents(no_documents).count() == 0


@pytest.mark.parametrize("text", [
    "one<|endoftext|>two <|endoftext|>", "<|endoftext|", "a" + " " * 2_000_000 + "b", " " * 1_200_000,
    "x" + "\n \t" * 400_000 + "<|endoftext|>" + " " * 150_000 + "\n y", "a" + "\u3000" * 150_000 + "\x1f b"])
def test_special_tokens_and_long_blanks_encode_alike(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert load_encoder(path).encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
