"""Packing against direct encoding, exhaustive packing and round trips."""

from collections import defaultdict
from itertools import product
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from cairn.llm import packing
from cairn.llm.packing import best_fit_decreasing, least_bins, pack_documents
from cairn.llm.word_tokens import WORD_TOKENIZER, tokenizer_path

ODD = [None, "", "  ", "It's the U.S., isn't IT?\tÉcole école 12345 x", "a\x1cb \x1d c\x85d",
       "<|endoftext|> x<|startoftext|>y", "ΑΣ ΟΔΟΣ İstanbul 日本語 текст 👍🏽", "word " * 9000, "z" * 3000]


def test_sequences_hold_every_id(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 40)
    rng = np.random.default_rng(1)
    texts = ODD + [" ".join(["alpha", "Beta,", "gamma-7"][i] for i in rng.integers(0, 3, n))
                   for n in rng.integers(1, 2500, 150)]
    tokenizer = Tokenizer.from_file(tokenizer_path(None, WORD_TOKENIZER))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "1 AS piece", "2 AS length")
    rows = pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected = [(k, 4096 * k, len(ids[4096 * k:][:4096]), crc32(ids[4096 * k:][:4096].tobytes()))
                    for k in range(-(-len(ids) // 4096))]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(pieces[key], key=lambda r: r.piece)] == expected
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= 1.03 * least_bins(np.array([r.length for r in rows])) + 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_bounds_never_exceed_the_best_packing():
    rng = np.random.default_rng(2)
    for _ in range(60):
        sizes = rng.integers(1, 13, 6)
        best = min(len(set(p)) for p in product(range(6), repeat=6)
                   if np.bincount(p, weights=sizes).max() <= 12)
        assert least_bins(sizes, 12) <= best <= len(set(best_fit_decreasing(sizes, 12)[0].tolist()))
