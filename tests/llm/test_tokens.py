"""Token counts and packing against the tokenizer itself."""

import random
import zlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from cambio.llm.packing import packed_sequences
from cambio.llm.patterns import non_negative_least_squares, pack
from cambio.llm.token_counts import spliced_count, token_counts
from cambio.llm.tokens import WORD_VOCABULARY, WordEncoder, tokenizer

PARTS = ["a", "the", "The.", "ÜNÏCODE", " ", "  ", "\n", "\t", "<|endoftext|>", "don't", "12345", "...", "x" * 30, "日本", "İ", "ß,", " ́", "\x1f"]


@pytest.fixture(scope="module")
def encode():
    return partial(tokenizer(WORD_VOCABULARY).encode, add_special_tokens=False)


def _texts(n: int) -> list[str]:
    rng = random.Random(9)
    return ["".join(rng.choice(PARTS) + " " * (rng.random() < k % 10 / 10) for _ in range(rng.randrange(200))) for k in range(n)]


def test_words_encode_like_whole_texts(encode):
    encoder = WordEncoder(WORD_VOCABULARY)
    for text in _texts(600):
        assert encoder.ids(text) == np.array(encode(text).ids, "<u4").tobytes()


def test_batches_encode_like_whole_texts(encode):
    encoder = WordEncoder(WORD_VOCABULARY)
    marked = ["TH.!! é.É ...a.b c's.d H\u0331. <|ENDOFTEXT|>. <|endoftext|>!", "a.\n\n.b", " ", "", None, "ΟΔΟΣ. ß?ÿ;×:µ."]
    for texts in (_texts(600), marked, [None], []):
        found = encoder.batch_ids(pa.array(texts, pa.string())).to_pylist()
        assert found == [np.array(encode(text or "").ids, "<u4").tobytes() for text in texts]


def test_batches_look_up_distinct_words_once():
    class Counting(WordEncoder):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    encoder = Counting(WORD_VOCABULARY)
    encoder.batch_ids(pa.array(["the cat, the cat.", "the\ncat!"] * 500))
    assert encoder.looked_up == 5


def test_words_met_once_take_no_memory(encode):
    encoder = WordEncoder(WORD_VOCABULARY)
    encoder.ids(" ".join(f"once{i}" for i in range(3000)))
    assert len(encoder) + len(encoder.older) < 30
    encoder.ids("again and again")
    assert "again" in encoder


def test_forgotten_words_encode_the_same(encode):
    encoder = WordEncoder(WORD_VOCABULARY)
    encoder.ROOM = 8
    for text in _texts(100):
        assert encoder.ids(text) == np.array(encode(text).ids, "<u4").tobytes()
        assert len(encoder) + len(encoder.older) <= encoder.ROOM


def test_spliced_chunks_count_like_whole_texts(encode):
    rng = random.Random(10)
    for text in _texts(600):
        assert spliced_count(text, encode, rng.choice([8, 50, 200]), rng.choice([1, 4, 16])) == len(encode(text).ids)


def test_token_counts(spark, encode):
    texts = [None, "", "é x", *_texts(30), "word and " * 9000, "y" * 70_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    for row in token_counts(docs).collect():
        text = texts[row.doc_id] or ""
        tokens = len(encode(text).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 2048)


def test_packing_round_trip(spark, encode):
    rng = random.Random(11)
    texts = [None, "", *("the cat sat " * rng.randrange(1, 900) for _ in range(150)), "on and " * 7000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1), (3, texts[3], 1)]
    placed = defaultdict(list)
    pieces = defaultdict(list)
    for r in packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, offset int")).collect():
        placed[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in placed.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 4096
    for doc_id, text in enumerate(texts):
        ids = np.array([*encode(text or "").ids, 1], "<u4")
        expected = [(s, len(ids[s : s + 4096]), zlib.crc32(ids[s : s + 4096].tobytes())) for s in range(0, len(ids), 4096)]
        found = sorted({(r.start, r.length, r.ids_crc32) for r in pieces[doc_id]})
        assert found == expected and len(pieces[doc_id]) == len(expected) * (1 + (doc_id == 3))
    total = sum(length for parts in placed.values() for _, length in parts)
    assert len(placed) <= 1.05 * total / 4096 + 1


def test_packing_fills_sequences():
    lengths = np.minimum(np.random.default_rng(1).lognormal(6.3, 1.2, 20_000).astype(int) + 1, 4096)
    sequence, _ = pack(lengths, 4096)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 4096
    assert np.bincount(sequence, lengths).max() <= 4096


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(2)
    a, b = rng.random((12, 30)), rng.normal(size=12) + 1
    x = non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and (slope < 1e-6).all() and np.abs(slope[x > 0]).max(initial=0) < 1e-6
