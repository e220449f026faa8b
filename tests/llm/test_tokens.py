"""Token counts and packing against the tokenizers library itself, text by text."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanlake.llm import tokens
from loanlake.llm.packing import pack_documents, pack_lengths
from loanlake.llm.tokens import token_counts

SCHEMA = "doc_id long, text string, digest string, n_tokens int, length int"
FOLDER = os.environ["TOKENIZER_DIR"]
#: Made up for the tests: white space, marks and special strings in odd places.
ODD = [
    "a  b", "a   b", " a", "a ", "  ", "\n", "x\n \ny", "x \n y", "x \n\n y\t", "it's  '  s 've don't", "a  b  c", "a  　b",
    "end<|endoftext|>start", "<|endoftext|>", " <|startoftext|> x", "é ́ İI ΑΣ ΑΣ. ﬀ", "漢字かな 한국어 نص עברית", "\U0001f600\U0001f3fd ok", "a\x0bb\x0cc\x1cd \x1c e\x85f",
    "1234 5.6e7 x=y", "ÀÉ ÊTRE Straße ẞ", "\x00 \x01a", "tab\t tab \t",
    "Word, WORD!! Élan. été;: naïve? don't. ŒUVRE, İstanbul, straße... ΣΑΣ, x'll, ,,, . a.b ﬁn. ǅ, ª, ŉ. ſ",
]


def frame(spark, docs):
    return spark.createDataFrame([(*d, "x", 1, 1) for d in docs], SCHEMA).repartition(3)


def documents():
    rng = random.Random(1)
    docs = list(enumerate(ODD)) + [(100 + i, " ".join(rng.choices(ODD, k=6))) for i in range(60)]
    return docs + [(300, None), (301, ""), (302, "long words " * 3000), (303, "x" * 9000), (304, ODD[0]), (305, "the " * 2047)]


def test_counts_match_the_library_and_fill_the_cache_once(spark, scratch):
    file, docs = f"{FOLDER}/byte_bpe_50k.json", documents()
    tokenizer = Tokenizer.from_file(file)
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in docs}
    for part in (docs[::2], docs, docs):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(frame(spark, part), file, f"{scratch}/cache").collect()}
        assert got == {i: expected[i] for i, _ in part}
    assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for _, t in docs})
    odd = frame(spark, [(None, "a b"), (1, "a b"), (1, "a b"), (None, "c")])
    assert token_counts(odd, file, f"{scratch}/other", limit=1).where("over_limit").count() == 3
    assert token_counts(odd.limit(0), file, f"{scratch}/other").count() == 0


@pytest.mark.parametrize("capacity", [2048, 16])
def test_packing_places_every_token_once(spark, capacity):
    file, docs = f"{FOLDER}/word_bpe_49k.json", documents()
    tokenizer, expected = Tokenizer.from_file(file), {}
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at:at + capacity]
            expected[doc_id, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    rows = pack_documents(frame(spark, docs), file, capacity).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 1


def test_plans_use_every_length_once_and_few_sequences():
    rng = np.random.default_rng(4)
    for capacity, n in ((2048, 100_000), (64, 30), (10, 1000), (2048, 40)):
        counts = np.bincount(np.minimum(capacity, rng.pareto(1.2, n) * capacity / 20 + 1).astype(int), minlength=capacity + 1)
        used, sequences = np.zeros_like(counts), 0
        for times, lengths in pack_lengths(counts, capacity):
            assert sum(a * k for a, k in lengths) <= capacity
            sequences += times
            for a, k in lengths:
                used[a] += times * k
        assert (used == counts).all()
        assert sequences <= 1.01 * (counts @ np.arange(capacity + 1)) / capacity + 2


def test_empty_and_repeated_rows(spark):
    file = f"{FOLDER}/word_bpe_49k.json"
    assert pack_documents(frame(spark, [(1, "x")]).limit(0), file).count() == 0
    assert pack_documents(frame(spark, [(1, "x"), (1, "x"), (None, None)]), file).count() == 3


def test_words_are_encoded_once_among_many_others(monkeypatch):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    encoded, of_word = [], encoder._of_word
    monkeypatch.setattr(encoder, "_of_word", lambda piece: encoded.append(piece) or of_word(piece))
    monkeypatch.setattr(tokens, "REMEMBERED", 5)
    texts = pa.array([" ".join(f"w{chr(97 + i)}{chr(97 + j)}" for j in range(26)) for i in range(4)])
    first = tokens.word_ids(encoder, texts)
    assert tokens.word_ids(encoder, texts) == first == encoder.ids(texts.to_pylist())
    assert len(encoded) == len(set(encoded)) == 4 * 26


def test_ids_stay_right_when_old_words_make_room(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 12)
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    rng = random.Random(3)
    for _ in range(20):
        texts = [" ".join(rng.choices(ODD, k=rng.randrange(4))) for _ in range(3)]
        assert tokens.word_ids(encoder, pa.array(texts)) == encoder.ids(texts)
