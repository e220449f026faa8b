"""Likeness to a target and the draw against plain loops over the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from loanlake.llm.resampling import importance_ranks, resampled_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank string, place int"


def plain_buckets(text, buckets, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_ranks(docs, target, percent, least_words, buckets, longest):
    found = [(i, *plain_buckets(text, buckets, longest)) for i, text, *_ in docs]
    corpus = Counter(b for *_, runs in found for b in runs)
    wanted = Counter(b for text in target for b in plain_buckets(text, buckets, longest)[1])
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + buckets) / ((corpus[b] + 1) * (all_wanted + buckets)))) for b in range(buckets)]
    rows = []
    for i, words, runs in found:
        weight = sum(gain[b] for b in runs)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    ranked = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for place, row in enumerate(ranked[:percent * len(ranked) // 100], 1):
        row[5] = place
    return sorted(map(tuple, rows), key=repr)


def test_ranks_match_a_plain_draw(spark):
    rng = random.Random(3)
    words = ["Tree", "tree", "a", "é", "x1", "don't", "漢字", "--", "Zeta_9", "\x00", "river"]
    docs = [(i, rng.choice(" \n.,").join(rng.choices(words, k=rng.randrange(60))), "x", 1) for i in range(300)]
    docs += [(1000, None, "x", 1), (1001, "", "x", 1), (1002, "river " * 40_000, "x", 1), (1003, "y" * 300_000, "x", 1), (None, "tree river " * 30, "x", 1), (5, docs[5][1], "x", 1)]
    target = ["river tree", None, "", "Zeta river"]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    for percent, least, buckets, longest in ((10, 20, 10_000, 1), (35, 5, 64, 3), (100, 0, 7, 2)):
        got = importance_ranks(frame, wanted, percent, least, buckets, longest)
        assert sorted(map(tuple, got.collect()), key=repr) == plain_ranks(docs, target, percent, least, buckets, longest)


def test_drawn_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, f"{'river' if i % 2 else 'tree'} " * 30, "x", i) for i in range(40)], SCHEMA)
    target = spark.createDataFrame([("river " * 50,)], "text string")
    drawn = resampled_documents(docs, target, percent=25)
    assert drawn.columns == docs.columns
    assert all(r.place % 2 for r in drawn.collect()) and drawn.count() == 10
    assert importance_ranks(docs.limit(0), target).count() == 0
    assert importance_ranks(docs, target.limit(0)).count() == 40
