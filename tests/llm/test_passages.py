"""Repeated-passage removal against a brute-force version."""

import hashlib
import random
import re

from loanlake.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, row string, bucket int"


def brute_force(docs, window):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                keep[i:i + window] = [False] * window
            seen.add(key)
        kept = " ".join(w for w, k in zip(words, keep) if k)
        out[doc_id] = (len(words), len(words) - sum(keep), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up_documents():
    rng = random.Random(3)
    passage = [f"license{i}" for i in range(30)]
    docs = []
    for i in range(120):
        words = [rng.choice(["the", "a", "über", "loan", "of", "rate", f"w{rng.randrange(9)}"]) for _ in range(rng.randrange(0, 60))]
        if i % 3:
            words[len(words) // 2:len(words) // 2] = passage
        docs.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    docs += [(200, None), (201, ""), (202, " \t "), (203, "same " * 500), (204, "same " * 300), (205, docs[7][1]), (206, "no split " * 9)]
    return docs


def test_matches_brute_force_with_common_passages_split(spark):
    docs = made_up_documents()
    for window, bucket, share in ((20, 400_000, 0.001), (5, 300, 0.02), (1, 50, 0.5)):
        df = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA).repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(df, window, bucket, share).collect()}
        assert got == brute_force(docs, window)


def test_repeated_and_null_rows(spark):
    text = " ".join(f"word{i}" for i in range(25))
    rows = [(5, text), (5, text), (None, text), (6, text), (6, "short")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed) for r in remove_repeated_passages(df).collect())
    assert got == [(-1, 0), (5, 25), (5, 25), (6, 0), (6, 25)]
    assert remove_repeated_passages(df.limit(0)).count() == 0
