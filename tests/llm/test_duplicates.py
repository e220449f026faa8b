"""Exact and near duplicates against brute-force versions on made-up texts."""

import hashlib
import random
import re

from loanlake.operators.components import connected_components
from loanlake.llm import near_duplicates
from loanlake.llm.exact_duplicates import exact_duplicate_groups
from loanlake.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, digest string, row string, component int"


def frame(spark, docs):
    return spark.createDataFrame([(*d, "x", "y", 1) for d in docs], SCHEMA).repartition(4)


def made_up_documents(copies=40):
    rng = random.Random(5)
    vocabulary = [f"W{i}" for i in range(400)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 80)))) for i in range(60)]
    for base in (3, 4, 5):  # edited copies, some within the threshold and some just beyond it
        words = " ".join(rng.choices(vocabulary, k=60)).split()
        for i in range(copies):
            edited = list(words)
            for _ in range(rng.randrange(0, 4)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            docs.append((base * 1000 + i, "\n".join(edited).lower() if i % 2 else " ".join(edited)))
    docs += [(9000, None), (9001, ""), (9002, " \n"), (9003, "one two"), (9004, "ONE  two"), (9005, "one"), (9006, docs[5][1]), (9007, "x " * 4000)]
    return docs


def brute_force(docs, shingle):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc_id] = {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[a]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(s), label[d], label[d] == d) for d, s in sets.items()}


def test_near_duplicates_match_brute_force_in_one_chunk_and_in_many(spark):
    docs = made_up_documents()
    for chunk in (1000, 7):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame(spark, docs), 4, 80, chunk).collect()}
        assert got == brute_force(docs, 4)


def test_near_duplicates_of_long_texts_in_chunks_by_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_SHINGLES", 5000)
    rng = random.Random(8)
    words = [f"w{i}" for i in rng.choices(range(5000), k=3000)]
    docs = [(i, " ".join(words[i * 40:] + [str(i)] * i)) for i in range(12)] + [(99, "a b c d e")]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame(spark, docs)).collect()}
    assert got == brute_force(docs, 5)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (7, "other words"), (None, None)]
    got = sorted(map(str, near_duplicate_groups(frame(spark, rows)).collect()))
    assert got == sorted([
        "Row(doc_id=None, n_shingles=2, component_id=7, kept=False)", "Row(doc_id=7, n_shingles=2, component_id=7, kept=True)",
        "Row(doc_id=7, n_shingles=2, component_id=7, kept=True)", "Row(doc_id=7, n_shingles=1, component_id=7, kept=True)",
        "Row(doc_id=None, n_shingles=0, component_id=None, kept=True)"])
    assert near_duplicate_groups(frame(spark, rows).limit(0)).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(0, 100)] + [(500 + i, 500) for i in range(1, 200)] + [(-5, -5)]
    got = dict(connected_components(spark.createDataFrame(edges, "x long, y long")).collect())
    assert got == {i: 0 for i in range(101)} | {500 + i: 500 for i in range(200)}


def test_components_that_are_stars_take_few_jobs(spark):
    edges = [(i % 7, i) for i in range(7, 300)]
    spark.sparkContext.setJobGroup("stars", "count the jobs for finished components")
    try:
        assert dict(connected_components(spark.createDataFrame(edges, "x long, y long")).collect()) == {i: i % 7 for i in range(300)}
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("stars")) < 12
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_exact_duplicates_with_and_without_spill_files(spark):
    docs = made_up_documents(10) + [(9100, None), (9101, "x " * 4000), (9102, "x " * 4000 + "y")]
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(text or "", []).append(doc_id)
    expected = {d: (max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    for limit in (1 << 20, 2000):
        got = {r.doc_id: tuple(r)[1:] for r in exact_duplicate_groups(frame(spark, docs), limit).collect()}
        assert got == expected
    assert exact_duplicate_groups(frame(spark, docs).limit(0)).count() == 0


def test_exact_duplicates_of_odd_rows(spark):
    got = sorted(map(str, exact_duplicate_groups(frame(spark, [(None, "t"), (1, "t"), (1, "t"), (None, "u")])).select("doc_id", "keep_id", "group_size", "kept").collect()))
    assert got == ["Row(doc_id=1, keep_id=1, group_size=3, kept=True)"] * 2 + [
        "Row(doc_id=None, keep_id=1, group_size=3, kept=False)", "Row(doc_id=None, keep_id=None, group_size=1, kept=True)"]
