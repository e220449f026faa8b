"""Mixing to target weights: targets by hand-written resharing, totals near them."""

import random
from collections import defaultdict

from loanlake.llm.mixing import mixed_documents, repeat_documents

SCHEMA = "doc_id long, text string, source string, size int, target string"


def expected_targets(sizes, weights=(5, 2, 1)):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_sources, target = 1.5 * sum(sizes.values()), set(order), {}
    while True:
        shared = sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if left * weight[s] / shared >= 2 * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / shared for s in open_sources}
        target |= {s: 2 * sizes[s] for s in above}
        left, open_sources = left - sum(2 * sizes[s] for s in above), open_sources - above


def test_targets_copies_and_reruns(spark):
    rng = random.Random(2)
    docs = [(i, "wörd " * int(rng.paretovariate(1.1) * 5), rng.choice(["a", "b", "b", "b", "é", "Z", "ｚ", None]), 1, "x") for i in range(900)]
    docs += [(2000, None, "a", 1, "x"), (2001, "", "only empty", 1, "x"), docs[3], docs[3]]
    df = spark.createDataFrame(docs, SCHEMA).repartition(6)
    rows = mixed_documents(df).select("doc_id", "source", "mix.*").collect()
    assert len(rows) == len(docs)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2
    for source, words in expected_targets(dict(sizes)).items():
        assert abs(target[source] - words) < 1e-6 * max(1, words)
        # Near the target, or so near that no document could be taken once more.
        spare = [r["size"] for r in rows if r.source == source and r.copies < 2 and r["size"]]
        assert 0 <= words - taken[source] <= max(0.02 * words, min(spare, default=1)), source
    again = mixed_documents(df.repartition(3)).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert repeat_documents(df).groupBy().count().first()[0] == sum(r.copies for r in rows)
    assert repeat_documents(df).columns == df.columns


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_number_of_jobs_stays_small(spark):
    rng = random.Random(3)
    docs = [(i, "word " * int(rng.paretovariate(1.1) * 5), "abc"[i % 3], 1, "x") for i in range(500)]
    spark.sparkContext.setJobGroup("mixing", "count the jobs of one mix")
    try:
        mixed_documents(spark.createDataFrame(docs, SCHEMA)).collect()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("mixing")) < 70
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
