"""The stages one after another on a small made-up corpus with odd rows."""

from collections import Counter

import numpy as np

import corpus_pipeline
from loanlake.llm.exact_duplicates import distinct_documents
from loanlake.llm.language import identify_languages
from loanlake.llm.mixing import repeat_documents
from loanlake.llm.near_duplicates import one_per_group
from loanlake.llm.quality import good_documents, quality_scores

SCHEMA = "doc_id long, text string, lang string, source string, score string, row int"


def made_up_corpus():
    rng, docs = np.random.default_rng(8), []
    words = {"en": ["the", "loan", "with", "why"], "de": ["über", "der", "zinß", "ich"]}
    for i in range(400):
        lang = "en" if i % 3 else "de"
        text = " ".join(rng.choice(words[lang], 30)) + f" n{i}."
        docs.append((i, text if i % 5 else text.upper().replace(" ", "!! "), lang, f"s{i % 4}", "x", 1))
    return docs + [(1000, docs[1][1], None, None, "x", 1), (1001, None, "en", "s1", "x", 1), (1002, "", None, "s1", "x", 1), (None, "12 34", "en", "s1", "x", 1)]


def test_stages(spark, scratch):
    docs = made_up_corpus()
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 5 > 0), 0) for i in range(0, 400, 2)] + [(1, None, 0), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    df = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, df, scratch)
    assert kept.columns == df.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len({i for i in range(400) if i % 5 and i in ids}) > 310 and len({i for i in range(0, 400, 5) if i in ids}) < 40
    assert corpus_pipeline.run(spark, scratch).count() > 0


def test_quality_and_language_of_held_out_rows(spark):
    docs = made_up_corpus()
    df = spark.createDataFrame(docs, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(400)], "doc_id long, quality int")
    scores = [r for r in quality_scores(df, labels).where("held_out and doc_id < 400").collect()]
    assert len(scores) > 50 and np.mean([r.predicted == int(r.doc_id % 5 > 0) for r in scores]) > 0.95
    assert {r.score for r in quality_scores(df, labels.limit(0)).collect()} == {0.5}
    found = {r.doc_id: r for r in identify_languages(df).collect()}
    assert np.mean([found[d[0]].lang_pred == d[2] for d in docs[:400] if found[d[0]].held_out]) > 0.98
    assert {found[i].lang_pred for i in (1001, 1002, None)} == {"und"}
    assert {r.lang_pred for r in identify_languages(df.withColumn("lang", df["lang"].substr(9, 1)).where("false")).collect()} == set()


def test_kept_rows_of_both_kinds_of_duplicates(spark):
    rows = [(1, "a b c d e f", "x", "s", "x", 1), (2, "a b c d e f", "x", "s", "x", 1), (2, "a b c d e f", "x", "s", "x", 1), (3, "A b c\nd e f", "x", "s", "x", 2), (4, None, "x", "s", "x", 1), (5, "", "x", "s", "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = distinct_documents(df)
    assert exact.columns == df.columns and Counter(r.doc_id for r in exact.collect()) == {2: 1, 3: 1, 5: 1}
    near = one_per_group(df)
    assert near.columns == df.columns and Counter(r.doc_id for r in near.collect()) == {1: 1, 4: 1, 5: 1}
    assert good_documents(df, spark.createDataFrame([], "doc_id long, quality int")).count() == len(rows)


def test_stages_keep_columns_of_any_name(spark):
    names = ["copies_of", "kept_row", "mix"]
    rows = [(i, f"a b c d e f g {i // 2}", f"s{i % 2}", "w", "x", "y", "z") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names) + ", more string")
    for stage in (distinct_documents, one_per_group, repeat_documents):
        got = stage(df)
        assert got.columns == df.columns
        assert {tuple(r)[3:] for r in got.collect()} == {("w", "x", "y", "z")}
