"""Infilling texts against a plain cut of each text, and back."""

import hashlib
import re

from pyspark.sql import functions as F

from loanlake.llm.infilling import fill_in_middle, original_text

#: Made up for the test: line breaks and marks in odd places.
ODD = ["", None, "\n", "\n\n", "a", "a\n", "\na", "a\n\nb\n", "é\r\n漢字\n\U0001f600", "x <S> y\nz", "<P>", "<\nS>\n<", "one\ntwo\nthree\nfour\n", "line\n" * 5000, "w " * 90_000]


def plain_cut(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return text, "plain", len(lines), None, None, text
    if h4 % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle), text
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle), text


def test_texts_are_cut_by_their_ids_and_come_back(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(ODD * 12)] + [(None, "a\nb\n", "x", 1), (3, "a\nb\n", "x", 1), (3, "a\nb\n", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    for percent, suffix_first in ((100, 50), (60, 10)):
        got = fill_in_middle(docs, percent, suffix_first).withColumn("back", original_text("text", "form")).collect()
        expected = [(i, *plain_cut(i, text, percent, suffix_first)) for i, text, *_ in rows]
        assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
        assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert fill_in_middle(docs).where(F.col("doc_id") == "x").count() == 0
