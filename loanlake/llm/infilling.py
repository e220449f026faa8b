"""Fill-in-the-middle training texts: each text cut in three, its middle moved to the end.

A text's lines are dealt to prefix, middle and suffix at two cuts drawn from a
hash of its id, so a rerun cuts alike.  Either the prefix leads, marked
`<P>`prefix`<S>`suffix`<M>`middle (form `psm`), or the suffix does, as
`<S>`suffix`<P>`prefix`<M>`middle (form `spm`).  Texts that are empty or hold
a mark themselves stay as they are (form `plain`).

Whole Arrow batches are worked on at once: all lines of a batch lie in one
flat array, each with its text's number and its own place in that text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.shared import slices

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")


def _draws(seed: int) -> Column:
    """Four unsigned 32-bit numbers from a document's id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _modulo(values: pa.Array, by: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, by), by))


def _joined(lines: pa.Array, owner: pa.Array, chosen: pa.Array, texts: int) -> pa.Array:
    """The chosen lines of each text as one string."""
    ends = np.searchsorted(np.asarray(pc.filter(owner, chosen)), np.arange(texts + 1))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.filter(lines, chosen)), "")


def rearranged(text: pa.Array, draws: pa.Array, percent: int, suffix_first: int) -> dict[str, pa.Array]:
    """New texts, forms and sizes of a batch of texts, none of them null."""
    parts = pc.split_pattern(text, "\n")
    lengths, owner, flat = pc.list_value_length(parts), pc.list_parent_indices(parts), pc.list_flatten(parts)
    place = pc.subtract(pa.array(np.arange(len(flat)), pa.int64()), pc.take(pc.cast(parts.offsets, pa.int64()), owner))
    last = pc.equal(place, pc.take(pc.subtract(lengths, 1), owner))
    lines = pc.binary_join_element_wise(flat, pc.if_else(last, "", "\n"), "")
    # A text that ends in a line break has no further line after it.
    n = pc.subtract(pc.cast(lengths, pa.int64()), pc.cast(pc.or_(pc.ends_with(text, "\n"), pc.equal(text, "")), pa.int64()))

    h1, h2, h3, h4 = (pc.list_element(draws, i) for i in range(4))
    cuts = [_modulo(h, pc.add(n, 1)) for h in (h1, h2)]
    first, second = (pc.take(cut(*cuts), owner) for cut in (pc.min_element_wise, pc.max_element_wise))
    in_prefix, in_suffix = pc.less(place, first), pc.greater_equal(place, second)
    prefix, suffix, middle = (_joined(lines, owner, chosen, len(text)) for chosen in (
        in_prefix, in_suffix, pc.invert(pc.or_(in_prefix, in_suffix))))

    marked = pc.match_substring_regex(text, "|".join(MARKS))
    plain = pc.or_(pc.or_(pc.equal(text, ""), marked), pc.greater_equal(_modulo(h3, 100), percent))
    spm = pc.less(_modulo(h4, 100), suffix_first)
    leading_suffix = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    leading_prefix = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    missing = pa.scalar(None, pa.int64())
    return {
        "text": pc.if_else(plain, text, pc.if_else(spm, leading_suffix, leading_prefix)),
        "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        "n": n,
        "prefix_chars": pc.if_else(plain, missing, pc.cast(pc.utf8_length(prefix), pa.int64())),
        "middle_chars": pc.if_else(plain, missing, pc.cast(pc.utf8_length(middle), pa.int64())),
    }


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Documents rearranged for infilling: doc_id, text, form, n (lines), prefix_chars, middle_chars.

    `percent` of the documents are rearranged, and of these `suffix_first`
    percent lead with the suffix.  Takes doc_id and text; other columns are
    ignored.  A null text counts as empty.  Equal rows give equal results.
    prefix_chars and middle_chars count code points and are null for plain texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch["doc_id"], **rearranged(batch["text"], batch["draws"], percent, suffix_first)})

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), _draws(seed).alias("draws"))
    return texts.mapInArrow(rearrange, f"doc_id {kind}, text string, form string, n long, prefix_chars long, middle_chars long")


def original_text(text: str | Column, form: str | Column) -> Column:
    """The text that `fill_in_middle` was given, from its new text and form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    parts = F.split(text, "|".join(MARKS))
    ordered = F.when(form == "psm", F.array(parts[1], parts[3], parts[2])).when(form == "spm", F.array(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", text).otherwise(F.array_join(ordered, ""))
