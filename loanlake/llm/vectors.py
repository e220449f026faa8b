"""Links between near-equal embeddings by dual traversal of cover trees.

On unit vectors a cosine of at least c is a distance of at most sqrt(2 - 2c).
Vectors are dealt to top nodes by their nearest centre.  Each node is the root
of a cover tree: nested levels with halving radii, where every level's centres
cover the level below.  Two trees are walked together; a pair of nodes whose
centres lie farther apart than both covering radii and the distance sought is
dropped with all pairs under it.  Most vectors far from all others end as nodes of
their own, so this bound is what takes the time: it is one product in single
precision, with slack for its rounding.  What is left is compared in double
precision, so the links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.components import connected_components
from loanlake.sources.lake import stored

#: Vectors in a top node on average, and top nodes at most; their centres reach the Spark driver.
NODE_ROWS, TOP_NODES = 16384, 4096
#: Radii of the levels below a root; nodes below the last are compared whole.  Wider levels
#: would hold unrelated vectors together, whose radius then prunes nothing.
RADII = (0.5, 0.25, 0.125)
#: Slack for rounding in bounds; it never adds or drops a link.
_SLACK = 1e-6


@dataclass
class Node:
    """A centre, the farthest member's distance from it, and the nodes of the next level."""

    members: np.ndarray
    centre: int
    radius: float
    children: list[Node] = field(default_factory=list)

    @classmethod
    def build(cls, units: np.ndarray, members: np.ndarray, level: int = 0) -> Node:
        if len(members) == 1:
            return cls(members, int(members[0]), _SLACK)
        distance = _distances(units[members[:1]], units[members])[0]
        node = cls(members, int(members[0]), float(distance.max()) + _SLACK)
        if level < len(RADII) and node.radius > RADII[-1]:
            owner = _cover(units[members], RADII[level])
            order = np.argsort(owner, kind="stable")
            groups = np.split(members[order], np.flatnonzero(np.diff(owner[order])) + 1)
            node.children = [cls.build(units, group, level + 1) for group in groups]
        return node


def _cover(units: np.ndarray, radius: float) -> np.ndarray:
    """Number of a centre within about `radius` of each row; a row that none covers becomes a centre."""
    units, least = units.astype(np.float32), np.float32(1 - radius**2 / 2)  # nodes measure their own radius
    owner, centres = np.empty(len(units), np.int64), []
    for first in range(0, len(units), 512):
        block = units[first:first + 512]
        free = np.ones(len(block), bool)
        if centres:
            near = block @ units[centres].T
            nearest = near.argmax(1)
            owner[first:first + 512] = nearest
            free = near[np.arange(len(block)), nearest] < least
        inside = block @ block.T >= least
        for i in np.flatnonzero(free).tolist():
            if free[i]:
                taken = inside[i] & free
                taken[i] = True
                owner[first:first + 512][taken] = len(centres)
                centres.append(first + i)
                free &= ~taken
    return owner


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def _leaf_pairs(units: np.ndarray, a: Node, b: Node, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Member lists of the node pairs that the bounds leave over."""
    if not a.children or not b.children:
        yield a.members, b.members
        return
    # |x - y| <= r + s, where r includes the reach, is x.y + r*r/2 + r*s + s*s/2 >= 1: one product of longer vectors.
    r, s = (np.array([[c.radius] for c in n.children]) for n in (a, b))
    r += reach + _SLACK
    left = np.hstack([units[[c.centre for c in a.children]], r * r / 2, r, np.ones_like(r)]).astype(np.float32)
    right = np.hstack([units[[c.centre for c in b.children]], np.ones_like(s), s, s * s / 2]).astype(np.float32)
    least = np.float32(1 - _SLACK * right.shape[1])
    for first in range(0, len(left), 512):
        start = first if a is b else 0  # pairs within one node are met once
        for i, j in np.argwhere(left[first:first + 512] @ right[start:].T >= least).tolist():
            if a is not b or i <= j:
                yield from _leaf_pairs(units, a.children[first + i], b.children[start + j], reach)


def _unit(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows of length 1, padded with zeros to the longest, or to `width` if that is more."""
    lengths = np.asarray(pc.list_value_length(vectors))
    rows = np.zeros((len(lengths), max(width, lengths.max())))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _visit(centres: np.ndarray, nodes: np.ndarray, cosine: float):
    """Send a vector to its own node and to each that may hold something within reach.

    Rows of `nodes` are (node, part, radius).  Two nodes meet under the lower
    and the higher of their places; `side` tells which of the two a vector is from.
    """
    reach = float(np.sqrt(2 - 2 * cosine)) + _SLACK

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, places = nodes[:, 0].astype(int), {(int(n), int(p)): i for i, (n, p, _) in enumerate(nodes)}
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                own = np.array([places[x] for x in zip(batch["node"].to_pylist(), batch["part"].to_pylist())], np.int32)
                near = _to_centres(batch["embedding"], centres)[:, top] <= nodes[:, 2] + reach
                near[np.arange(len(own)), own] = True
                row, to = np.nonzero(near)
                rows = batch.select(["key", "embedding", "copies"]).take(pa.array(row))
                yield pa.record_batch([*rows.columns, *(pa.array(c.astype(np.int32)) for c in (np.minimum(own[row], to), np.maximum(own[row], to), own[row] > to))],
                                      names=["key", "embedding", "copies", "low", "high", "side"])

    return visit


def _links(cosine: float):
    """Links within one top node, or between two, from the rows of both."""
    reach = float(np.sqrt(2 - 2 * cosine))

    def links(table: pa.Table) -> pa.Table:
        units, side = _unit(table["embedding"]), table["side"].to_numpy()
        copies, count, label = table["copies"].to_numpy(), np.zeros(len(units), np.int64), np.arange(len(units))
        roots = [Node.build(units, np.flatnonzero(side == s)) for s in np.unique(side)]
        if len(roots) == 2 or table["low"][0] == table["high"][0]:
            for a, b in _leaf_pairs(units, roots[0], roots[-1], reach):
                for first in range(0, len(a), 1024):
                    part = a[first:first + 1024]
                    linked = units[part] @ units[b].T >= cosine
                    if a is b:
                        linked[np.arange(len(part)), np.arange(first, first + len(part))] = False
                    count[part] += linked @ copies[b]
                    if a is not b:
                        count[b] += copies[part] @ linked
                    for i in np.flatnonzero(linked.any(1)).tolist():
                        joined = np.unique(label[b[linked[i]]])
                        if len(joined) > 1 or joined[0] != label[part[i]]:
                            joined = np.append(joined, label[part[i]])
                            label[np.isin(label, joined)] = joined.min()
        found = np.flatnonzero(count)
        keys = table["key"].to_numpy()
        return pa.table({"key": keys[found], "links": count[found], "other": keys[label[found]]})

    return links


def _top_nodes(classes: DataFrame, node_rows: int) -> tuple[np.ndarray, int]:
    """A few vectors, drawn by hash, as centres; their number follows the table's up to TOP_NODES."""
    total = classes.count()
    wanted = min(TOP_NODES, -(-total // node_rows))
    draw = F.pmod("key", F.lit(1 << 30)) / float(1 << 30)
    rows = classes.where(draw <= 2 * (wanted + 3) / max(1, total)).orderBy("key").limit(wanted).select("embedding").toArrow()["embedding"]
    return (_unit(rows) if len(rows) else np.ones((1, 1))), total


def _to_centres(vectors: pa.Array, centres: np.ndarray) -> np.ndarray:
    """Distance of each vector to each centre; the shorter ones are padded."""
    units = _unit(vectors, centres.shape[1])
    return _distances(units, np.pad(centres, ((0, 0), (0, units.shape[1] - centres.shape[1]))))


def _assign(centres: np.ndarray):
    """Deal vectors to their nearest centre."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                near = _to_centres(batch["embedding"], centres)
                yield pa.record_batch({
                    "key": batch["key"], "embedding": batch["embedding"], "copies": batch["copies"],
                    "node": pa.array(near.argmin(1).astype(np.int32)), "distance": pa.array(near.min(1))})

    return assign


def near_equal_vectors(vectors: DataFrame, cosine: float = 0.9, node_rows: int = NODE_ROWS) -> DataFrame:
    """Link vectors with a cosine of at least `cosine`; return vec_id, n_links, component_id and kept.

    Takes vec_id (long) and embedding (array of numbers); other columns are
    ignored.  Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing.  A shorter vector counts as padded with
    zeros.  n_links counts other rows, equal vectors included.  A null vec_id
    is passed over as a component id unless its component has no other.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.expr("transform(embedding, x -> cast(x as double))").alias("embedding"))
    vectors = vectors.withColumn("key", F.when(F.expr(finite), F.xxhash64("embedding")))
    # Equal vectors are compared once.
    classes = stored(vectors.where("key is not null").groupBy("key").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies")), "vectors")
    centres, total = _top_nodes(classes, node_rows)
    placed = stored(classes.mapInArrow(_assign(centres), "key long, embedding array<double>, copies long, node int, distance double"), "placed")
    # Large nodes are dealt on by hash, so that no task holds a whole cluster.
    limit = 2 * max(node_rows, -(-total // TOP_NODES))
    parts = placed.groupBy("node").agg(F.ceil(F.count("*") / limit).cast("int").alias("parts"))
    placed = placed.join(F.broadcast(parts), "node").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))  # at most TOP_NODES rows
    radii = placed.groupBy("node", "part").agg(F.max("distance").alias("radius"))
    # At most TOP_NODES rows and one more per `limit` vectors, so never over 2 * TOP_NODES.
    nodes = np.array([tuple(row) for row in radii.orderBy("node", "part").collect()]).reshape(-1, 3)
    visits = placed.mapInArrow(_visit(centres, nodes, cosine), "key long, embedding array<double>, copies long, low int, high int, side int")
    links = stored(visits.groupBy("low", "high").applyInArrow(_links(cosine), "key long, links long, other long"), "links")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("key", "other")).withColumnRenamed("node", "key")
    classes = classes.select("key", "copies").join(counts, "key", "left").join(components, "key", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    rows = vectors.select("vec_id", "key").join(classes, "key", "left")
    lowest = rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return rows.join(lowest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
