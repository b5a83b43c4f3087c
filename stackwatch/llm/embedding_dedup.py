"""Near-duplicate vectors by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.graph import connected_components
from stackwatch.llm.links import spanning_links
from stackwatch.llm.tables import written

MIN_COSINE = 0.93
N_TREES = 6
#: Vectors that a leaf is meant to hold.
LEAF_ROWS = 1_000
#: Vectors of a leaf that a task compares at once; a larger leaf is compared block by block.
BLOCK_ROWS = 4_000
#: Half the width of the overlap at a split, in typical distances of two just similar vectors.
OVERLAP = 0.5


def _signs(node: np.ndarray, dim: int) -> np.ndarray:
    """The random direction of each tree node: ``dim`` signs from hashes of the node's number."""
    lanes = np.arange(1, ceil(dim / 64) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = node[:, None] * np.uint64(0xBF58476D1CE4E5B9) + lanes
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    h ^= h >> np.uint64(31)
    return np.unpackbits(np.ascontiguousarray(h).view(np.uint8), axis=1)[:, :dim].astype(np.int8) * 2 - 1


def tree_leaves(vectors: np.ndarray, depth: np.ndarray, centre: np.ndarray, tree: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of one tree that each vector falls into, as ``(row, leaf)``.

    From the root down, each node splits its vectors by a random plane through
    ``centre``; a vector near the plane goes to both sides. A row goes down
    ``depth`` levels. The leaf number holds the tree and the path.
    """
    shifted = vectors - centre
    margin = OVERLAP * sqrt((2 - 2 * min_cosine) / max(1, vectors.shape[1]))
    row = np.arange(len(vectors))
    node = np.full(len(vectors), (tree << 40) | 1, np.uint64)
    base = np.uint64(tree << 40)
    for level in range(int(depth.max(initial=0))):
        going = depth[row] > level
        place = np.zeros(len(row))
        place[going] = (shifted[row[going]] * _signs(node[going], vectors.shape[1])).sum(axis=1) / sqrt(vectors.shape[1])
        path = (node - base) * np.uint64(2)
        left, right = going & (place < margin), going & (place >= -margin)
        row = np.concatenate([row[~going], row[left], row[right]])
        node = np.concatenate([node[~going], base + path[left], base + path[right] + np.uint64(1)])
    return row, node.astype(np.int64)


def _first_common(leaves: np.ndarray, a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether ``leaf`` is the smallest leaf that the vectors of each pair share; unused places hold negative numbers, all different."""
    first = np.ones(len(a), bool)
    for k in range(leaves.shape[1]):
        code = leaves[a, k]
        earlier = np.flatnonzero((code >= 0) & (code < leaf) & first)
        first[earlier] &= ~(leaves[b[earlier]] == code[earlier, None]).any(axis=1)
    return first


def compare_leaf(vectors: np.ndarray, weights: np.ndarray, leaves: np.ndarray, leaf: int, side: np.ndarray | None, min_cosine: float):
    """Compare the vectors of a leaf: for each, the weight of its partners that no smaller leaf counts, and the smallest row it is connected to.

    Two blocks of a large leaf come with ``side``, which says to which of them a
    row belongs; then only rows of different blocks are compared.
    """
    n = len(vectors)
    counted, links = np.zeros(n, np.int64), [np.zeros((2, 0), np.int64)]
    for start in range(0, n, 500):
        part = vectors[start : start + 500]
        a, b = np.nonzero(part @ vectors[start:].T >= min_cosine)
        a, b = a + start, b + start
        use = a < b if side is None else (a < b) & (side[a] != side[b])
        a, b = a[use], b[use]
        links.append(np.stack(spanning_links(a, b, n)))
        new = np.concatenate([_first_common(leaves, a[i : i + 100_000], b[i : i + 100_000], leaf) for i in range(0, len(a), 100_000)] or [np.zeros(0, bool)])
        counted += np.bincount(a[new], weights[b[new]], n).astype(np.int64) + np.bincount(b[new], weights[a[new]], n).astype(np.int64)
    root = np.arange(n)
    low, high = spanning_links(*np.concatenate(links, axis=1), n)
    root[high] = low
    return counted, root


def vector_groups(
    table: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label", min_cosine: float = MIN_COSINE, n_trees: int = N_TREES
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (the id is that smallest one).

    Equal vectors are merged first, with their number as weight. A forest of
    random-projection trees then brings similar vectors together: each label has
    as many levels as it needs for leaves of about ``LEAF_ROWS`` vectors, and
    vectors near a split go to both sides. Within a leaf all cosines are computed
    in double precision. A larger leaf is cut into blocks and every pair of
    blocks compared, so no leaf is too large for a task and none is thinned out.
    A link found in several leaves counts in the first of them; a task returns
    one row per vector, not the pairs.

    Rows with a null label, or with a vector that is null, empty, all zero or
    holds a null or non-finite number, link with nothing. Only vectors of equal
    length are compared. A pair just at the limit can be missed if all trees
    part it; with the default forest that is rare.
    """
    # Vectors are kept and sent as stored, since single precision takes half the room, and compared in double precision.
    stored = "array<float>" if table.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    values = F.col("v").cast("array<double>")
    good = F.coalesce(
        F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0),
        F.lit(False),
    )
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast(stored).alias("v")).withColumn("good", good)
    # Rows of equal label and vector share a key of 128 bits.
    keys = [F.xxhash64("label", values).alias("k1"), F.xxhash64(F.lit("second"), values, "label").alias("k2")]
    members = written(rows.select("vec_id", F.when(F.col("good"), F.struct(*keys)).alias("k")).select("vec_id", "k.*"), "vector-keys")
    unique = written(
        rows.where("good").select(*keys, "label", "v").groupBy("k1", "k2").agg(F.first("label").alias("label"), F.first("v").alias("v"), F.count(F.lit(1)).alias("weight")), "vectors"
    )

    dims = [r[0] for r in unique.groupBy(F.size("v")).count().orderBy(F.desc("count")).limit(1).collect()]
    width = dims[0] if dims else 1
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    mean = [F.avg(F.element_at("v", i + 1).cast("double") / F.col("norm")) for i in range(width)]
    centre = np.nan_to_num(np.array(unique.where(F.size("v") == width).withColumn("norm", norm).where("norm > 0").agg(*mean).first(), dtype=np.float64))
    sizes = unique.groupBy("label").agg(F.greatest(F.ceil(F.log2(F.count(F.lit(1)) / LEAF_ROWS)), F.lit(0)).cast("int").alias("depth"))

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("v")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                x = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                x = _normalised(x)
                depth = batch.column("depth").take(pa.array(at)).to_numpy(zero_copy_only=False)
                middle = centre if length == width else np.zeros(length)
                found = [tree_leaves(x, depth, middle, t, min_cosine) for t in range(n_trees)]
                row, leaf = (np.concatenate(part) for part in zip(*found))
                order = np.lexsort((leaf, row))
                ends = np.searchsorted(row[order], np.arange(len(at) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(at)) for c in ("k1", "label", "v", "weight")] + [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order]))],
                    names=["k1", "label", "v", "weight", "leaves"],
                )

    label_type = unique.schema["label"].dataType.simpleString()
    placed = unique.join(sizes, "label").select("k1", "label", "v", "weight", "depth").mapInArrow(
        grow, f"k1 long, label {label_type}, v {stored}, weight long, leaves array<long>"
    )
    placed = written(placed, "vector-leaves")
    in_leaf = placed.withColumn("leaf", F.explode("leaves")).withColumn("length", F.size("v"))
    key = ["label", "length", "leaf"]
    blocks = in_leaf.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("k1", "leaf"), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    tasks = (
        in_leaf.join(blocks, key)
        .withColumn("block", block)
        .withColumn("other", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )

    def compare(group: pa.Table) -> pa.Table:
        length = group["length"][0].as_py()
        x = _normalised(group["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
        lists = group["leaves"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        leaves = -1 - np.arange(len(x) * lengths.max(), dtype=np.int64).reshape(len(x), -1)
        leaves[np.arange(lengths.max()) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        ids, low, high = group["k1"].to_numpy(), group["low"][0].as_py(), group["high"][0].as_py()
        side = None if low == high else group["block"].to_numpy() == high
        counted, root = compare_leaf(x, group["weight"].to_numpy(), leaves, group["leaf"][0].as_py(), side, min_cosine)
        linked = np.flatnonzero((counted > 0) | (root != np.arange(len(x))))
        return pa.table({"k1": ids[linked], "n": counted[linked], "root": ids[root[linked]]})

    links = written(tasks.groupBy(*key, "low", "high").applyInArrow(compare, "k1 long, n long, root long"), "vector-links")
    partners = links.groupBy("k1").agg(F.sum("n").alias("n"))
    groups = connected_components(links, "k1", "root").withColumnRenamed("node", "k1")
    same = members.where("k1 is not null").groupBy("k1").agg(F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("weight"))
    classes = same.join(partners, "k1", "left").join(groups, "k1", "left").withColumn("component", F.coalesce("component", "k1"))
    named = classes.join(classes.groupBy("component").agg(F.min("smallest").alias("component_id")), "component").select(
        "k1", (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id"
    )
    return members.join(named, "k1", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def _normalised(x: np.ndarray) -> np.ndarray:
    """Rows at length one; scaled by the largest number first, so that squares neither overflow nor vanish."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))
