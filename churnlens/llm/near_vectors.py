"""Near-duplicate embeddings by cosine, compared exactly in tiles.

Vectors are turned to their principal axes, where the first few carry most of
the product. Two blocks are multiplied along these first; the norms of what is
left bound the rest, and only vectors that can still reach the threshold are
multiplied in full. Blocks follow the first axis, and those too far apart on it
never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import connected_components, read_table
from churnlens.sources.sinks import materialize

_BLOCK = 8192
_STRIP = 1024


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(-1, width)


def _unit(rows: np.ndarray) -> np.ndarray:
    largest = np.abs(rows).max(axis=1, keepdims=True)  # keeps tiny and huge vectors in range
    rows = rows / largest
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of all unit vectors, the strongest first, as columns; partitions send one small matrix each."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _unit(_matrix(batch.column("embedding"), width))
            total += rows.T @ rows
        places = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], names=["place", "value"])

    sums = vectors.select("embedding").mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    product = np.zeros(width * width)
    for row in sums.collect():
        product[row["place"]] = row["value"]
    return np.linalg.eigh(product.reshape(width, width))[1][:, ::-1]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what the links ``a[i]``-``b[i]`` connect: every node with its smallest."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, label[u], low)
        np.minimum.at(new, label[v], low)
        new = new[new[label]]
        if (new == label).all():
            break
        label = new
    return nodes[label != np.arange(len(nodes))], nodes[label[label != np.arange(len(nodes))]]


def block_links(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float, leading: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows with a cosine of at least ``least``, strip by strip."""
    turned = [(x @ axes).astype(np.float32) for x in (left, right)]
    rest = [np.sqrt((t[:, leading:] ** 2).sum(axis=1)) for t in turned]
    heads = [np.ascontiguousarray(t[:, :leading]) for t in turned]
    for begin in range(0, len(left), _STRIP):
        strip = slice(begin, begin + _STRIP)
        # Leading products plus the largest possible rest; float error stays far below the slack.
        bound = np.column_stack([heads[0][strip], rest[0][strip]]) @ np.column_stack([heads[1], rest[1]]).T
        open_pairs = bound >= least - 1e-4
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        if len(rows):
            i, j = np.nonzero(left[strip][rows] @ right[columns].T >= least)
            yield rows[i] + begin, columns[j]


def near_vector_components(
    vectors: DataFrame, least: float = 0.95, block: int = _BLOCK, leading: int = 16
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vec_id`` and ``embedding``.

    Vectors link when their cosine, in double precision, is at least ``least``.
    NULL or zero vectors and those with a NULL or non-finite component link with
    nothing; vectors of each length are compared among themselves. Equal vectors
    are compared once and counted as often as they occur.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    lengths = usable.groupBy(F.size("embedding").alias("width")).count().where("count > 1").orderBy("width").collect()
    members = None
    for width in (row["width"] for row in lengths):
        found = _members(usable.where(F.size("embedding") == width), width, least, block, leading)
        members = found if members is None else members.union(found)
    if members is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first_id", "vec_id").alias("component_id"),
    )


def _members(usable: DataFrame, width: int, least: float, block: int, leading: int) -> DataFrame:
    """``vec_id``, ``first_id`` (of equal vectors), ``copies``, ``component_id`` and ``links`` of vectors of one length."""
    keyed = usable.withColumn("key", F.struct(F.xxhash64("embedding"), F.hash("embedding")))
    classes = keyed.groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    keyed = materialize(keyed.join(classes, "key").select("vec_id", "first_id", "copies", "embedding"), "vectors")
    distinct = keyed.where("vec_id = first_id").dropDuplicates(["vec_id"])

    axes = principal_axes(distinct, width)
    first_axis = axes[:, 0]
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    along = F.aggregate(
        F.zip_with("embedding", F.array(*[F.lit(float(a)) for a in first_axis]), lambda x, a: x * a), F.lit(0.0), lambda s, x: s + x
    )
    placed = distinct.withColumn("along", F.coalesce(F.try_divide(along, norm), F.lit(0.0)))
    blocks = -(-distinct.count() // block)
    cuts = sorted(set(placed.agg(F.percentile_approx("along", F.array(*[F.lit(i / blocks) for i in range(1, blocks + 1)]), 100_000)).first()[0]))[:-1]
    # Unit vectors with this cosine are at most so far apart, on every axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6
    last_met = np.searchsorted(cuts, [*(c + reach for c in cuts), np.inf], side="left").tolist()
    number = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<double>"), lambda c: c < F.col("along")))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        data = _matrix(rows.column("embedding").combine_chunks(), width)
        kept = np.stack([rows.column(c).to_numpy() for c in ("vec_id", "copies")])
        return pa.table(
            {
                "block": [rows.column("block")[0].as_py()], "ids": [kept.astype("<i8").tobytes()],
                "data": [data.astype("<f8").tobytes()],
            },
            schema=pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())]),
        )

    packed = materialize(
        placed.withColumn("block", number).select("block", "vec_id", "copies", "embedding")
        .groupBy("block").applyInArrow(pack, "block int, ids binary, data binary"),
        "blocks",
    )
    meets = packed.withColumn(
        "other", F.explode(F.sequence("block", F.element_at(F.array(*map(F.lit, last_met)), F.col("block") + 1)))
    )
    right = packed.select(F.col("block").alias("other"), F.col("ids").alias("other_ids"), F.col("data").alias("other_data"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, copies), (other_ids, other_copies) = (
                    np.frombuffer(row[c], "<i8").reshape(2, -1) for c in ("ids", "other_ids")
                )
                left, right = (_unit(np.frombuffer(row[c], "<f8").reshape(-1, width)) for c in ("data", "other_data"))
                counts, other_counts = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
                links = [(ids[:0], ids[:0])]
                for i, j in block_links(left, right, axes, least, leading):
                    if row["block"] == row["other"]:
                        i, j = i[i != j], j[i != j]
                        counts += np.bincount(i, other_copies[j], len(ids)).astype(np.int64)
                    else:
                        counts += np.bincount(i, other_copies[j], len(ids)).astype(np.int64)
                        other_counts += np.bincount(j, copies[i], len(other_ids)).astype(np.int64)
                    links.append(spanning_links(ids[i], other_ids[j]))
                u, v = (np.concatenate(x) for x in zip(*links, strict=True))
                own = np.concatenate([ids[counts > 0], other_ids[other_counts > 0]])
                sums = np.concatenate([counts[counts > 0], other_counts[other_counts > 0]])
                # Counts come as rows that link a vector with itself.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in ([u, own], [v, own], [np.zeros(len(u), np.int64), sums])],
                    names=["u", "v", "links"],
                )

    found = materialize(
        meets.repartition("block", "other").join(right, "other").mapInArrow(compare, "u long, v long, links long"), "links"
    )
    components = connected_components(found.select("u", "v")).withColumnRenamed("node", "first_id")
    counts = found.where("u = v").groupBy(F.col("u").alias("first_id")).agg(F.sum("links").alias("links"))
    members = keyed.select("vec_id", "first_id", "copies").distinct().join(components, "first_id", "left").join(counts, "first_id", "left")
    return members.select("vec_id", "first_id", "copies", "component_id", "links")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all ``embeddings``, whatever their labels; each component keeps its first vector."""
    return near_vector_components(read_table(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )
