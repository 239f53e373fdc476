"""Merkle manifest of a document table: one root hash, and a short proof for every row.

Rows become leaves, ordered by id within each language; every eight neighbours
are hashed into one node until a single one is left. Trees are stored in blocks,
aligned subtrees of a fixed height. Inside a block, nodes lie in van Emde Boas
order: the tree is split at half its height, the top comes first, then each
subtree below it, all laid out in the same way. The way from a leaf to its root
thus touches few neighbouring places whatever the cache sizes are, and a node's
place follows from its level and position alone. The roots of all blocks are the
leaves of the next round of blocks, so no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import broadcast_if_small, read_table
from churnlens.sources.sinks import materialize

#: Children of a node.
FAN = 8

#: Levels that a block climbs; it holds 4096 leaves.
HEIGHT = 4

_HEX = 64  # characters of a digest
_ROW_BITS = 33  # monotonically_increasing_id keeps the row within its task in the lower bits


def nodes_of(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FAN**levels - 1) // (FAN - 1)


def place(levels: int, depth: int, position: np.ndarray) -> np.ndarray:
    """Where the nodes at a depth (0: root) lie in a tree stored in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(position)
    top = levels // 2
    if depth < top:
        return place(top, depth, position)
    below = FAN ** (depth - top)
    inner = place(levels - top, depth - top, position % below)
    return nodes_of(top) + position // below * nodes_of(levels - top) + inner


def _climbs(count: int, height: int) -> int:
    """Levels above the leaves of a block in a tree with ``count`` leaves: all of them, or up to the root."""
    climbs = 0
    while climbs < height and FAN**climbs < count:
        climbs += 1
    return climbs


def _widths(held: int, climbs: int) -> list[int]:
    """Nodes of a block on each level, from its leaves up."""
    return [-(-held // FAN**k) for k in range(climbs + 1)]


def build_block(leaves: list[str], count: int, height: int = HEIGHT) -> tuple[str, bytes]:
    """Root and stored nodes of one block in a tree of ``count`` leaves."""
    climbs = _climbs(count, height)
    nodes = np.zeros((nodes_of(climbs + 1), 32), np.uint8)
    level, last = "".join(leaves), 0
    for k, width in enumerate(_widths(len(leaves), climbs)):
        if k:
            level = "".join(sha256(level[i : i + FAN * _HEX].encode()).hexdigest() for i in range(0, len(level), FAN * _HEX))
        at = place(climbs + 1, climbs - k, np.arange(width))
        nodes[at] = np.frombuffer(bytes.fromhex(level), np.uint8).reshape(-1, 32)
        last = max(last, int(at.max()))
    return level, nodes[: last + 1].tobytes()


class Block:
    """A stored block, with its levels read back by their places."""

    def __init__(self, nodes: bytes, held: int, count: int, height: int = HEIGHT):
        stored, climbs = np.frombuffer(nodes, np.uint8).reshape(-1, 32), _climbs(count, height)
        self.levels = [
            stored[place(climbs + 1, climbs - k, np.arange(width))].tobytes().hex()
            for k, width in enumerate(_widths(held, climbs))
        ]

    def siblings(self, leaf: int) -> list[tuple[str, str]]:
        """Hashes to the left and right of a leaf and of every node above it, below the block's root."""
        out = []
        for level in self.levels[:-1]:
            run = level[leaf // FAN * FAN * _HEX :][: FAN * _HEX]
            own = leaf % FAN * _HEX
            out.append((run[:own], run[own + _HEX :]))
            leaf //= FAN
        return out


def fold(digest: str, siblings: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings, level by level."""
    for left, right in siblings:
        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
    return digest


def row_digest(*values: Column) -> Column:
    """SHA-256 in lowercase hex of the values as text: ``-`` for NULL, else byte count, ``:`` and value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Stored rows with ``position``, their place from 0 in the given order, which no single task has to sort."""
    stored = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "ordered"
    ).withColumn("part", F.shiftright("row", _ROW_BITS))
    # One row for each task that wrote the table, so one window partition is enough.
    before = stored.groupBy("part").agg(F.count("*").alias("n")).selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS before")
    within = F.col("row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return stored.join(F.broadcast(before), "part").withColumn("position", F.col("before") + within).drop("part", "row", "before")


def _grow(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Stored rounds of blocks over ``tree``, ``position``, ``digest`` and ``count`` (leaves of the tree), up to one root each."""

    span = FAN**height

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        count = rows.column("count")[0].as_py()
        root, stored = build_block(rows.column("digest").to_pylist(), count, height)
        first = {c: [rows.column(c)[0].as_py()] for c in ("tree", "block", "count")}
        return pa.table(first | {"held": [rows.num_rows], "root": [root], "nodes": [stored]})

    rounds = []
    while True:
        grouped = nodes.withColumn("block", F.floor(F.col("position") / span)).groupBy("tree", "block")
        blocks = materialize(
            grouped.applyInArrow(build, "tree long, block long, count long, held long, root string, nodes binary"), "blocks"
        )
        rounds.append(blocks)
        if (blocks.agg(F.max("count")).first()[0] or 0) <= span:
            return rounds
        nodes = blocks.select(
            "tree", F.col("block").alias("position"), F.col("root").alias("digest"), F.ceil(F.col("count") / span).alias("count")
        )


_PATH = "array<struct<left:string,right:string>>"


def _node_paths(blocks: DataFrame, height: int) -> DataFrame:
    """``tree``, ``block`` and ``path`` of the blocks below: one row for every leaf of blocks with a ``path``."""

    span = FAN**height

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["nodes"], row["held"], row["count"], height)
                above = [(s["left"], s["right"]) for s in row["path"]]
                paths = [[dict(zip(("left", "right"), s)) for s in block.siblings(i) + above] for i in range(row["held"])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["tree"]] * row["held"], pa.int64()),
                        pa.array(range(row["block"] * span, row["block"] * span + row["held"]), pa.int64()),
                        pa.array(paths, kind),
                    ],
                    names=["tree", "block", "path"],
                )

    return blocks.mapInArrow(extend, f"tree long, block long, path {_PATH}")


def _with_paths(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest blocks with their root's ``path`` to the final root; ``above`` has it for each tree's root."""
    for number, blocks in enumerate(reversed(rounds)):
        placed = blocks.join(above, ["tree", "block"])
        if number < len(rounds) - 1:
            above = materialize(_node_paths(placed, height), "paths")
    return placed


@dataclass
class Manifest:
    """A stored manifest. ``leaves`` has the digest of every row and its place, ``blocks`` the lowest
    blocks with the ``path`` from their root to ``root`` and their tree's ``subroot``."""

    leaves: DataFrame
    blocks: DataFrame
    root: str | None
    height: int


def build_manifest(leaves: DataFrame, height: int = HEIGHT) -> Manifest:
    """Hash ``doc_id``, ``lang`` and ``digest`` (other columns are kept beside them) into one tree for each language, and these into one.

    NULL languages and ids come first; equal rows are leaves of their own. Without rows, ``root`` is None.
    """
    spark = leaves.sparkSession
    # Hash the texts once: sorting by range reads its input twice.
    numbered = _numbered(materialize(leaves, "leaves"), "lang", "doc_id", "digest")
    key = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    numbered = numbered.withColumn("lang_key", key)
    langs = materialize(numbered.groupBy("lang_key").agg(F.min("position").alias("tree"), F.count("*").alias("count")), "trees")
    placed = materialize(
        numbered.join(broadcast_if_small(langs), "lang_key").withColumn("position", F.col("position") - F.col("tree")).drop("lang_key"),
        "placed_leaves",
    )
    rounds = _grow(placed.select("tree", "position", "digest", "count"), height)
    subroots = rounds[-1].select("tree", F.col("root").alias("subroot"))
    total = langs.count()
    # Trees are named by their first row, so their order is that of the languages.
    top_leaves = _numbered(subroots, "tree")
    zero = F.lit(0).cast("long")
    top = _grow(
        top_leaves.select(zero.alias("tree"), "position", F.col("subroot").alias("digest"), F.lit(total).cast("long").alias("count")),
        height,
    )
    root = top[-1].select("root").first()
    start = spark.range(1).select(zero.alias("tree"), zero.alias("block"), F.array().cast(_PATH).alias("path"))
    to_root = _node_paths(_with_paths(top, start, height), height).select(F.col("block").alias("position"), "path")
    above = materialize(
        top_leaves.join(to_root, "position").select("tree", zero.alias("block"), "path", "subroot"), "tree_paths"
    )
    blocks = _with_paths(rounds, above.drop("subroot"), height).join(above.select("tree", "subroot"), "tree")
    return Manifest(placed, blocks, root["root"] if root else None, height)


def prove(manifest: Manifest, claimed: str) -> DataFrame:
    """Check the digests in column ``claimed`` of the manifest's leaves against its root.

    Returns for each leaf ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (hash of all siblings up to the root), ``folded_root`` (what
    the claimed digest and the siblings lead to) and ``verified``.
    """
    root, height = manifest.root, manifest.height
    span = FAN**height

    def check(key: tuple, leaves: pa.Table, blocks: pa.Table) -> pa.Table:
        (row,) = blocks.to_pylist()
        block = Block(row["nodes"], row["held"], row["count"], height)
        above = [(s["left"], s["right"]) for s in row["path"]]
        rest = "".join(left + right for left, right in above)
        proofs, folded = [], []
        for position, digest in zip(leaves.column("position").to_pylist(), leaves.column("claimed").to_pylist(), strict=True):
            own = block.siblings(position % span)
            proofs.append(sha256(("".join(left + right for left, right in own) + rest).encode()).hexdigest())
            folded.append(fold(digest, own + above))
        n = leaves.num_rows
        return pa.table(
            {
                "doc_id": leaves.column("doc_id"), "leaf": leaves.column("digest"), "subroot": [row["subroot"]] * n,
                "root": [root] * n, "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded],
            }
        )

    kind = manifest.leaves.schema["doc_id"].dataType.simpleString()
    leaves = manifest.leaves.select(
        "tree", F.floor(F.col("position") / span).alias("block"), "position", "doc_id", "digest", F.col(claimed).alias("claimed")
    )
    return leaves.groupBy("tree", "block").cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(
        check,
        f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of ``documents``, checked against a copy in which a third of the texts is lower-cased.

    A row whose text that changes must fail, all others must verify.
    """
    docs = read_table(spark, data_dir, "documents")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    other = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = row_digest(*other, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(
        "doc_id", "lang", digest.alias("digest"),
        F.when(tampered, row_digest(*other, F.translate("text", upper, lower))).alias("changed"),
    ).withColumn("claimed", F.coalesce("changed", "digest")).drop("changed")
    return prove(build_manifest(leaves), "claimed")
