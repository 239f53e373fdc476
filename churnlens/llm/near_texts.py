"""Documents whose word shingles overlap: an exact Jaccard join.

1. Equal shingle sets form a class, so copies are compared once.
2. Two sets that differ in at most ``d`` shingles agree on ``m + 1`` of
   ``d + m + 1`` slices of the hash range. The fullest of these is never among
   the ``m`` emptiest slices of either set, so those are left out: they would
   match by chance. Classes that agree on another slice are candidates and meet
   in a cluster; no pair is listed for this.
3. A cluster is compared in tiles of similar set size. Hashed bitmaps bound the
   overlap from above. Documents that only share passages part here, before any
   text is moved.
4. What the bitmaps still connect meets in tiles once more, now with its texts:
   pairs that pass the same bound have their sorted sets intersected.

Pairs already connected are skipped, as they can't change a component.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import (
    broadcast_if_small,
    connected_components,
    free_memory,
    hash_words,
    lower_words,
    mix64,
    read_table,
    text_slices,
    whole_text,
)
from churnlens.sources.sinks import materialize

#: Set sizes a tile spans: from one power of this number to the next.
_BAND_RATIO = 1.5

#: Bytes of text split into words at once; words take many times their bytes.
_SLICE_BYTES = 1 << 20

#: What one side of a tile of bitmaps may hold, and one of texts.
_BITMAP_TILE = (6000, 20_000_000)
_TEXT_TILE = (1500, 1_000_000)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``words`` words.

    A shorter text has its whole sequence as its only run; without words the set is empty.
    """
    split = [lower_words(t) for t in texts]
    hashes = hash_words([w for own in split for w in own])
    ends = np.cumsum([len(own) for own in split])
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        factor = mix64(np.array([i + 1], np.uint64))[0] | np.uint64(1)
        runs[: max(len(hashes) - i, 0)] += hashes[i:] * factor
    runs = mix64(runs)
    sets = []
    for own, end in zip(split, ends.tolist(), strict=True):
        begin = end - len(own)
        if len(own) >= words:
            sets.append(np.unique(runs[begin : end - words + 1]))
        elif own:
            places = mix64(np.arange(100, 100 + len(own), dtype=np.uint64)) | np.uint64(1)
            sets.append(mix64((hashes[begin:end] * places).sum(dtype=np.uint64, keepdims=True)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


@functools.lru_cache(maxsize=4096)
def _slices(band: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Where the slices of a band begin, a number that marks each, and how many a set leaves out."""
    largest = int(np.ceil(_BAND_RATIO ** (band + 1)))
    differing = 2 * largest * (100 - percent) // (100 + percent)
    left_out = -(-3 * differing // 10)
    slices = differing + left_out + 1
    begins = [(i << 64) // slices for i in range(1, slices)]
    marks = mix64(np.arange(slices, dtype=np.uint64) + np.uint64(band << 40))
    return np.array(begins, np.uint64), marks, left_out


def size_bands(size: int, percent: int) -> list[int]:
    """Bands in which a set of this size is compared: its own, and the next if sets there can be similar."""
    band = int(np.log(size) / np.log(_BAND_RATIO) + 1e-9)
    upper = int(np.ceil(_BAND_RATIO ** (band + 1)))
    return [band, band + 1] if 100 * size >= percent * (upper - 1) else [band]


def slice_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each of the set's fullest slices, in each band where the set is compared.

    A similar set has at most ``100 / percent`` times the shingles, which bounds the slices that differ.
    """
    differing = len(shingles) * (100 - percent) // percent
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix64(shingles ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    found = []
    for band in size_bands(len(shingles), percent):
        begins, marks, left_out = _slices(band, percent)
        cuts = np.concatenate([[0], np.searchsorted(shingles, begins), [len(shingles)]])
        signatures = mix64((sums[cuts[1:]] - sums[cuts[:-1]]) ^ marks)
        fullest = np.lexsort((signatures, np.diff(cuts)))
        found.append(signatures[fullest[max(left_out, len(fullest) - differing - 1) :]])
    return np.concatenate(found)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A set as hashed bits, two to four for each shingle, in 64-bit words."""
    bits = np.zeros(max(256, 1 << (2 * len(shingles)).bit_length()), bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _same_length(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows, the longer ones folded to the length of the shortest."""
    length = min(map(len, maps))
    return np.stack([np.bitwise_or.reduce(m.reshape(-1, length), axis=0) for m in maps])


def _summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for rows, texts in text_slices(batches, limit=_SLICE_BYTES):
            sets = shingle_sets(texts, words)
            keys = [int(mix64(s).sum(dtype=np.uint64)) if len(s) else 0 for s in sets]
            signatures = [slice_signatures(s, percent).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array(signatures, pa.list_(pa.int64())),
                    pa.array([bitmap(s).tobytes() for s in sets], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "class", "signatures", "bitmap"],
            )
        free_memory()

    return docs.mapInArrow(summarise, "doc_id long, n_shingles long, class long, signatures array<long>, bitmap binary")


def tile_links(
    ids: np.ndarray,
    sides: np.ndarray,
    sizes: np.ndarray,
    maps: list[np.ndarray],
    percent: int,
    sets: list[np.ndarray] | None = None,
) -> list[tuple[int, int]]:
    """Links that connect the tile's documents; with two sides, only pairs across them are compared.

    Without ``sets``, pairs link whose bitmaps leave it open that they are similar.
    """
    order = np.argsort(sizes, kind="stable")
    ids, sides, sizes = ids[order], sides[order], sizes[order]
    bits = _same_length(maps)[order]
    across = sides.min() != sides.max()
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        last = np.searchsorted(sizes, 100 * sizes[i] // percent, side="right")
        others = np.arange(i + 1, last)
        others = others[(group[others] != group[i]) & ((sides[others] != sides[i]) | (not across))]
        if not len(others):
            continue
        differing = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        total = sizes[others] + sizes[i]
        # At most (total - differing) / 2 shingles are shared.
        others = others[(100 + percent) * (total - differing) >= 2 * percent * total]
        for j in others.tolist():
            if group[j] == group[i]:
                continue
            if sets is not None:
                shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if 100 * shared < percent * (sizes[i] + sizes[j] - shared):
                    continue
            links.append((int(ids[i]), int(ids[j])))
            group[group == group[j]] = group[i]
    return links


def _bands(size: Column, percent: int) -> Column:
    """:func:`size_bands` as a column."""
    band = F.floor(F.log(size) / F.log(F.lit(_BAND_RATIO)) + 1e-9).cast("int")
    upper = F.ceil(F.pow(F.lit(_BAND_RATIO), band + 1))
    return F.when(100 * size >= percent * (upper - 1), F.array(band, band + 1)).otherwise(F.array(band))


def _tiles(clusters: DataFrame, percent: int, side: tuple[int, int]) -> DataFrame:
    """``doc_id``, ``side`` and ``tile`` for every tile where a document of ``clusters`` is compared.

    ``clusters`` has ``cluster``, ``doc_id`` and ``n_shingles``. A large cluster
    is dealt into blocks, and each two blocks meet in a tile.
    """
    members = materialize(
        clusters.select("cluster", "doc_id", "n_shingles", F.explode(_bands(F.col("n_shingles"), percent)).alias("band")), "members"
    )
    blocks = members.groupBy("cluster", "band").agg(
        F.greatest(F.ceil(F.count("*") / side[0]), F.ceil(F.sum("n_shingles") / side[1])).cast("int").alias("blocks"),
        F.count("*").alias("n"),
    )
    tiles = (
        members.join(blocks.where("n > 1"), ["cluster", "band"])
        .withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "doc_id", "side",
            F.xxhash64("cluster", "band", F.least("side", "other"), F.greatest("side", "other")).alias("tile"),
        )
    )
    return broadcast_if_small(materialize(tiles, "tiles"))


def _link_table(links: list[tuple[int, int]]) -> pa.Table:
    u, v = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"u": u, "v": v})


def near_text_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their shingle sets share at least ``percent`` hundredths
    of their union; ``component_id`` is the smallest ``doc_id`` that links
    reach. A text without words (or NULL) links with nothing. Rows with equal
    ids share a component if their texts do; a NULL id is never a component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    all_docs = materialize(_summaries(docs, words, percent), "shingles")
    filled = all_docs.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(
        filled.groupBy("class").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles")), "classes"
    )

    signatures = filled.select("class", F.explode("signatures").alias("signature"))
    shared = signatures.groupBy("signature").agg(F.min("class").alias("u"), F.max("class").alias("most")).where("u <> most")
    candidates = signatures.join(shared, "signature").select("u", F.col("class").alias("v")).distinct()
    clusters = connected_components(candidates).select(F.col("node").alias("class"), F.col("component_id").alias("cluster"))

    def compare_bitmaps(tile: pa.Table) -> pa.Table:
        ids, sides, sizes = (tile.column(c).to_numpy() for c in ("doc_id", "side", "n_shingles"))
        maps = [np.frombuffer(m, np.uint64) for m in tile.column("bitmap").to_pylist()]
        return _link_table(tile_links(ids, sides, sizes, maps, percent))

    def compare_texts(tile: pa.Table) -> pa.Table:
        sets = [s for _, texts in text_slices(tile.to_batches()) for s in shingle_sets(texts, words)]
        ids, sides = (tile.column(c).to_numpy() for c in ("doc_id", "side"))
        sizes = np.array(list(map(len, sets)))
        return _link_table(tile_links(ids, sides, sizes, list(map(bitmap, sets)), percent, sets))

    named = classes.select("class", F.col("first_id").alias("doc_id"), "n_shingles")
    tiles = _tiles(clusters.join(named, "class"), percent, _BITMAP_TILE)
    possible = (
        filled.select("doc_id", "n_shingles", "bitmap").join(tiles, "doc_id")
        .groupBy("tile").applyInArrow(compare_bitmaps, "u long, v long")
    )
    clusters = connected_components(possible).select(F.col("node").alias("doc_id"), F.col("component_id").alias("cluster"))
    tiles = _tiles(clusters.join(named, "doc_id"), percent, _TEXT_TILE)
    links = docs.join(tiles, "doc_id").groupBy("tile").applyInArrow(compare_texts, "u long, v long")
    components = connected_components(links).withColumnRenamed("node", "first_id")
    found = classes.drop("n_shingles").join(components, "first_id", "left")
    return (
        all_docs.drop("signatures", "bitmap")
        .join(found, "class", "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "first_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: each component keeps its smallest ``doc_id``.

    Repeated rows count as copies; rows without ``doc_id`` all stay.
    """
    copies = near_text_components(docs, words, percent).where("doc_id <> component_id").select("doc_id")
    left = docs.join(broadcast_if_small(materialize(copies, "copies")), "doc_id", "left_anti").select(*docs.columns)
    named = left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    return named.union(left.where("doc_id IS NULL"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of ``documents`` whose sets of 3-word shingles are nine tenths alike."""
    return near_text_components(read_table(spark, data_dir, "documents"), words=3, percent=90)
