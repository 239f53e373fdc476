"""Code length of texts under context-tree weighting over bytes.

A byte is decided bit by bit. For every context of zero to ``DEPTH`` preceding
bytes, each decision has a Krichevsky-Trofimov estimate from the counts of the
training corpus. Context-tree weighting mixes the estimates of all depths, by
how well each context has predicted against the longer contexts below it.

The model is worked out once for every run of ``DEPTH + 1`` bytes that any
document holds, so that scoring a text is one look-up per byte. Texts are read
as lower-case words with single blanks between them and a line feed at the end.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import hash_words, held_out_fold, lower_words, read_table, text_slices, whole_text
from churnlens.sources.sinks import materialize

#: Longest context in bytes.
DEPTH = 5

#: Contexts up to this length are weighted together, longer ones next to their like.
_TOP = 2

#: Bytes of text handled at once; every byte takes some sixty in numbers.
_SLICE = 1 << 20

#: Entries of one look-up table; a larger model is looked up in several passes.
TABLE_ENTRIES = 12_000_000


def _runs(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``DEPTH + 1`` bytes at every byte of the texts, as integers, and how many each text has.

    What precedes a text counts as line feeds.
    """
    texts = [b" ".join(w) + b"\n" for w in words]
    joined = np.frombuffer(b"\n" * DEPTH + b"".join(texts), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    runs = np.zeros(len(joined) - DEPTH, np.uint64)
    for back in range(DEPTH + 1):
        runs |= joined[DEPTH - back : len(joined) - back] << np.uint64(8 * back)
    # The first bytes of a text don't see the text before it.
    starts = np.cumsum(lengths) - lengths
    for inside in range(DEPTH):
        at = starts[lengths > inside] + inside
        seen = np.uint64((1 << (8 * (inside + 1))) - 1)
        ahead = np.uint64(sum(10 << (8 * b) for b in range(inside + 1, DEPTH + 1)))
        runs[at] = (runs[at] & seen) | ahead
    return runs, lengths


def count_corpus(docs: DataFrame) -> DataFrame:
    """How often the rows with ``learn`` hold every run of bytes and every word.

    ``kind`` is 0 for runs and 1 for words (by hash). Runs that only other rows
    hold are listed with the count 0, so that they get a probability too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pd.Series]] = {0: [], 1: []}

        def merged(kind: int) -> pd.Series:
            parts = pd.concat(held[kind])
            return parts.groupby(level=0, sort=False).sum() if len(held[kind]) > 1 else parts

        def emit(kind: int) -> pa.RecordBatch:
            counts = merged(kind)
            held[kind] = []
            keys = counts.index.to_numpy(np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), kind, np.int32)), pa.array(keys), pa.array(counts.to_numpy(np.int64))],
                names=["kind", "key", "n"],
            )

        for rows, texts in text_slices(batches, limit=_SLICE):
            words = [lower_words(t) for t in texts]
            learn = rows.column("learn").to_numpy(zero_copy_only=False)
            runs, lengths = _runs(words)
            of_training = np.repeat(learn, lengths)
            for part, weight in ((runs[of_training], 1), (runs[~of_training], 0)):
                keys, n = np.unique(part, return_counts=True)
                held[0].append(pd.Series(n * weight, index=keys))
            own = hash_words([w for own, used in zip(words, learn, strict=True) if used for w in own])
            keys, n = np.unique(own, return_counts=True)
            held[1].append(pd.Series(n, index=keys))
            for kind in (0, 1):
                if sum(map(len, held[kind])) > 2_000_000:
                    held[kind] = [merged(kind)]
                    if len(held[kind][0]) > 1_000_000:
                        yield emit(kind)
        for kind in (0, 1):
            if held[kind]:
                yield emit(kind)

    return docs.mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers (Stirling's series)."""
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    inverse = 1 / y
    series = inverse * (1 / 12 - inverse**2 * (1 / 360 - inverse**2 / 1260))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(product)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of all decisions at a node."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def _decision(byte: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits decided before ``bit`` (with a leading 1), and the bit itself."""
    return (np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))), (byte >> np.uint64(7 - bit)) & np.uint64(1)


def _mix(
    runs: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, mixed: np.ndarray | None, bits: np.ndarray,
    node: np.ndarray, leaf: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """One depth of the tree: log-probability of every node, and the mixed probability of each run's bit."""
    own = _log_estimate(zeros, ones)
    right = (np.where(bits == 1, ones[node], zeros[node]) + 0.5) / (zeros + ones + 1)[node]
    if leaf:
        return own, right
    weighted = np.logaddexp(own, below) - np.log(2)
    share = np.exp(own - np.log(2) - weighted)[node]
    return weighted, share * right + (1 - share) * mixed


def weigh_contexts(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Mix the contexts longer than ``_TOP - 1`` bytes for runs that share their last ``_TOP`` context bytes.

    Returns the probability of each run's eight bits and, for every decision in
    a context of ``_TOP`` bytes, its counts and log-probability.
    """
    byte, context = runs & np.uint64(255), runs >> np.uint64(8)
    probabilities = np.empty((len(runs), 8))
    tops = []
    for bit in range(8):
        before, bits = _decision(byte, bit)
        mixed, below, node_below = None, None, None
        for depth in range(DEPTH, _TOP - 1, -1):
            keys = ((context & np.uint64((1 << (8 * depth)) - 1)) << np.uint64(8)) | before
            found, first, node = np.unique(keys, return_index=True, return_inverse=True)
            zeros = np.bincount(node, counts * (bits == 0), len(found))
            ones = np.bincount(node, counts * (bits == 1), len(found))
            children = np.zeros(len(found))
            if node_below is not None:
                np.add.at(children, node[node_below], below)
            below, mixed = _mix(runs, zeros, ones, children, mixed, bits, node, depth == DEPTH)
            node_below = first
        probabilities[:, bit] = mixed
        tops.append(pd.DataFrame({"key": found.view(np.int64), "zeros": zeros, "ones": ones, "below": below}))
    return probabilities, pd.concat(tops)


def weigh_top(tops: pd.DataFrame) -> dict[int, pd.DataFrame]:
    """Weights of the contexts shorter than ``_TOP`` bytes: at most 2**16 contexts with 255 decisions."""
    levels = {}
    for depth in range(_TOP - 1, -1, -1):
        key = tops["key"].to_numpy(np.uint64)
        shorter = ((key >> np.uint64(8)) & np.uint64((1 << (8 * depth)) - 1)) << np.uint64(8) | (key & np.uint64(255))
        tops = tops.assign(key=shorter).groupby("key", as_index=False).sum()
        zeros, ones = tops["zeros"].to_numpy(), tops["ones"].to_numpy()
        own = _log_estimate(zeros, ones)
        weighted = np.logaddexp(own, tops["below"].to_numpy()) - np.log(2)
        levels[depth] = tops.assign(share=np.exp(own - np.log(2) - weighted))
        tops = tops.assign(below=weighted)
    return levels


def run_probabilities(runs: np.ndarray, counts: np.ndarray, levels: dict[int, pd.DataFrame]) -> np.ndarray:
    """log10 of the probability of each run's last byte, over all depths."""
    mixed_bits, _ = weigh_contexts(runs, counts)
    byte, context = runs & np.uint64(255), runs >> np.uint64(8)
    total = np.zeros(len(runs))
    for bit in range(8):
        before, bits = _decision(byte, bit)
        mixed = mixed_bits[:, bit]
        for depth in range(_TOP - 1, -1, -1):
            level = levels[depth]
            keys = ((context & np.uint64((1 << (8 * depth)) - 1)) << np.uint64(8)) | before
            at = np.searchsorted(level["key"].to_numpy(np.uint64), keys)
            zeros, ones, share = (level[c].to_numpy()[at] for c in ("zeros", "ones", "share"))
            right = (np.where(bits == 1, ones, zeros) + 0.5) / (zeros + ones + 1)
            mixed = share * right + (1 - share) * mixed
        total += np.log10(mixed)
    return total


def fit_runs(runs: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of every counted run of bytes.

    Runs with the same last two context bytes lie in one partition: their
    longer contexts are weighted there, in two passes around the small top of
    the tree. Each pass deals them out anew, as a stored file may be read in
    several parts; ``runs`` is read twice and should be stored.
    """
    near = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * _TOP)) - 1))
    dealt = runs.repartition(near)

    def arrays(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(list(batches), pa.schema([("key", pa.int64()), ("n", pa.int64())]))
        return table["key"].to_numpy().view(np.uint64), table["n"].to_numpy().astype(float)

    def tops(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = arrays(groups)
        if len(keys):
            yield pa.RecordBatch.from_pandas(weigh_contexts(keys, counts)[1], preserve_index=False)

    top = dealt.select("key", "n").mapInArrow(tops, "key long, zeros double, ones double, below double")
    levels = weigh_top(top.toPandas())

    def values(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = arrays(groups)
        if len(keys):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(run_probabilities(keys, counts, levels))], names=["key", "value"]
            )

    return dealt.select("key", "n").mapInArrow(values, "key long, value double")


@functools.lru_cache(maxsize=1)
def _index(table) -> tuple[pd.Index, np.ndarray]:
    keys, values = table.value
    return pd.Index(keys), values


def _look_up(table, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    index, values = _index(table)
    at = index.get_indexer(keys)
    return np.where(at >= 0, values[at], 0.0) if len(values) else np.zeros(len(keys)), at >= 0


def _look_up_sorted(table, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_look_up`, without an index in memory: equal keys are looked up once, in order."""
    known, values = table.value
    if not len(known):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    own, back = np.unique(keys, return_inverse=True)
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    found = known[at] == own
    return np.where(found, values[at], 0.0)[back], found[back]


def _tables(entries: DataFrame, limit: int) -> Iterator:
    """``key`` and ``value`` as broadcast arrays in key order, of about ``limit`` entries at most."""
    spark = entries.sparkSession
    parts = -(-entries.count() // limit) or 1
    for part in range(parts):
        own = entries.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).select("key", "value").toArrow()
        keys, values = own["key"].to_numpy().view(np.uint64), own["value"].to_numpy()
        order = np.argsort(keys)
        # Single precision is ample for a log-probability; counts stay exact.
        yield spark.sparkContext.broadcast((keys[order], values[order].astype(np.float32 if values.dtype.kind == "f" else np.int64)))


def score_documents(docs: DataFrame, table_entries: int = TABLE_ENTRIES) -> DataFrame:
    """Score every whole text after learning from the rows where ``learn`` is true.

    Per row: ``n_bytes``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    that the training rows hold), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word frequencies), ``score`` (by the model) and
    ``bits_per_byte``. A NULL text is empty and has the end alone; a NULL
    ``learn`` counts as false. Models of more than ``table_entries`` runs or
    words are looked up in several passes over the texts, with the same result.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), F.coalesce("learn", F.lit(False)).alias("learn")
    )
    counts = materialize(count_corpus(docs), "counts")
    words = counts.where("kind = 1")
    training = docs.agg(F.count_if("learn").alias("n")).first()["n"]
    row = words.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    tokens, distinct = (row["n"] or 0) + training, row["v"] + (training > 0)
    whole = tokens + 0.5 * (distinct + 1)
    runs = materialize(fit_runs(counts.where("kind = 0").select("key", "n")), "model")

    def look_up(run_table, word_table):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_slices(batches, limit=_SLICE):
                split = [lower_words(t) for t in texts]
                n_words = np.fromiter(map(len, split), np.int64, len(split))
                columns = [np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), np.int64)]
                keys, lengths = _runs(split)
                if run_table is not None:
                    values, _ = _look_up(run_table, keys)
                    columns[0] = np.add.reduceat(values, np.cumsum(lengths) - lengths, dtype=np.float64)
                if word_table is not None:
                    values, known = _look_up_sorted(word_table, hash_words([w for own in split for w in own]))
                    owner = np.repeat(np.arange(len(texts)), n_words)
                    columns[1] = np.bincount(owner, np.log10((values + 0.5) / 0.5), len(texts)).astype(float)  # integers if there are no words
                    columns[2] = np.bincount(owner, known, len(texts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("row"), pa.array(lengths), pa.array(n_words + 1), *map(pa.array, columns)],
                    names=["doc_id", "row", "n_bytes", "n_tokens", "score", "gain", "known"],
                )

        return score

    run_tables = list(_tables(runs, table_entries))
    word_tables = list(_tables(words.select("key", F.col("n").alias("value")), table_entries))
    size = max(len(run_tables), len(word_tables))
    passes = None
    # The same scan numbers its rows alike in every pass.
    numbered = docs.drop("learn").withColumn("row", F.monotonically_increasing_id())
    for run_table, word_table in zip(
        run_tables + [None] * (size - len(run_tables)), word_tables + [None] * (size - len(word_tables)), strict=True
    ):
        scored = numbered.select("doc_id", "row", "text").mapInArrow(
            look_up(run_table, word_table),
            "doc_id long, row long, n_bytes long, n_tokens long, score double, gain double, known long",
        )
        passes = scored if passes is None else passes.union(scored)
    if size > 1:
        passes = passes.groupBy("row", "doc_id", "n_bytes", "n_tokens").agg(
            *[F.sum(c).alias(c) for c in ("score", "gain", "known")]
        )
    end = float(np.log10((training + 0.5) / 0.5))
    return passes.select(
        "doc_id", "n_bytes", "n_tokens",
        (F.col("known") + int(training > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + end + F.col("n_tokens") * float(np.log10(0.5 / whole))).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a model of those outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").withColumn("learn", ~held_out_fold("doc_id", 1))
    return score_documents(docs).withColumn("held_out", held_out_fold("doc_id", 1))
