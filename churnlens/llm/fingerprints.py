"""Document fingerprints by winnowing.

Hashes of every run of four words are looked at through a sliding window of
eight; each window keeps its smallest hash, the rightmost of equal ones. Two
texts that share eleven words in a row therefore share a kept hash. Everything
runs as Spark SQL array functions, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import read_table, whole_text

#: Low bits of a print that hold its position, counted down from the largest.
POSITION_BITS = 30
_LAST = (1 << POSITION_BITS) - 1

_GRAM_STEPS = (1, 2)  # runs of 4 words
_WINDOW_STEPS = (1, 2, 4)  # windows of 8 runs
WINDOW = 1 + sum(_WINDOW_STEPS)


def _shifted(name: str, by: int) -> Column:
    return F.slice(name, by + 1, F.greatest(F.size(name), F.lit(1)))


def with_prints(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array column ``name``: a print for each place that winnowing keeps.

    A print holds 34 bits of the hash above the position, stored so that the
    smaller of two equal hashes is the one further right; see
    :func:`print_hashes` and :func:`print_positions`. Runs at the end of the
    text are shorter than four words, so that short texts have prints too. A
    text without words has none.
    """
    words = F.array_remove(F.split(F.lower(whole_text(text)), r"[\x20\x09-\x0D]+"), "")
    df = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    for step in _GRAM_STEPS:
        df = df.withColumn(name, F.zip_with(name, _shifted(name, step), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn(
        name,
        F.transform(
            name,
            lambda h, i: F.shiftleft(F.shiftright(h, POSITION_BITS), POSITION_BITS).bitwiseOR(
                F.lit(_LAST).cast("long") - i
            ),
        ),
    )
    for step in _WINDOW_STEPS:
        df = df.withColumn(name, F.zip_with(name, _shifted(name, step), lambda a, b: F.least(a, b)))
    whole_windows = F.greatest(F.size(name) - (WINDOW - 1), F.lit(1))
    return df.withColumn(name, F.array_distinct(F.slice(name, 1, whole_windows)))


def print_hashes(prints: str) -> Column:
    """Distinct hashes of a column of prints."""
    return F.array_distinct(F.transform(prints, lambda p: F.shiftright(p, POSITION_BITS)))


def print_positions(prints: str) -> Column:
    """Word positions of a column of prints, in the order of the prints."""
    return F.transform(prints, lambda p: F.lit(_LAST) - p.bitwiseAND(F.lit(_LAST).cast("long")))


def likeness(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add ``name``: the share of the two texts' hashes that both have, 1 if neither has any."""
    both = 2 * F.size(F.array_intersect("_a", "_b"))
    total = F.size("_a") + F.size("_b")
    return (
        df.withColumn("_a", print_hashes(a))
        .withColumn("_b", print_hashes(b))
        .withColumn(name, F.when(total == 0, 1.0).otherwise(both / total))
        .drop("_a", "_b")
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next document in descending ``doc_id``; the last one's next is the first.

    Ids are cut into ranges that are ordered separately. The first document of
    each range also visits the range before it, so every document finds its
    next one without all of them meeting in one task.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), 10_000)).first()[0]
    cuts = F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds or [0]))])
    docs = docs.withColumn("range", F.size(F.filter(cuts, lambda b: b < F.col("doc_id"))))
    # One row per range: its first document and the range above, or the lowest range for the first of all.
    around = Window.orderBy("range")
    firsts = docs.groupBy("range").agg(F.max("doc_id").alias("doc_id"))
    visits = firsts.select(
        F.col("doc_id").alias("visitor"),
        F.coalesce(F.lead("range").over(around), F.min("range").over(Window.partitionBy())).alias("to"),
    )
    placed = docs.join(F.broadcast(visits), F.col("doc_id") == F.col("visitor"), "left").withColumn(
        "stay",
        F.explode(
            F.when(F.col("to").isNull(), F.array(F.struct(F.col("range").alias("at"), F.lit(False).alias("visiting"))))
            .otherwise(
                F.array(
                    F.struct(F.col("range").alias("at"), F.lit(False).alias("visiting")),
                    F.struct(F.col("to").alias("at"), F.lit(True).alias("visiting")),
                )
            )
        ),
    )
    order = Window.partitionBy("at").orderBy("visiting", F.col("doc_id").desc_nulls_last(), "order_hash")
    placed = placed.select(*docs.columns, "stay.at", "stay.visiting", F.xxhash64("text").alias("order_hash"))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return placed.select("*", *following).where("NOT visiting").drop("range", "at", "visiting", "order_hash")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the text whose second half comes from the next document.

    A NULL text is empty. Rows without ``doc_id`` come last in the order; rows
    with equal ids follow each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    docs = with_next(with_prints(docs, "text", "prints"), ["text", "prints"])
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "half", F.floor(F.col("n_chars") / 2).cast("int")
    )
    docs = docs.withColumn(
        "edited",
        F.concat(
            F.substring("text", F.lit(1), (F.col("n_chars") - F.col("half")).cast("int")),
            F.substring(whole_text("next_text"), F.lit(1), F.col("half")),
        ),
    ).drop("text", "next_text")
    docs = with_prints(docs, "edited", "edited_prints")
    docs = docs.withColumn("next_prints", F.coalesce("next_prints", F.array().cast("array<bigint>")))
    docs = likeness(docs, "prints", "edited_prints", "near_edited")
    return likeness(docs, "prints", "next_prints", "near_next")


def _digest(prints: str) -> Column:
    return F.sha2(F.array_join(F.col(prints).cast("array<string>"), " "), 256)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts, as digests, and how alike they are."""
    return fingerprint_edits(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        _digest("prints").alias("fingerprint"),
        _digest("edited_prints").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
