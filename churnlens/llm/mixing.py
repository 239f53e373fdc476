"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix's words. A source whose target exceeds its
size gives every document once for certain; the rest of the target is filled
with a sample of fixed size: documents are ranked by random odds divided by
their inclusion odds, which grow with their length, and taken in that order. One that doesn't fit in what is
left of the target is passed over, until no document further down fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import read_table, whole_text
from churnlens.sources.sinks import materialize

#: Slices of the ranking whose words are summed before single documents are looked at.
_SLICES = 4096

_PLACE = "struct<u:double,size:bigint>"


def word_count(column: str = "text") -> Column:
    """Number of runs of characters other than white space."""
    return F.regexp_count(whole_text(column), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def inclusion_odds(size: Column) -> Column:
    """How much likelier than others of its source a document is taken: 1 at 254 words, 2 at some 65,000."""
    return F.log2(size + 2) / 8


def _random(seed: int) -> Column:
    """A document's place in the ranking of its source, in (0, 1).

    Its random odds depend on its id and the seed alone; divided by its inclusion
    odds, they are turned back into a share. What all documents of a source have
    in common doesn't change their order.
    """
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    odds = u / (1 - u) / inclusion_odds(word_count())
    return odds / (1 + odds)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, NULL last, take the weights in turn. A target
    stops at ``most_copies`` times the source's size, and what that leaves over
    is shared by weight among the others. One row per source, so the windows
    here are small.
    """
    given = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    per_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(given, place % len(weights)))
        .withColumn("limit", F.col("source_size") * float(most_copies))
    )
    # Sources reach their limit in order of limit / weight; the level is the
    # words per unit of weight once those before have stopped at theirs. It
    # is highest at the first source that stays below its limit.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    before = F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (total - before) / left
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (
        per_source.withColumn("level", level)
        .withColumn("level", F.max(fits).over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")))
        .select("source", "source_size", "target")
    )


def sampling_plan(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_copies: int = 2
) -> DataFrame:
    """One row per source that says which documents the mix takes, and how often.

    ``sizes`` has ``source``, ``size`` and ``u``, the document's place in the ranking.
    ``parts`` are stretches of the ranking, each with the size up to which its
    documents are sampled. One more, (``extra_u``, ``extra_size``), is added if
    its size brings the words closer to the target. Rows equal in id and size
    are taken together.
    """
    targets = source_targets(sizes, weights, share, most_copies)
    targets = targets.withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    # A source's own part of the inclusion odds.
    targets = targets.withColumn("p", F.when(F.col("source_size") > 0, F.col("rest") / F.col("source_size")).otherwise(0.0))
    cut = materialize(
        targets.select(
            "source", "source_size", "target", "copies", "p", F.col("rest").alias("gap"),
            _place(F.lit(-1.0), F.lit(0)).alias("begin"),
            F.array().cast(f"array<struct<begin:{_PLACE},end:{_PLACE},most:double>>").alias("parts"),
        ),
        "mix",
    )
    while not cut.where(F.col("begin.u") < 1).isEmpty():
        cut = materialize(_next_part(sizes, cut), "mix")
    open_rows = (
        sizes.join(cut, sizes["source"].eqNullSafe(cut["source"]))
        .drop(cut["source"])
        .where(~_sampled() & (F.abs(F.col("size") - F.col("gap")) < F.col("gap")))
        .select("source", "u", "size", F.abs(F.col("size") - F.col("gap")).alias("off"))
    )
    nearest = open_rows.groupBy(F.col("source").alias("near")).agg(F.min("off").alias("least"))
    extra = (
        open_rows.join(nearest, F.col("source").eqNullSafe(F.col("near")) & (F.col("off") == F.col("least")))
        .groupBy("near", "size")
        .agg(F.min("u").alias("u"))
        .groupBy("near")
        .agg(F.min(F.struct("u", "size")).alias("extra"))
    )
    return materialize(
        cut.join(extra, F.col("source").eqNullSafe(F.col("near")), "left").select(
            F.col("source").alias("plan_source"), "source_size", "target", "copies", "parts",
            F.col("extra.u").alias("extra_u"), F.col("extra.size").alias("extra_size"),
        ),
        "mix",
    )


def _next_part(sizes: DataFrame, cut: DataFrame) -> DataFrame:
    """Go on from ``begin`` to the first document that doesn't fit in the gap, leaving out all larger than the gap.

    The gap only shrinks, so what is left out once never fits later.
    """
    ranked = (
        sizes.join(F.broadcast(cut.select(F.col("source").alias("of"), "p", "gap", "begin")), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("p") > 0) & (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (_place() > F.col("begin")))
        # Random odds over inclusion odds; slices follow the same order.
        .withColumn("rank", F.col("u") / (1 - F.col("u")) * (1 - F.col("p")) / F.col("p"))
        .withColumn("slice", F.floor(F.col("u") * _SLICES))
    )
    by_slice = Window.partitionBy("source").orderBy("slice")
    slices = (
        ranked.groupBy("source", "slice", "gap")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_slice) - F.col("words"))
        # The slice in which the words run out; only its documents are ordered one by one.
        .withColumn("is_edge", (F.col("before") <= F.col("gap")) & (F.col("before") + F.col("words") > F.col("gap")))
        .groupBy(F.col("source").alias("edge_source"))
        .agg(
            F.sum("words").alias("all_words"),
            F.max(F.when(F.col("is_edge"), F.col("slice"))).alias("edge"),
            F.max(F.when(F.col("is_edge"), F.col("before"))).alias("before"),
        )
    )
    slices = materialize(slices, "mix")
    one_by_one = Window.partitionBy("source").orderBy("rank", "u", "size")
    ends = (
        ranked.join(F.broadcast(slices), F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("slice") == F.col("edge")))
        .withColumn("words", F.col("before") + F.sum("size").over(one_by_one))
        .withColumn("fits", F.col("words") <= F.col("gap"))
        .groupBy(F.col("source").alias("end_source"))
        .agg(
            F.min(F.when(~F.col("fits"), _place())).alias("end"),
            F.max(F.when(F.col("fits"), F.col("words"))).alias("words"),
        )
    )
    # Where everything fits, or nothing is left, the ranking is through.
    end = F.coalesce("end", _place(F.lit(2.0), F.lit(0)))
    taken = F.when(F.col("edge").isNull(), F.coalesce("all_words", F.lit(0))).otherwise(F.coalesce("words", "before"))
    part = F.struct("begin", end.alias("end"), F.col("gap").cast("double").alias("most"))
    return (
        cut.join(slices, F.col("source").eqNullSafe(F.col("edge_source")), "left")
        .join(ends, F.col("source").eqNullSafe(F.col("end_source")) & F.col("end").isNotNull(), "left")
        .select(
            "source", "source_size", "target", "copies", "p", (F.col("gap") - taken).alias("gap"), end.alias("begin"),
            F.when(taken > 0, F.concat("parts", F.array(part))).otherwise(F.col("parts")).alias("parts"),
        )
    )


def _place(u: Column | None = None, size: Column | None = None) -> Column:
    """Where a document stands in its source's ranking."""
    u, size = F.col("u") if u is None else u, F.col("size") if size is None else size
    return F.struct(u.cast("double").alias("u"), size.cast("long").alias("size"))


def _sampled() -> Column:
    return F.exists("parts", lambda x: (_place() > x["begin"]) & (_place() < x["end"]) & (F.col("size") <= x["most"]))


def _times() -> Column:
    extra = (F.col("u") == F.col("extra_u")) & (F.col("size") == F.col("extra_size"))
    return (F.col("copies") + F.when(_sampled() | F.coalesce(extra, F.lit(False)), 1).otherwise(0)).cast("int")


def sized(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words) and the place ``u`` in its source's ranking of every document."""
    return docs.select("doc_id", "source", word_count().alias("size"), _random(seed).alias("u"))


def mix_table(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """What the mix takes of each document, as a table without texts.

    A NULL text has no words and adds none; a NULL source is a source of its
    own; a NULL ``doc_id`` is drawn like any other id. The same rows and seed
    give the same mix.
    """
    sizes = materialize(sized(docs, seed), "sizes")
    chosen = sampling_plan(sizes, **plan)
    return (
        sizes.join(chosen, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("times", _times())
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")
    )


def mix_documents(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    chosen = sampling_plan(materialize(sized(docs, seed), "sizes"), **plan)
    columns = [F.col(f"doc.{c}").alias(c) for c in docs.columns]
    return (
        docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count().alias("size"), _random(seed).alias("u"))
        .join(chosen, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("times", _times())
        .where("times > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), "times")))
        .select(*columns)
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all ``documents``: sources weigh 3, 1, 2 in turn and share 1.5 times their words."""
    return mix_table(read_table(spark, data_dir, "documents"))
