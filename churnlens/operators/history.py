"""Customers' features after each monthly export, without going back to earlier ones.

A store keeps what later exports can change, in mergeable form:

* ``users``: running totals of every customer as they stood after each export;
* ``pairs``: the days, categories and brands that a customer met, filed under the
  export in which each was new, so that distinct counts only ever add up;
* ``sessions``: start, end and owner of every session an export touched, as they
  were after it; a session that goes on replaces what it had added before.

Adding an export reads that export and the store. Each export writes folders of
its own and leaves those of earlier ones alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.features import recency_sentinel
from churnlens.functions.timeparse import days_between, utc_day
from churnlens.operators.periods import instant_literal
from churnlens.operators.rollup import ROLLUP_COLUMNS, is_purchase, purchase_price
from churnlens.operators.sessions import session_visits
from churnlens.session import path_exists

#: Event columns that a history is made from.
HISTORY_COLUMNS = ("user_id", "event_time", "event_type", "category_code", "brand", "price", "user_session")

_SUMS = ("clicks", "purchases", "spend", "priced", "n_days", "n_categories", "n_brands", "n_sessions", "session_micros")


def _read(spark: SparkSession, store: str, table: str, exports: Sequence[str]) -> DataFrame | None:
    """A stored table over the given exports, with ``position``, the number of each."""
    parts = [
        spark.read.parquet(f"{store}/{table}/as_of={name}").withColumn("position", F.lit(i)) for i, name in enumerate(exports)
    ]
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _new_pairs(events: DataFrame, known: DataFrame | None) -> DataFrame:
    """``user_id``, ``kind`` and ``value`` that these events show for the first time."""
    met = events.select("user_id", utc_day(F.col("event_time")).cast("string").alias("day"), "category_code", "brand").distinct()
    kinds = [("day", "day"), ("category", "category_code"), ("brand", "brand")]
    pairs = met.select(
        "user_id", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in kinds])).alias("p")
    ).select("user_id", "p.*").where("value IS NOT NULL").distinct()
    return pairs if known is None else pairs.join(known, ["user_id", "kind", "value"], "left_anti")


def _touched_sessions(events: DataFrame, known: DataFrame | None) -> DataFrame:
    """Sessions of these events merged with their stored state: start, end, owner, and what they counted for before."""
    own = session_visits(events).groupBy("user_session").agg(
        F.min("first_time").alias("start"), F.max("last_time").alias("end"), F.min(F.struct("first_time", "user_id")).alias("first")
    )
    before = "old_user bigint, old_micros bigint"
    if known is None:
        merged = own.select("*", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in before.split(", ")])
    else:
        # The state after the latest export that touched the session.
        last = known.groupBy("user_session").agg(F.max_by(F.struct("start", "end", "first"), "position").alias("old"))
        merged = own.join(last, "user_session", "left").select(
            "user_session",
            F.least("start", "old.start").alias("start"),
            F.greatest("end", "old.end").alias("end"),
            F.least("first", "old.first").alias("first"),
            F.col("old.first.user_id").alias("old_user"),
            (F.unix_micros("old.end") - F.unix_micros("old.start")).alias("old_micros"),
        )
    return merged


def holds_export(spark: SparkSession, store: str, name: str) -> bool:
    """Whether an export was added to the store as a whole."""
    return path_exists(spark, f"{store}/users/as_of={name}/_SUCCESS")


def add_export(spark: SparkSession, store: str, events: DataFrame, name: str, earlier: Sequence[str]) -> None:
    """Add one export's valid events to the store; ``earlier`` names those it already holds, oldest first.

    An export that is already there is left as it is. ``users`` is written last,
    so an export counts as added only when everything else is in place.
    """
    if holds_export(spark, store, name):
        return

    def keep(rows: DataFrame, table: str) -> DataFrame:
        path = f"{store}/{table}/as_of={name}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    known = _read(spark, store, "pairs", earlier)
    pairs = keep(_new_pairs(events, known.drop("position") if known is not None else None), "pairs")
    sessions = keep(_touched_sessions(events, _read(spark, store, "sessions", earlier)), "sessions")
    totals = events.groupBy("user_id").agg(
        F.count_if(~is_purchase()).alias("clicks"),
        F.count_if(is_purchase()).alias("purchases"),
        F.sum(purchase_price()).alias("spend"),
        F.count(purchase_price()).alias("priced"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    met = pairs.groupBy("user_id").agg(
        *[F.count_if(F.col("kind") == k).alias(c) for k, c in (("day", "n_days"), ("category", "n_categories"), ("brand", "n_brands"))]
    )
    micros = F.unix_micros("end") - F.unix_micros("start")
    changes = F.array(
        F.struct(F.col("first.user_id").alias("user_id"), F.lit(1).alias("n"), micros.alias("micros")),
        F.struct(F.col("old_user").alias("user_id"), F.lit(-1).alias("n"), (-F.col("old_micros")).alias("micros")),
    )
    owned = sessions.select(F.explode(changes).alias("c")).select("c.*").where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.sum("n").alias("n_sessions"), F.sum("micros").alias("session_micros")
    )
    parts = [totals, met, owned]
    if earlier:
        parts.append(_read(spark, store, "users", earlier[-1:]).drop("position"))
    columns = {"user_id": "bigint", **dict.fromkeys(_SUMS, "bigint"), "spend": "double", "first_time": "timestamp", "last_time": "timestamp"}
    aligned = [p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]) for p in parts]
    rows = aligned[0]
    for part in aligned[1:]:
        rows = rows.unionByName(part)
    keep(
        rows.groupBy("user_id").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _SUMS], F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
        ),
        "users",
    )


def features_as_of(spark: SparkSession, store: str, name: str, inactive_days: int | None = 30) -> DataFrame:
    """The ten features of every customer after an export, as a roll-up of all events up to it would give them."""
    users = spark.read.parquet(f"{store}/users/as_of={name}")
    end = users.agg(F.max(F.unix_micros("last_time"))).first()[0]
    at = instant_literal(end or 0)
    none_as_null = {c: F.nullif(F.col(c), F.lit(0)) for c in ("n_categories", "n_brands")}
    found = {
        "user_id": F.col("user_id"),
        "clicks": F.col("clicks"),
        "purchases": F.col("purchases"),
        "avg_session_time": F.coalesce(F.try_divide(F.col("session_micros") / 60e6, F.col("n_sessions")), F.lit(0.0)),
        "active_days": F.col("n_days"),
        "days_since_last_visit": recency_sentinel(days_between(at, F.col("last_time")), inactive_days),
        "account_age_days": days_between(at, F.col("first_time")),
        "avg_order_value": F.coalesce(F.try_divide(F.col("spend"), F.col("priced")), F.lit(0.0)),
        "total_spend": F.col("spend"),
        "n_unique_categories": none_as_null["n_categories"],
        "n_unique_brands": none_as_null["n_brands"],
    }
    return users.select(*[found[c].alias(c) for c in ROLLUP_COLUMNS])
