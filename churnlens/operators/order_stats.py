"""Exact order statistics (k-th smallest values) without a global sort.

Exact quantiles, medians and "the k smallest hash keys" all need the value
at a given rank of a large column. Spark's exact ``percentile`` merges every
distinct value into one buffer, and a global ``orderBy`` moves the whole
column through a range shuffle. Instead:

1. one aggregation counts each series and sketches it with
   ``percentile_approx`` near the wanted fractions;
2. a second aggregation returns a histogram (value, count) of one thin slice
   around each wanted rank, ties collapsed, and counts the values between
   the slices;
3. the exact ranks are read off the slices.

A rank that its slice misses, as the given fraction was rough, gets a slice
aimed at the rank itself. Only the thin slices reach the driver, never the
column: a slice spans at most a few thousandths of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000
#: Half the width of a slice, in units of the sketch's accuracy, for each try.
_WIDEN = (4.0, 4.0, 32.0, 256.0)


def order_statistics(
    df: DataFrame,
    series: Mapping[str, Column],
    fractions: Mapping[str, float | Sequence[float]],
    ranks_for: Callable[[str, int], list[int]],
    accuracy: int = DEFAULT_ACCURACY,
) -> tuple[dict[str, int], dict[str, dict[int, object]]]:
    """Exact values at chosen 0-based ranks of each series, ascending order.

    ``series`` maps a name to a column expression; NULL means "not in the
    series". ``fractions`` gives, per series, the rough share or shares of
    rows below the wanted ranks, used to aim the slices. ``ranks_for(name, n)``
    returns the wanted ranks once the series' non-NULL count ``n`` is known.
    Returns the counts and ``{name: {rank: value}}``.
    """
    if not series:
        return {}, {}
    aims = {name: [f] if isinstance(f, (int, float)) else sorted(f) for name, f in fractions.items() if name in series}
    counts, slices = _sketch_slices(df, series, aims, _WIDEN[0] / accuracy, accuracy)
    pending = {name: sorted(set(ranks_for(name, n))) for name, n in counts.items() if n > 0}
    results: dict[str, dict[int, object]] = {name: {} for name in pending}
    for margin in (*_WIDEN[1:], None):
        for name, found in _read_slices(df, series, pending, slices).items():
            results[name].update(found)
        pending = {
            name: missed for name, ranks in pending.items() if (missed := [r for r in ranks if r not in results[name]])
        }
        if not pending:
            return counts, results
        if margin is not None:
            aims = {name: [(r + 0.5) / counts[name] for r in ranks] for name, ranks in pending.items()}
            _, slices = _sketch_slices(df, series, aims, margin / accuracy, accuracy)
    raise RuntimeError(f"no slice held the wanted ranks of {sorted(pending)}; did the rows change between reads?")


def _sketch_slices(df, series, aims, margin, accuracy):
    """Count of each aimed series and its slices: disjoint (low, high) bounds around the aims, ascending."""
    aggs = []
    for i, (name, shares) in enumerate(aims.items()):
        ends = [F.lit(min(1.0, max(0.0, s + d))) for s in shares for d in (-margin, margin)]
        aggs += [F.count(series[name]).alias(f"n{i}"), F.percentile_approx(series[name], F.array(*ends), accuracy).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    slices = {}
    for i, name in enumerate(aims):
        ends = row[f"s{i}"] or []
        slices[name] = []
        for low, high in zip(ends[::2], ends[1::2]):
            if isinstance(low, int):  # the sketch rounds large integers to doubles
                low = max(low - int(math.ulp(float(low))), -(1 << 63))
                high = min(high + int(math.ulp(float(high))), (1 << 63) - 1)
            if slices[name] and low <= slices[name][-1][1]:
                low = slices[name].pop()[0]
            slices[name].append((low, high))
    return {name: int(row[f"n{i}"]) for i, name in enumerate(aims)}, slices


def _read_slices(df, series, pending, slices):
    """One job: the wanted ranks that lie in a slice of their series, with their values."""
    names = list(pending)
    if not names:
        return {}
    parts = []
    for i, name in enumerate(names):
        v = series[name]
        # Slices that begin at or below the value; it lies in the last of these or behind it.
        begun = sum((F.when(v >= F.lit(low), 1).otherwise(0) for low, _ in slices[name]), F.lit(0))
        inside = reduce(or_, [(v >= F.lit(low)) & (v <= F.lit(high)) for low, high in slices[name]])
        part = F.struct(F.lit(i).alias("sid"), begun.alias("begun"), F.when(inside, v).alias("raw"))
        parts.append(F.when(v <= F.lit(slices[name][-1][1]), part))
    cells = (
        df.select(F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("p"))
        .groupBy("p.sid", "p.begun", "p.raw")
        .agg(F.count(F.lit(1)).alias("c"))
        .collect()
    )
    found = {name: {} for name in names}
    before = dict.fromkeys(names, 0)
    # Values of a slice come before the gap behind it, and NaN after all numbers.
    for cell in sorted(cells, key=lambda r: (r["sid"], r["begun"], r["raw"] is None, r["raw"] != r["raw"], r["raw"] or 0)):
        name = names[cell["sid"]]
        end = before[name] + cell["c"]
        if cell["raw"] is not None:
            found[name].update((r, cell["raw"]) for r in pending[name] if before[name] <= r < end)
        before[name] = end
    return found


def exact_quantiles(
    df: DataFrame, columns: list[str], q: float, accuracy: int = DEFAULT_ACCURACY
) -> dict[str, tuple[float | None, int]]:
    """Exact ``q`` quantile of each column: position ``q*(n-1)`` of the sorted
    non-NULL values, linearly interpolated. Returns ``{column: (value, n)}``;
    the value is None when the column has no non-NULL value."""
    series = {c: F.col(c).cast("double") for c in columns}

    def ranks_for(_name: str, n: int) -> list[int]:
        pos = q * (n - 1)
        r0 = int(math.floor(pos))
        return [r0, min(r0 + 1, n - 1)]

    counts, values = order_statistics(df, series, {c: q for c in columns}, ranks_for, accuracy)
    out = {}
    for c in columns:
        n = counts[c]
        if n == 0:
            out[c] = (None, 0)
            continue
        pos = q * (n - 1)
        r0 = int(math.floor(pos))
        r1 = min(r0 + 1, n - 1)
        v0 = float(values[c][r0])
        v1 = float(values[c][r1])
        frac = pos - r0
        out[c] = (v0 + (v1 - v0) * frac if frac > 0 else v0, n)
    return out


def grouped_quantiles(
    df: DataFrame, group_col: str, groups: list, columns: list[str], q: float, accuracy: int = DEFAULT_ACCURACY
) -> dict[object, dict[str, tuple[float | None, int]]]:
    """Exact ``q`` quantile of each column within each group, in one set of passes."""
    series = {}
    names = {}
    for gi, g in enumerate(groups):
        for c in columns:
            name = f"{gi}:{c}"
            names[name] = (g, c)
            series[name] = F.when(F.col(group_col).eqNullSafe(F.lit(g)), F.col(c).cast("double"))

    def ranks_for(_name: str, n: int) -> list[int]:
        pos = q * (n - 1)
        r0 = int(math.floor(pos))
        return [r0, min(r0 + 1, n - 1)]

    counts, values = order_statistics(df, series, {n: q for n in series}, ranks_for, accuracy)
    out: dict[object, dict[str, tuple[float | None, int]]] = {g: {} for g in groups}
    for name, (g, c) in names.items():
        n = counts[name]
        if n == 0:
            out[g][c] = (None, 0)
            continue
        pos = q * (n - 1)
        r0 = int(math.floor(pos))
        r1 = min(r0 + 1, n - 1)
        v0, v1 = float(values[name][r0]), float(values[name][r1])
        frac = pos - r0
        out[g][c] = (v0 + (v1 - v0) * frac if frac > 0 else v0, n)
    return out
