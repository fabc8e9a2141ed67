"""Row-order window operators over each series (``keys`` partition, ``ts`` order).

All frames are ROWS frames, so each plans as one shuffle by key, one sort and
one window pass; several lags of the same window share that pass.  A series
is one symbol's bar history, bounded by the calendar.  Whole-series
constants (means, counts) are computed with an aggregate joined back rather
than an unordered window, which keeps the partial aggregation map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(keys=("symbol",), ts: str = "ts"):
    return Window.partitionBy(*keys).orderBy(ts)


def first_difference(df: DataFrame, col: str, out: str | None = None, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """x[t] - x[t-1] by row order; NULL on each series' first row."""
    return df.withColumn(out or f"{col}_diff", F.col(col) - F.lag(col).over(ordered(keys, ts)))


def pct_change(df: DataFrame, col: str, out: str, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """100 * (x[t] / x[t-1] - 1); NULL on the first row or when the previous value is 0."""
    prev = F.lag(col).over(ordered(keys, ts))
    return df.withColumn(out, F.lit(100.0) * (F.try_divide(F.col(col), prev) - F.lit(1.0)))


def integrate(diffs: DataFrame, diff_col: str, anchors: DataFrame, anchor_col: str, out: str = "level",
              keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Levels from differences: the anchor level plus the running sum of differences."""
    running = F.sum(diff_col).over(ordered(keys, ts).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (diffs.join(anchors.select(*keys, anchor_col), list(keys), "inner")
            .withColumn(out, F.col(anchor_col) + running))


# Frame offsets (before, after) of each moving-average label alignment for odd h.
def moving_average_frame(h: int, align: str) -> tuple[int, int]:
    if align == "trailing":
        return -(h - 1), 0
    if align == "center":
        return -((h - 1) // 2), (h - 1) // 2
    if align == "reference":
        # Labelled one row after the centre: rows t-(h//2+1) .. t+(h//2-1).
        return -(h // 2 + 1), h // 2 - 1
    raise ValueError(f"unknown alignment {align!r}")


def moving_average(df: DataFrame, col: str, h: int, align: str = "trailing", out: str = "ma",
                   keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Mean of ``h`` consecutive rows; rows whose window is not full are dropped."""
    lo, hi = moving_average_frame(h, align)
    w = ordered(keys, ts).rowsBetween(lo, hi)
    return (df.withColumn(out, F.avg(col).over(w)).withColumn("_n", F.count(col).over(w))
            .filter(F.col("_n") == h).drop("_n"))


def past_rows(values: Column, h: int, w) -> Column:
    """The ``h`` previous rows' ``values`` arrays, oldest first, flattened.

    One sliding ``collect_list`` frame replaces h separate lag functions (three
    times faster on the close model's 275 lagged values).  Whole arrays are
    collected, so NULL elements keep their places.
    """
    return F.flatten(F.collect_list(values).over(w.rowsBetween(-h, -1)))


def lag_embed(df: DataFrame, col: str, h: int, keys=("symbol",), ts: str = "ts",
              features: str = "features", label: str = "label") -> DataFrame:
    """Autoregression design rows: [x(t-h), ..., x(t-1), 1.0] labelled by x(t).

    Only rows with ``h`` rows before them are kept (n - h rows per series).
    """
    w = ordered(keys, ts)
    return (df.select(*keys, ts, F.concat(past_rows(F.array(F.col(col).cast("double")), h, w),
                                          F.array(F.lit(1.0))).alias(features),
                      F.col(col).alias(label), F.row_number().over(w).alias("_rn"))
            .filter(F.col("_rn") > h).drop("_rn"))


def lag_embed_tabular(df: DataFrame, columns: list[str], target: str, h: int, keys=("symbol",), ts: str = "ts",
                      features: str = "features", label: str = "label") -> DataFrame:
    """Design rows from whole previous rows.

    ``columns`` is the row layout, target included.  Features are the ``h``
    previous rows' values (oldest row first, each in ``columns`` order), then
    the current row's values except the target, then 1.0; the label is the
    current target.  Width is (h + 1) * len(columns).
    """
    w = ordered(keys, ts)
    past = past_rows(F.array(*[F.col(c).cast("double") for c in columns]), h, w)
    current = F.array(*[F.col(c).cast("double") for c in columns if c != target], F.lit(1.0))
    return (df.select(*keys, ts, F.concat(past, current).alias(features),
                      F.col(target).alias(label), F.row_number().over(w).alias("_rn"))
            .filter(F.col("_rn") > h).drop("_rn"))


def head_tail(df: DataFrame, n: int, cols: list[str], keys=("symbol",), ts: str = "ts") -> DataFrame:
    """First and last ``n`` rows of each series with ``end`` and ``pos`` columns.

    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so only 2n rows per series and input partition move.
    """
    first = Window.partitionBy(*keys).orderBy(F.col(ts).asc())
    last = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    head = (df.withColumn("pos", F.row_number().over(first)).filter(F.col("pos") <= n)
            .select(*keys, F.lit("head").alias("end"), F.col("pos").cast("int"), *cols))
    tail = (df.withColumn("pos", F.row_number().over(last)).filter(F.col("pos") <= n)
            .select(*keys, F.lit("tail").alias("end"), F.col("pos").cast("int"), *cols))
    return head.unionByName(tail)


def top_and_bottom(df: DataFrame, col: str, n: int, cols: list[str], keys=("symbol",), ts: str = "ts") -> DataFrame:
    """The ``n`` largest and ``n`` smallest non-null values per series; earlier time wins ties."""
    valid = df.filter(F.col(col).isNotNull())
    high = Window.partitionBy(*keys).orderBy(F.col(col).desc(), F.col(ts).asc())
    low = Window.partitionBy(*keys).orderBy(F.col(col).asc(), F.col(ts).asc())
    largest = (valid.withColumn("rank", F.row_number().over(high)).filter(F.col("rank") <= n)
               .select(*keys, F.lit("largest").alias("side"), F.col("rank").cast("int"), *cols))
    smallest = (valid.withColumn("rank", F.row_number().over(low)).filter(F.col("rank") <= n)
                .select(*keys, F.lit("smallest").alias("side"), F.col("rank").cast("int"), *cols))
    return largest.unionByName(smallest)


def carry_forward(df: DataFrame, mapping: dict[str, str], keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Columns holding the previous row's values: ``{out: source}``."""
    w = ordered(keys, ts)
    return df.select(*keys, ts, *[F.lag(src).over(w).alias(out) for out, src in mapping.items()])
