"""Ordered-sequence helpers that stay balanced when one key is very hot.

A plain ``lag`` over ``Window.partitionBy(vessel)`` sends a vessel's whole track
to one task; a harbour tug that sends a large share of all messages would then
dominate the job. Here the track is cut into time buckets: the window runs per
``(key, bucket)``, and a small summary table with one row per key and bucket
(bounded by the time span, not by the ping count) carries the last row of the
previous bucket across the cut. The big table is shuffled once, by
``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_values(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence,
    values: Sequence[str],
    prefix: str = "prev_",
    monotone: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` holding each value of the previous row in the ``(key, order)`` sequence.

    ``bucket`` must be monotone in ``order`` (for example the hour of the
    timestamp the order starts with) and every value must be fixed by the
    order (ties on the whole order carry equal values). The first row of a key
    gets NULL. One window pass per ``(key, bucket)`` yields the in-bucket lag
    and each bucket's last values; the bucket's first row takes the previous
    bucket's last values from a summary with one row per bucket.

    With ``monotone`` (every value never decreases along the order, like a
    timestamp) the summary is a plain ``max`` per bucket, which Spark combines
    on each executor before its small shuffle; otherwise it is read off the
    same window pass.
    """
    w_in = Window.partitionBy(key, bucket).orderBy(*order)
    lags = {"_first": F.row_number().over(w_in) == 1, **{f"_lag_{v}": F.lag(v).over(w_in) for v in values}}
    if monotone:
        inner = df.withColumns(lags)
        per_bucket = df.groupBy(key, bucket).agg(F.struct(*[F.max(v).alias(v) for v in values]).alias("_last"))
    else:
        w_all = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        inner = df.withColumns({**lags, "_last": F.struct(*[F.last(v).over(w_all).alias(v) for v in values])})
        per_bucket = inner.where(F.col("_first")).select(key, bucket, "_last")
        inner = inner.drop("_last")
    last = per_bucket.withColumn("_pb", F.lag("_last").over(Window.partitionBy(key).orderBy(bucket))).select(
        key, bucket, "_pb"
    )
    joined = inner.join(last, [key, bucket], "inner")
    out = joined.withColumns(
        {f"{prefix}{v}": F.when(F.col("_first"), F.col("_pb")[v]).otherwise(F.col(f"_lag_{v}")) for v in values}
    )
    return out.drop("_first", "_pb", *[f"_lag_{v}" for v in values])


def label_runs(df: DataFrame, key: str, bucket: str, order: Sequence, label: str, out: str = "run") -> DataFrame:
    """Add ``out``: a per-key run number that grows by one whenever ``label`` changes along the order.

    One window pass per ``(key, bucket)`` gives each row's changes so far within
    its bucket, and each bucket's first label, last label and change count; a
    summary with one row per bucket then tells whether a bucket continues the
    previous bucket's run and how many runs started before it. ``label`` must be
    fixed by the order (ties on the whole order carry one label).
    """
    w = Window.partitionBy(key, bucket).orderBy(*order)
    prev = F.lag(label).over(w)
    steps = df.withColumns(
        {
            "_first": F.row_number().over(w) == 1,
            "_chg": F.when(prev.isNotNull() & (prev != F.col(label)), F.lit(1)).otherwise(F.lit(0)),
        }
    )
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = steps.withColumns(
        {
            "_cum": F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_tot": F.sum("_chg").over(w_all),
            "_last": F.last(label).over(w_all),
        }
    )
    by_bucket = Window.partitionBy(key).orderBy(bucket)
    prev_last = F.lag("_last").over(by_bucket)
    summary = (
        steps.where(F.col("_first"))
        .select(key, bucket, F.col(label).alias("_head_label"), "_last", "_tot")
        .withColumn(
            "_head",
            F.when(prev_last.isNull() | (prev_last != F.col("_head_label")), F.lit(1)).otherwise(F.lit(0)),
        )
        .withColumn(
            "_off",
            F.coalesce(
                F.sum(F.col("_head") + F.col("_tot")).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(key, bucket, "_head", "_off")
    )
    joined = steps.drop("_tot", "_last").join(summary, [key, bucket], "inner")
    return joined.withColumn(out, F.col("_off") + F.col("_head") + F.col("_cum")).drop(
        "_first", "_chg", "_cum", "_head", "_off"
    )
