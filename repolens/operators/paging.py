"""Paging: windows of rows in key order, at any depth."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.session import work_dir

# Ranges that are counted at a time, and rows that are few enough to sort.
RANGES, FEW = 1024, 100_000


def number_rows(rows: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add a 1-based global ``position`` in ``order`` without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each row's
    index inside its partition plus the row counts of all earlier
    partitions (a table with one row per partition) gives its position.
    The numbered rows are checkpointed so both passes see the same split.
    """
    spark = rows.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id()
    ).checkpoint()
    tagged = tagged.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    # ``starts`` has one row per partition, a bound set by the job itself.
    return tagged.join(F.broadcast(starts), "_pid").withColumn(
        "position", F.col("_start") + F.col("_local") + 1
    ).drop("_pid", "_local", "_start")


def _whole_number(df: DataFrame, name: str) -> Column | None:
    """``name`` as a whole number of the same order, or None for other types."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.IntegralType):
        return F.col(name).cast("bigint")
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(name)
    return F.unix_date(name).cast("bigint") if isinstance(kind, T.DateType) else None


def window_of(df: DataFrame, order: list[str], start: int, count: int) -> DataFrame:
    """Rows at 0-based positions ``start`` .. ``start + count - 1`` in ``order``, nulls first.

    Rows are counted per range of the first key, and the ranges that hold the window are counted more
    finely until few rows are left; only those are sorted. At most ``RANGES`` counts reach the driver at a time. A first
    key that is neither a whole number nor a time is sorted in full.
    """
    key = _whole_number(df, order[0])
    if key is None:
        return _page(number_rows(df, order), start, count)
    total, nulls, low, high = df.agg(F.count("*"), F.count_if(key.isNull()), F.min(key), F.max(key)).first()
    end = min(start + count, total)
    if start >= end:
        return df.limit(0)
    if end <= nulls:
        left, before, held = key.isNull(), 0, nulls
    else:
        before, held, width = nulls, total - nulls, 0
        while held > max(FEW, 2 * count) and width != 1:
            width = (high - low) // RANGES + 1
            # Division rounds towards zero, so the range around zero is twice as wide.
            place = F.expr(f"_key div {width}")
            counts = sorted(df.select(key.alias("_key")).where(F.col("_key").between(low, high)).groupBy(place.alias("i")).count().collect())
            ends = list(accumulate((n for _, n in counts), initial=before))
            first = max(bisect_right(ends, start) - 1, 0)
            last = bisect_left(ends, end) - 1
            i, j = counts[first][0], counts[last][0]
            low, high = max(low, i * width - (width - 1) * (i <= 0)), min(high, j * width + (width - 1) * (j >= 0))
            before, held = ends[first], ends[last + 1] - ends[first]
        left = key.between(low, high)
        if start < nulls:
            left, before, held = left | key.isNull(), 0, held + nulls
    rows = df.where(left)
    if held > max(FEW, 2 * count):
        # Very many rows share one key.
        return _page(number_rows(rows, order), start - before, count)
    return rows.orderBy(*order).offset(start - before).limit(count)


def _page(numbered: DataFrame, start: int, count: int) -> DataFrame:
    return numbered.where(F.col("position").between(start + 1, start + count)).orderBy("position").drop("position")
