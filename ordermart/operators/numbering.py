"""Dense, gap-free global numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted on the ordering columns, each
row's position inside its partition is read off ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33), and the result
is written to the shared folder so the sampled range bounds can never
differ between the two uses below. Per-partition row counts (one row per
partition, a size bounded by the partition count) give running offsets that are
broadcast back. Ties in the ordering are split across partitions only when a
tie-breaking column is part of the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import stage

_LOCAL_BITS = 33


def with_global_position(df: DataFrame, order: Sequence[Column], position_col: str = "_pos") -> DataFrame:
    """Add the 0-based position of each row in the given total order."""
    ranged = stage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id()),
        "positions",
    )
    part = F.shiftright(F.col("_mono"), _LOCAL_BITS)
    local = F.col("_mono") - F.shiftleft(part, _LOCAL_BITS)
    tagged = ranged.withColumn("_part", part).withColumn("_local", local)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(position_col, F.col("_offset") + F.col("_local"))
        .drop("_mono", "_part", "_local", "_offset")
    )


def surrogate_keys(df: DataFrame, natural_id: str, key_col: str) -> DataFrame:
    """Number the rows 1..N by ascending natural id (code-point order, NULL first).

    The natural id must be unique, as it is after deduplication on it. The key
    column is placed first.
    """
    positioned = with_global_position(df, [F.col(natural_id).asc_nulls_first()], "_pos")
    keyed = positioned.withColumn(key_col, (F.col("_pos") + 1).cast("long")).drop("_pos")
    return keyed.select(key_col, *[c for c in df.columns])
