"""Row numbers within groups that may be very large.

``row_number().over(Window.partitionBy(g).orderBy(...))`` puts every row
of a group in one task.  That is fine for a country or a buyer, but not for
a group that holds a large share of a big table (all tracks of the most
common genre, say).  :func:`spread_row_number` gives the same numbers from a
range-partitioned sort: a large group is cut across many tasks, each task
numbers its slice, and a small table of per-slice counts turns the local
numbers into group-wide ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.plans.workspace import cut_lineage


def spread_row_number(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """``df`` with column ``name`` = 1, 2, ... within each ``group`` in ``order``.

    Equal to ``row_number()`` over ``Window.partitionBy(*group).orderBy(*order)``
    when ``order`` is a total order within a group.

    The rows are range-partitioned and sorted on (group, order), so a hot
    group spans many partitions.  Each row's position in its partition comes
    from ``monotonically_increasing_id`` (consecutive within a partition) and
    the sorted result is checkpointed so the positions never change on a
    retry.  The per-(partition, group) counts hold at most partitions +
    groups rows; a window over them yields each slice's offset.
    """
    keys = [F.col(c) for c in group] + list(order)
    tagged = cut_lineage(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    keys_of_slice = {c: f"_key_{i}" for i, c in enumerate(group)}
    slices = (
        tagged.groupBy(*group, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(*[F.col(c).alias(k) for c, k in keys_of_slice.items()],
                F.col("_slice").alias("_slice_of"), "_first", "_offset")
    )
    # NULL group keys form a group of their own, as in a window.
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys_of_slice.items()] + [F.col("_slice") == F.col("_slice_of")]
    number = F.col("_pos") - F.col("_first") + F.col("_offset") + 1
    return tagged.join(slices, cond).select(*df.columns, number.alias(name))
