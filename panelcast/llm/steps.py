"""Steps that several text operators take: storing a table between two stages
and numbering rows in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to a new folder and read it back, so that later jobs
    start from there and a lost executor costs no earlier stage."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def numbered(frame: DataFrame, order: list[Column], path: str, name: str) -> DataFrame:
    """``frame`` with the column ``name``: each row's place in ``order`` from 0.

    Rows are range-partitioned and sorted within their partitions. A row's place
    is its place in the partition plus the sizes of all partitions before, so
    only one number per partition meets in one task. Rows that are equal in
    ``order`` end up in one partition; give a unique last column if many are."""
    low = (1 << 33) - 1  # monotonically_increasing_id holds the partition above its lowest 33 bits.
    place = stored(frame.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(name, F.monotonically_increasing_id()), path)
    part = F.shiftright(name, 33).alias("partition")
    before = F.sum("rows").over(Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1))
    starts = (place.groupBy(part).agg(F.count("*").alias("rows"))
              .select("partition", F.coalesce(before, F.lit(0)).alias("before")))
    return (place.join(F.broadcast(starts), F.shiftright(name, 33) == F.col("partition"))
            .withColumn(name, F.col("before") + F.col(name).bitwiseAND(low)).drop("partition", "before"))
