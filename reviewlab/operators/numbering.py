"""Exact row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.sources.staging import stage_table


def number_rows(spark: SparkSession, rows: DataFrame, groups: list[str], order: list[str],
                name: str = "place", counted: Column | None = None) -> DataFrame:
    """Append ``name``: the row's number within its group, from 1, in ascending ``order``.

    Equal to a plain ``row_number``, but a group that holds a third of all rows is spread over many
    tasks: rows are dealt out by range, numbered within each range, and moved on by the number
    of the group's rows in earlier ranges. Group columns are taken as not null, and ``order`` as unique in a group.
    With ``counted``, only rows for which it holds are counted; the others get the number of those before them.
    """
    ranged = stage_table(spark, rows.repartitionByRange(*groups, *order)
                         .withColumn("_range", F.spark_partition_id()), "rows-in-ranges")
    one = F.lit(1) if counted is None else F.when(counted, 1)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*groups, "_range").agg(F.count(one).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    within = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(name, F.count(one).over(within)).join(offsets, [*groups, "_range"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before"))
