"""Intermediate tables in the shared work folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return a scan of it.

    This cuts the lineage: a lost executor costs one stage, not the whole job.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_once(df: DataFrame, label: str) -> DataFrame:
    """Like ``saved``, and free the disk that the shuffles of ``df`` took; for a table that nothing else reads."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return saved(df, label)
    finally:
        conf.set(setting, before)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a saved table for broadcast when its row count allows it.

    Larger tables are returned as they are, so that Spark shuffles the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, hot_keys: int = 10_000) -> DataFrame:
    """Give each row of a saved table the columns of the ``lookup`` row with its key, or nulls.

    ``lookup`` has each key once. A key that holds more than one in
    ``hot_keys`` rows would fill a task of its own; there are fewer than
    ``hot_keys`` such keys, so their lookup rows are broadcast.
    """
    share = rows.count() // hot_keys
    hot = saved(rows.groupBy(key).count().where(F.col("count") > max(share, hot_keys)).select(key), "hot-keys")
    known = F.broadcast(lookup.join(F.broadcast(hot), key, "left_semi"))
    cold = rows.join(F.broadcast(hot), key, "left_anti").join(lookup, key, "left")
    return cold.unionByName(rows.join(F.broadcast(hot), key, "left_semi").join(known, key, "left"))


def first_of_each(rows: DataFrame, group: str, order: list[Column], n: int, spread: int = 64) -> DataFrame:
    """The first ``n`` rows of each group with their ``rank``; a large group is first ranked in ``spread`` parts."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(spread))
    best = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)))
    best = best.where(F.col("rank") <= n).drop("part", "rank")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= n)
