"""Reading corpus tables and keeping intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.workspace import work_dir

#: Keys that hold more than one in so many rows are frequent; there are fewer of them than this.
FREQUENT = 1000


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The corpus table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files, so a lost executor recomputes one step only,
    and values such as generated row numbers never change on a retry.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name, uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_facts(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """``rows.join(facts, keys)``, where ``facts`` has one row per key and in ``times`` how many rows have it.

    The facts of frequent keys are sent to every task and only the other rows
    are shuffled, so the rows of one key never have to meet in one task.
    Keys must not be null, and ``facts`` must give the same rows when read again.
    """
    total = facts.agg(F.sum("times")).first()[0] or 0
    often = F.col("times") * FREQUENT > total
    frequent = facts.where(often).drop("times")
    others = rows.join(F.broadcast(frequent.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(frequent), keys).unionByName(others.join(facts.where(~often).drop("times"), keys))
