"""Merging buyers registered twice and artists entered twice.

Of the records that share an identity, the one with the smallest id stays as
stored.  The others are removed, and the rows that named them name the kept one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.columns import normalised
from cadenza.sources.tables import read_table, table_path, write_table

#: Table of records, its id, what identifies a person or act, and the table that names the id.
MERGED = [("buyer", "customer_id", "email", "invoice"), ("artist", "artist_id", "name", "album")]


def replacements(records: DataFrame, key: str, identity: str) -> DataFrame:
    """``removed_id`` and ``kept_id`` of the records that share their identity with one of a smaller id.

    Missing and blank identities match nothing.
    """
    known = records.select(F.col(key).alias("removed_id"), normalised(identity).alias("identity")).dropna()
    kept = known.groupBy("identity").agg(F.min("removed_id").alias("kept_id"))
    return known.join(kept, "identity").where("removed_id <> kept_id").groupBy("removed_id").agg(F.min("kept_id").alias("kept_id"))


def merge_duplicate_records(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Write merged ``buyer``, ``artist``, ``invoice`` and ``album`` tables under ``out_root``.

    The raw tables stay as they are.  The replaced ids are written first, so
    the tables and the report agree, and a rerun writes the same again.
    Returns one row per removed record: table_name, removed_id, kept_id and
    moved, the number of invoices or albums that named it.
    """
    report = None
    for table, key, identity, naming in MERGED:
        records, rows = read_table(spark, raw_root, table), read_table(spark, raw_root, naming)
        write_table(replacements(records, key, identity), out_root, f"{table}_replaced")
        replaced = spark.read.parquet(table_path(out_root, f"{table}_replaced"))
        write_table(records.join(replaced, records[key] == replaced["removed_id"], "left_anti"), out_root, table)
        moved_to = rows.join(replaced, rows[key] == replaced["removed_id"], "left")
        write_table(moved_to.withColumn(key, F.coalesce("kept_id", key)).select(rows.columns), out_root, naming)
        named = rows.groupBy(F.col(key).alias("removed_id")).agg(F.count(F.lit(1)).alias("moved"))
        part = replaced.join(named, "removed_id", "left").select(
            F.lit(table).alias("table_name"), "removed_id", "kept_id", F.coalesce("moved", F.lit(0)).alias("moved"))
        report = part if report is None else report.unionByName(part)
    return report
