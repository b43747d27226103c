"""Schemas of the store's eight raw tables, and reading and writing them.

Every table is read with its declared schema, so a file whose column types
drift fails loudly instead of silently changing a result. All fields are
nullable: raw inputs are dirty.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "employee": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("reports_to", T.LongType()),
        T.StructField("hire_date", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "buyer": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("fax", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("support_rep_id", T.LongType()),
    ]),
    "invoice": T.StructType([
        T.StructField("invoice_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("billing_address", T.StringType()),
        T.StructField("billing_city", T.StringType()),
        T.StructField("billing_state", T.StringType()),
        T.StructField("billing_country", T.StringType()),
        T.StructField("billing_postal_code", T.StringType()),
        T.StructField("total", MONEY),
    ]),
    "invoice_line": T.StructType([
        T.StructField("invoice_line_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "track": T.StructType([
        T.StructField("track_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("media_type_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
        T.StructField("composer", T.StringType()),
        T.StructField("milliseconds", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]),
    "album": T.StructType([
        T.StructField("album_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.LongType()),
    ]),
    "artist": T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "genre": T.StructType([
        T.StructField("genre_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

#: Tables that only some analyses need: what buyers said about themselves, and payments towards invoices.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "buyer_profile": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("gender", T.StringType()),
    ]),
    "payment": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("amount", MONEY),
    ]),
}


@dataclass(frozen=True)
class Store:
    """The eight store tables as DataFrames.

    ``lines_distinct`` records that ``invoice_line`` already holds each
    identical row once (true for tables written by the ingest step), so
    analyses can skip their own de-duplication shuffle.
    """

    employee: DataFrame
    buyer: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    track: DataFrame
    album: DataFrame
    artist: DataFrame
    genre: DataFrame
    lines_distinct: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name in SCHEMAS}

    def with_tables(self, **changes) -> "Store":
        return replace(self, **changes)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema((SCHEMAS | OPTIONAL_SCHEMAS)[name]).parquet(table_path(root, name))


def check_tables(spark: SparkSession, root: str) -> None:
    """Fail when a table under ``root`` is missing or lacks a declared column.

    Reading with a declared schema would show such a column as all NULL.
    """
    missing, lacking = [], []
    for name in TABLE_NAMES:
        try:
            found = spark.read.parquet(table_path(root, name)).columns
        except AnalysisException:
            missing.append(name)
            continue
        lacking += [f"{name}.{c}" for c in SCHEMAS[name].names if c not in found]
    if missing:
        raise FileNotFoundError(f"input tables missing under {root}: {', '.join(missing)}")
    if lacking:
        raise ValueError(f"declared columns missing under {root}: {', '.join(lacking)}")


def tables_fingerprint(spark: SparkSession, root: str) -> str:
    """A value that changes when a file of a table under ``root`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(root, name) for name in TABLE_NAMES])
    state = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "-".join(map(str, state))


def read_store(spark: SparkSession, root: str, lines_distinct: bool = False) -> Store:
    """Read all eight tables under ``root`` lazily (nothing is scanned yet)."""
    return Store(
        **{name: read_table(spark, root, name) for name in TABLE_NAMES},
        lines_distinct=lines_distinct,
    )


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as table ``name`` under ``root``, replacing an earlier copy."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path
