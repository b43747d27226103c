"""Merging invoice lines that arrive in batches into a target table keyed by line id.

The target is a Parquet table partitioned into blocks of consecutive
``invoice_line_id`` values (``ids_per_block`` ids each).  Merging a batch
rewrites only the blocks the batch touches (dynamic partition overwrite):
rows of those blocks whose id is not in the batch are kept, and the batch's
rows replace or add the rest.  Line ids are handed out in increasing order,
so a batch of new lines touches only the newest blocks, and the cost of a
merge follows the batch, not the size of the target.  The merged blocks are
first written to a staging folder, because Spark cannot overwrite a table
it is reading in the same job.

A ledger of finished batches lives beside the target.  A batch is recorded
only after its merge has been committed, so after a stop the caller simply
re-delivers; finished batches are skipped and an interrupted one is merged
again, which is idempotent (the same ids are replaced by the same rows).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import SCHEMAS

KEY = "invoice_line_id"
BLOCK = "id_block"
#: Consecutive line ids per partition of the target.
DEFAULT_IDS_PER_BLOCK = 1_000_000


def _paths(target_root: str) -> tuple[str, str, str]:
    root = target_root.rstrip("/")
    return f"{root}/table", f"{root}/ledger", f"{root}/staging"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def finished_batches(spark: SparkSession, target_root: str) -> set[str]:
    """Ids of the batches already merged into the target."""
    ledger = _read_or_none(spark, _paths(target_root)[1])
    return set() if ledger is None else {r.batch_id for r in ledger.select("batch_id").distinct().collect()}


def _listed(spark: SparkSession, path: str, batch_id: str) -> bool:
    """Whether the list at ``path`` names the batch; only its rows are looked up."""
    rows = _read_or_none(spark, path)
    return rows is not None and not rows.where(F.col("batch_id") == batch_id).isEmpty()


def _list(spark: SparkSession, path: str, batch_id: str) -> None:
    spark.range(1).select(F.lit(batch_id).alias("batch_id")).write.mode("append").parquet(path)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: str, target_root: str,
                ids_per_block: int = DEFAULT_IDS_PER_BLOCK) -> bool:
    """Merge one batch of invoice lines into the target; False if it was merged before.

    The merged blocks are staged and listed as staged before the target
    changes.  A run that stopped while blocks were being replaced may have
    left the target incomplete, so a staged batch is finished from its staged
    copy, never computed again.
    """
    table, ledger, staging = _paths(target_root)
    if _listed(spark, ledger, batch_id):
        return False
    stage = f"{staging}/batch_id={batch_id}"
    if not _listed(spark, f"{ledger}.staged", batch_id):
        _stage(spark, batch, table, stage, ids_per_block)
        _list(spark, f"{ledger}.staged", batch_id)
    (
        spark.read.parquet(stage).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BLOCK).parquet(table)
    )
    _list(spark, ledger, batch_id)
    return True


def _stage(spark: SparkSession, batch: DataFrame, table: str, stage: str, ids_per_block: int) -> None:
    """Write the blocks that the batch touches, with the batch merged in."""
    cols = [f.name for f in SCHEMAS["invoice_line"].fields]
    incoming = batch.select(*cols).withColumn(BLOCK, F.floor(F.col(KEY) / F.lit(ids_per_block)).cast("bigint"))
    current = _read_or_none(spark, table)
    low, high = incoming.agg(F.min(BLOCK), F.max(BLOCK)).first()
    merged = incoming.dropDuplicates([KEY])
    if current is not None:
        # The range lets the scan skip the folders of all other blocks.
        near = current.where(F.col(BLOCK).between(low, high))
        # Only lines of blocks that are there already can replace any.
        replacing = incoming.join(near.select(BLOCK).distinct(), BLOCK, "left_semi")
        kept = (
            near.join(incoming.select(BLOCK).distinct(), BLOCK, "left_semi")
            .join(replacing.select(KEY), KEY, "left_anti")
            .select(*cols, BLOCK)
        )
        merged = kept.unionByName(merged)
    merged.repartition(BLOCK).write.mode("overwrite").partitionBy(BLOCK).parquet(stage)


def upsert_invoice_lines(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], target_root: str,
                         ids_per_block: int = DEFAULT_IDS_PER_BLOCK) -> DataFrame:
    """Merge ``(batch_id, lines)`` batches in order and return the target table.

    Re-delivered batches change nothing.  Columns of the result are those of
    ``invoice_line``, one row per distinct ``invoice_line_id``.
    """
    for batch_id, df in batches:
        merge_batch(spark, df, str(batch_id), target_root, ids_per_block)
    return read_target(spark, target_root)


def read_target(spark: SparkSession, target_root: str) -> DataFrame:
    """The merged lines, without the block column."""
    cols = [f.name for f in SCHEMAS["invoice_line"].fields]
    return spark.read.parquet(_paths(target_root)[0]).select(*cols)
