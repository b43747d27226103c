"""The shared work folder: where jobs keep written tables, progress and models.

Everything a job must find again after an executor or driver is lost --
cut lineage, stream progress, merge ledgers, trained models -- lives under
the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage (HDFS, an object store, a network mount).  The setting is
read from the session.  Only a ``local[...]`` session without the setting
falls back to a fresh private folder, because there the one machine is the
whole cluster.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Base of the shared work folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CONF, None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cadenza-")
        spark.conf.set(_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root for one job's outputs, e.g. ``work_dir(spark, "ingest", key)``."""
    return "/".join([shared_root(spark), "cadenza", *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it with a short lineage.

    Used by iterative jobs so that a lost executor recomputes one step,
    not the whole chain.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
