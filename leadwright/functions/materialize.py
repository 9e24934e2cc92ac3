"""Materialise an intermediate result once and cut its lineage.

When one aggregate feeds several branches of a plan, Catalyst may push
different filters into each copy, so the shuffle is not reused and the input
is scanned again per branch. Checkpointing the (much smaller) aggregate to
the cluster's shared checkpoint folder evaluates it once; both branches then
read the written copy, and a lost executor costs a re-read rather than a
recomputation from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def ensure_checkpoint_dir(spark) -> None:
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(configured)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once into the shared checkpoint folder and return it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
