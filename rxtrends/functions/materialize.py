"""Materialising intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it to the shared checkpoint folder.

    The plan is persisted while the checkpoint is written, so it runs once
    rather than once for the action and again for the checkpoint files. The
    result reads from reliable storage, so a lost executor does not send
    later stages back to the sources.
    """
    from rxtrends.session import shared_root

    shared_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
