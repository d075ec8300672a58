"""Where jobs leave their outputs: one folder per job, inputs and parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.staging import input_fingerprint, staged_path, stage_table
from shelfcast.sources.tables import table_path


def output_path(spark: SparkSession, job: str, data_dir: str, tables: Sequence[str], params: dict | None = None) -> str:
    """Folder for ``job``'s outputs on these inputs; reruns use the
    same folder."""
    key = {"inputs": input_fingerprint(spark, [table_path(data_dir, t) for t in tables]), "params": params or {}}
    return staged_path(spark, job, key)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return the stored rows."""
    return stage_table(df, path, partition_by)
