"""Staged tables: write a prepared DataFrame once, reload it in later jobs.

A staged table is a folder of versions under the shared work folder.  Each
write makes a version of its own, and only finished ones are read, so a job
that is stopped and rerun never serves a partial table.  ``stage_once`` names
the folder after a fingerprint of the inputs (paths, sizes, modification times)
and the parameters, so a later job reuses the table while its inputs are
unchanged and rebuilds it when they change.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import work_root


#: Part of every staged folder's name.  Raise it when staged tables or models
#: of an older version must not be used any more.
LAYOUT = 3


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> list:
    """Size and modification time of each input, for cache invalidation."""
    out = []
    for path in paths:
        fs, hpath = _hadoop_path(spark, path)
        if not fs.exists(hpath):
            out.append([path, None, None])
            continue
        summary = fs.getContentSummary(hpath)
        status = fs.getFileStatus(hpath)
        out.append([path, int(summary.getLength()), int(status.getModificationTime())])
    return out


def stage_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version under ``path`` and reload it.

    Earlier versions stay, so results that still read them keep working.
    """
    target = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return load_table(df.sparkSession, target)


def complete_version(spark: SparkSession, path: str) -> str | None:
    """The newest version under ``path`` whose write has finished.

    The committer writes ``_SUCCESS`` last, on object stores too, so a version
    that a stopped job left behind is passed over.
    """
    fs, pattern = _hadoop_path(spark, f"{path}/*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return max((str(f.getPath().getParent()) for f in found), default=None)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def staged_path(spark: SparkSession, name: str, key: object) -> str:
    full = {"key": key, "layout": LAYOUT}
    digest = hashlib.sha1(json.dumps(full, sort_keys=True, default=str).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{name}-{digest}"


def publish(spark: SparkSession, write: Callable[[str], None], path: str) -> bool:
    """Write into a fresh sibling folder, then rename it to ``path``.

    The rename is atomic on HDFS and local disks, so readers never see a
    half-written table, and two jobs staging the same table at once cannot
    interleave their files: the first rename wins and the other job's
    folder (which it made itself) is removed.  Returns True if this call
    published ``path``.
    """
    fs, final = _hadoop_path(spark, path)
    tmp_path = f"{path}.tmp-{uuid.uuid4().hex[:12]}"
    write(tmp_path)
    _, tmp = _hadoop_path(spark, tmp_path)
    if not fs.exists(final):
        fs.mkdirs(final.getParent())
        if fs.rename(tmp, final):
            return True
    fs.delete(tmp, True)
    return False


def stage_once(
    spark: SparkSession,
    name: str,
    inputs: Sequence[str],
    params: dict,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Reload the staged table for (inputs, params), building it if absent.

    See :func:`complete_version` for tables that a stopped job left unfinished.
    """
    key = {"inputs": input_fingerprint(spark, inputs), "params": params}
    path = staged_path(spark, name, key)
    version = complete_version(spark, path)
    return load_table(spark, version) if version else stage_table(build(), path, partition_by)
