"""Exactly-once micro-batch output for ``foreachBatch`` sinks, without
deleting anything.

Structured Streaming re-runs a micro-batch with the same ``batch_id`` after a
failure.  Every attempt writes into a fresh ``level=0/batch=<id>/run=<attempt>``
folder, and Spark marks it with ``_SUCCESS`` once all its files are there.
Readers keep one marked attempt per batch (the smallest attempt name), so a
replay never adds rows twice, and what a crashed attempt left is never read.
Readers see the union of the batches (a changelog) and reduce it to the current
state with an aggregate.

Old batches are merged as in a log-structured merge tree: after every fourth
batch the last four become one folder of level 1, four of those one of level 2,
and so on.  A row is rewritten a logarithmic number of times, and a reader opens
a logarithmic number of folders however long the stream has run.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUN = uuid.uuid4().hex
_ATTEMPTS = itertools.count()
MERGED = 4  # folders that become one of the next level


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = (), level: int = 0) -> None:
    """Write one micro-batch attempt into its own new folder, optionally
    partitioned further (for example by a hash bucket of the key)."""
    attempt = f"{_RUN}-{next(_ATTEMPTS):06d}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{table.rstrip('/')}/level={level}/batch={batch_id}/run={attempt}")


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().toString() for status in found]


def _folders(spark: SparkSession, table: str, after: int, before: int | None) -> list[str]:
    """Finished folders that together hold each batch between ``after`` and
    ``before`` (both left out) once, as few as there are."""
    held: dict[int, set[int]] = {}
    for path in _matching(spark, f"{table}/level=*/batch=*"):
        level, batch = (int(part.split("=")[1]) for part in path.split("/")[-2:])
        held.setdefault(level, set()).add(batch)
    last = max(held.get(0, {-1})) if before is None else before - 1
    folders = []
    while last > after:
        step = 1
        for level in sorted(held, reverse=True):
            if last in held[level] and last - MERGED**level >= after:
                finished = _matching(spark, f"{table}/level={level}/batch={last}/run=*/_SUCCESS")
                if finished:
                    folders.append(min(finished).rsplit("/", 1)[0])
                    step = MERGED**level
                    break
        last -= step
    return folders


def read_changelog(
    spark: SparkSession, table: str, schema: str, before: int | None = None, partitions: str = "", after: int = -1
) -> DataFrame:
    """All batches of a changelog table, or those before ``before`` and after
    ``after``, one finished attempt per batch.

    ``batch`` is the number of the batch, or of the last one merged with it.  It
    and any further ``partitions`` (a DDL fragment such as ``"bucket int"``)
    come from the folder names, so filters on them prune folders instead of
    reading them.
    """
    table = table.rstrip("/")
    extra = f", {partitions}" if partitions else ""
    folders = _folders(spark, table, after, before)
    if not folders:
        return spark.createDataFrame([], schema + extra + ", batch long")
    whole = schema + ", level int, batch long, run string" + extra
    return spark.read.schema(whole).option("basePath", table).parquet(*folders).drop("level", "run")


def merge_batches(
    spark: SparkSession, table: str, schema: str, batch_id: int, reduce: Callable[[DataFrame], DataFrame], partition_by: str = ""
) -> None:
    """Merge the folders that batch ``batch_id`` completes, level by level.

    ``reduce`` takes the rows of several batches to fewer rows of the same
    columns that mean the same (a sum, the latest row of each key).  A replayed
    batch merges again into a folder of its own, which changes nothing."""
    level = 1
    while (batch_id + 1) % MERGED**level == 0:
        log = read_changelog(spark, table, schema, batch_id + 1, f"{partition_by} int" if partition_by else "", batch_id - MERGED**level)
        merged = reduce(log).drop("batch")
        if partition_by:
            # rows of a large partition are written by several tasks
            merged = merged.hint("rebalance", F.col(partition_by))
        write_batch(merged, table, batch_id, (partition_by,) if partition_by else (), level)
        level += 1
