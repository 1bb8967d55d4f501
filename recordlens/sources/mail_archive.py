"""Reading an e-mail archive from files.

Both readers return the rows that ``plans.emails`` parses: ``file`` (the path
of the message within the archive), ``modified_at`` and ``message`` (its whole
text).  Bytes that are not UTF-8 become replacement characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.session import materialize
from recordlens.sources.csv_files import read_csv

READ_BYTES = 128 << 20
_BATCH_BYTES = 16 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    if not re.match(r"\w+:", path):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def read_mail_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row for every file below the folder ``path``, empty files and hidden
    names included (Spark's own file sources skip those).

    Tasks list the archive's folders and read its files, so the driver sees no
    file names.  Each task reads about ``READ_BYTES``, whatever the sizes of the
    mailboxes.  Local and mounted folders work everywhere, other addresses where
    PyArrow has a file system for them.
    """

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, top = _open(path)
        for batch in batches:
            for folder, deep in zip(batch["folder"], batch["deep"]):
                found = system.get_file_info(fs.FileSelector(f"{top.rstrip('/')}/{folder}", recursive=bool(deep)))
                start = len(top.rstrip("/")) + 1
                kept = [f for f in found if f.type == fs.FileType.File or not deep]
                rows = [(f.path[start:], f.type == fs.FileType.File, f.size or 0, f.mtime_ns // 1000) for f in kept]
                yield pd.DataFrame(rows, columns=["file", "is_file", "size", "modified"])

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, top = _open(path)
        for batch in batches:
            rows, held = [], 0
            for file, modified in zip(batch["file"], batch["modified"]):
                with system.open_input_stream(f"{top.rstrip('/')}/{file}") as f:
                    data = f.read()
                rows.append((file, modified, data.decode("utf-8", "replace")))
                held += len(data)
                if held > _BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=["file", "modified", "message"])
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["file", "modified", "message"])

    listing = "file string, is_file boolean, size long, modified long"
    tasks = spark.sparkContext.defaultParallelism
    top = materialize(spark.createDataFrame([("", False)], "folder string, deep boolean").mapInPandas(children, listing))
    mailboxes = top.where(~F.col("is_file")).select(F.col("file").alias("folder"), F.lit(True).alias("deep"))
    files = materialize(top.where("is_file").unionByName(mailboxes.repartition(4 * tasks, "folder").mapInPandas(children, listing)))
    total = files.agg(F.sum("size")).first()[0] or 0
    texts = files.select("file", "modified").repartition(max(tasks, total // READ_BYTES + 1), "file")
    texts = texts.mapInPandas(contents, "file string, modified long, message string")
    return texts.select("file", F.timestamp_micros("modified").cast("timestamp_ntz").alias("modified_at"), "message")


def read_mail_csv(spark: SparkSession, path: str, file: str = "file", message: str = "message") -> DataFrame:
    """One row for every record of a CSV file, or of a folder of them, with a
    path and a message column among any others.

    Messages span lines, so each CSV file is read by one task; a large archive
    should come as many files.  ``modified_at`` is the time of the CSV file.
    """
    rows = read_csv(spark, path)
    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    text = F.coalesce(F.col(f"`{message}`"), F.lit(""))
    return rows.select(F.col(f"`{file}`").alias("file"), modified.alias("modified_at"), text.alias("message"))


def load_archive(spark: SparkSession, path: str, form: str = "csv") -> DataFrame:
    """The archive at ``path`` as one row for each distinct ``file``.

    ``form`` says how it is stored: ``csv`` for CSV files of messages,
    ``folder`` for a tree of message files.
    """
    readers = {"csv": read_mail_csv, "folder": read_mail_folder}
    if form not in readers:
        raise ValueError(f"form must be one of {sorted(readers)}, not {form!r}")
    rows = readers[form](spark, path)
    return rows.groupBy("file").agg(F.min(F.struct("modified_at", "message")).alias("r")).select("file", "r.*")
