"""Write a corpus as compressed files of token ids, and read them back.

A folder holds a shared frequency table (``table/``) and token files
(``ids/``).  Documents lie in ascending id order within and across the files.
A token file is a sequence of frames, each ended by one line feed:

    magic "TIDS", part, number of documents, bytes of rANS block   4s3I
    per document: id (0 if NULL)                                    8 bytes
    per document: ids in this frame                                 4 bytes
    per document: flags, 1 = NULL id, 2 = continues in next frame   1 byte
    rANS block with its checkpoints and checksum (see ``rans``)

Frames are independent: any of them decodes without the others.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordlens.llm import rans
from recordlens.llm.common import stored
from recordlens.llm.tokens import batch_tokenizer, text_slices
from recordlens.session import read_table, scratch_path

FRAME_IDS = 1 << 18
_HEAD = struct.Struct("<4s3I")
_MAGIC = b"TIDS"


@dataclass
class Documents:
    """Consecutive documents: ids, whether the id is NULL, sizes, token ids."""

    doc_id: np.ndarray
    missing: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray


def _documents(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[Documents]:
    """Documents of stored id lists (numbers of type ``kind``), in their order."""
    for batch in batches:
        for rows in text_slices(batch.column("ids")):
            part = batch[rows]
            keys, lists = part.column("doc_id"), part.column("ids")
            yield Documents(
                pc.fill_null(keys, 0).to_numpy(),
                keys.is_null().to_numpy(zero_copy_only=False),
                pc.binary_length(lists).to_numpy().astype(np.int64) // kind.itemsize,
                np.frombuffer(b"".join(lists.to_pylist()), kind),
            )


def _frames(documents: Iterator[Documents], part: int, table: rans.Table) -> Iterator[bytes]:
    for d in documents:
        ends = np.cumsum(d.sizes)
        for low in range(0, len(d.ids), FRAME_IDS):
            high = min(low + FRAME_IDS, len(d.ids))
            first, last = np.searchsorted(ends, [low, high - 1], side="right")
            own = slice(first, last + 1)
            sizes = np.minimum(ends[own], high) - np.maximum(ends[own] - d.sizes[own], low)
            flags = d.missing[own] + 2 * (ends[own] > high)
            block = rans.encode(d.ids[low:high], table)
            head = _HEAD.pack(_MAGIC, part, len(sizes), len(block))
            yield head + d.doc_id[own].astype("<i8").tobytes() + sizes.astype("<u4").tobytes() + flags.astype("u1").tobytes() + block


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize every whole text (NULL: empty), append ``end_id`` to each
    document and write the ids to the new folder ``path``.

    The ids are stored once; counting them gives the frequency table, which is
    all that reaches the driver.  Then they are put in order and encoded.
    Spark's text sink writes the frames, so a lost task leaves no partial file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    vocabulary = Tokenizer.from_str(definition).get_vocab_size()
    kind = np.dtype("<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4")

    def tokenize(batches):
        tokenizer = batch_tokenizer(shared.value)
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                part = batch[rows]
                ids, sizes = tokenizer.encode(part.column("text"))
                data = np.insert(ids, np.cumsum(sizes), end_id).astype(kind)
                ends = np.concatenate(([0], np.cumsum(sizes + 1) * kind.itemsize)).astype(np.int64)
                lists = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists.cast(pa.binary())], ["doc_id", "ids"])

    def count(batches):
        totals = np.zeros(1, dtype=np.int64)
        for d in _documents(batches, kind):
            found = np.bincount(d.ids, minlength=len(totals))
            found[: len(totals)] += totals
            totals = found
        seen = np.nonzero(totals)[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["id", "n"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = stored(rows.mapInArrow(tokenize, "doc_id long, ids binary"), "token-ids", compression="zstd")
    counts = rows.select("doc_id", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{path}/table")
    table = spark.sparkContext.broadcast(read_frequencies(spark, path))

    def encode(batches):
        part = TaskContext.get().partitionId()
        for frame in _frames(_documents(batches, kind), part, rans.Table(table.value)):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    ordered = rows.withColumn("tie", F.xxhash64("ids")).repartitionByRange("doc_id", "tie")
    ordered = ordered.sortWithinPartitions("doc_id", "tie").select("doc_id", "ids")
    ordered.mapInArrow(encode, "frame binary").select(F.col("frame").cast("string")).write.text(f"{path}/ids")


def read_frequencies(spark: SparkSession, path: str) -> np.ndarray:
    """How often each token id occurs in the corpus, by id."""
    seen = spark.read.parquet(f"{path}/table").toPandas()
    counts = np.zeros(int(seen["id"].max()) + 1 if len(seen) else 1, dtype=np.int64)
    counts[seen["id"].to_numpy(dtype=np.int64)] = seen["n"]
    return counts


def _read_frames(data: memoryview) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, memoryview]]:
    at = 0
    while at < len(data):
        magic, part, n, size = _HEAD.unpack_from(data, at)
        if magic != _MAGIC:
            raise ValueError("not a file of token ids")
        at += _HEAD.size
        block = at + 13 * n
        yield (
            part,
            np.frombuffer(data, "<i8", n, at),
            np.frombuffer(data, "<u4", n, at + 8 * n),
            np.frombuffer(data, "u1", n, at + 12 * n),
            data[block : block + size],
        )
        at = block + size + 1


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents of a token folder back: ``doc_id``, ``part`` (file),
    ``offset`` (ids before the document in its file), ``n_tokens`` and
    ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit numbers."""
    table = spark.sparkContext.broadcast(read_frequencies(spark, path))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/ids").select("content")
    names = ["doc_id", "part", "offset", "n_tokens", "ids_crc32"]

    def decode(batches):
        shared = rans.Table(table.value)
        for content in (c for b in batches for c in b.column(0)):
            offset = size = crc = 0
            for part, doc_ids, sizes, flags, block in _read_frames(memoryview(content.as_buffer())):
                ids = memoryview(rans.decode(block, shared).astype("<u4").tobytes())
                at, rows = 0, []
                for key, n, flag in zip(doc_ids.tolist(), sizes.tolist(), flags.tolist()):
                    crc = zlib.crc32(ids[4 * at : 4 * (at + n)], crc)
                    size, at = size + n, at + n
                    if not flag & 2:
                        rows.append((None if flag & 1 else key, part, offset, size, crc))
                        offset, size, crc = offset + size, 0, 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return files.mapInArrow(decode, ", ".join(f"{n} long" for n in names))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it in the corpus),
    ``n_tokens`` and ``ids_crc32`` of every document of a token folder."""
    docs = stored(read_token_files(spark, path), "tokens-read")
    parts = docs.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    # one row per file: a small table, whatever the number of documents
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def write_and_locate(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files into a new folder of the shared checkpoint
    folder and return each document's position, read back from them.  The
    vocabulary defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_positions(spark, path)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode the table ``documents`` as token files and return each
    document's position, size and checksum, read back from the files."""
    return write_and_locate(read_table(spark, root, "documents"))
