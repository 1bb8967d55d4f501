"""Labelled documents for fitting, and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.llm.common import fold
from recordlens.llm.tokens import text_slices


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Up to ``most`` documents with a known label outside the held-out fold, as
    ``doc_id``, ``text`` and ``label`` (0 or 1).

    The sample follows a hash of the id.  An id that is labelled more than once
    counts with its largest label, and a repeated document once for each text.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(most)
    )
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return found.join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")


def measured(texts: DataFrame, measure: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded labelled sample, on the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                found = measure(batch.column("text")[rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.list_(pa.float64())), batch.column("label")[rows].cast(pa.int32())], ["x", "y"]
                )

    table = texts.select("text", "label").mapInArrow(run, "x array<double>, y int").toPandas()
    width = measure(pa.array([""])).shape[1]
    x = np.array(table["x"].tolist(), dtype=float).reshape(len(table), width)
    order = np.lexsort(np.column_stack((x, table["y"])).T) if len(table) else []
    return x[order], table["y"].to_numpy(dtype=float)[order]


def scored(
    docs: DataFrame, score: Callable[[pa.Array], np.ndarray], folds: int, held_out: int, threshold: float, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of
    ``docs``.  A NULL id is in no fold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                part = batch[rows]
                values = np.clip(score(part.column("text")), 0.0, 1.0)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(values, pa.float64())], ["doc_id", "held_out", "score"])

    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(fold(F.col(doc_id), folds) == held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double")
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def word_codes(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of some texts, the word at every position, and the
    first position of each text (with the end after the last)."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = pc.dictionary_encode(split.flatten())
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(sizes)))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``starts``."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return np.diff(total[starts])
