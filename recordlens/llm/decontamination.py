"""Find benchmark items inside training documents.

The test items form an inverted index with BM25 impacts.  Every passage of
every document is a query against it.  As in block-max WAND, upper bounds rule
out most work: first the largest impact of each word over all items, then its
largest impact in each block of items.  Items that reach the threshold are
retrieved, all of them, and count if the passage holds both their question and
their answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.common import row_key, stored
from recordlens.llm.labelled import word_codes
from recordlens.llm.tokens import text_slices
from recordlens.session import read_table

K1, B = 1.2, 0.75
_BREAK = re.compile(r"(?<=[.?!:])\s+|(?<=[\u3002\uff01\uff1a\uff1f])\s*|\n+")
# Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def _words(chunk: str) -> list[str]:
    """The word that the letters and digits of a run without white space form,
    in lower case.  A letter of a script without spaces is a word of its own."""
    word = chunk.lower() if chunk.isalnum() else "".join(c for c in chunk.lower() if c.isalnum())
    if word.isascii() or not _UNSPACED.search(word):
        return [word] if word else []
    return [w for w in _UNSPACED.split(word) if w]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item before and after its last sentence break; without
    a break the last fifth of the words is the answer."""
    parts = [[w for c in p.split() for w in _words(c)] for p in _BREAK.split(text)]
    parts = [p for p in parts if p]
    if len(parts) > 1:
        return [w for p in parts[:-1] for w in p], parts[-1]
    words = parts[0] if parts else []
    cut = len(words) - max(1, len(words) // 5) if len(words) > 1 else len(words)
    return words[:cut], words[cut:]


def _gather(pointers: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the entries of ``keys`` in a list stored key after key."""
    sizes = pointers[keys + 1] - pointers[keys]
    ends = np.cumsum(sizes)
    return np.repeat(pointers[keys] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class _Postings:
    """Inverted index of items of similar length.

    Impacts are BM25 weights divided by the score of the item with itself, so
    a passage with all of an item's words scores 1 whatever the item.
    """

    def __init__(self, items: list[Counter], numbers: list[int], idf: np.ndarray, average: float, block: int):
        self.numbers = np.array(numbers)
        self.window = 2 * max(sum(c.values()) for c in items)
        entries = []
        for i, item in enumerate(items):
            terms, n = np.array(list(item)), np.array(list(item.values()), dtype=float)
            weight = idf[terms] * n * (K1 + 1) / (n + K1 * (1 - B + B * n.sum() / average))
            entries.append((terms, np.full(len(terms), i), weight / weight.sum()))
        terms, self.item, self.impact = (np.concatenate(x) for x in zip(*entries))
        order = np.lexsort((self.item, terms))
        terms, self.item, self.impact = terms[order], self.item[order], self.impact[order]
        size = len(idf)
        self.pointers = np.searchsorted(terms, np.arange(size + 1))
        self.block_of = self.item // block
        first = np.nonzero(np.diff(terms, prepend=-1) | np.diff(self.block_of, prepend=-1))[0]
        self.blocks, self.block_max = self.block_of[first], np.maximum.reduceat(self.impact, first)
        self.block_pointers = np.searchsorted(terms[first], np.arange(size + 1))
        self.most = np.zeros(size + 1)  # the last entry serves words that no item has
        np.maximum.at(self.most, terms, self.impact)

    def reach(self, passage: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        """The largest bound over all blocks for ``count`` passages, whose
        different terms are given passage by passage."""
        width = int(self.block_of.max()) + 1
        at = _gather(self.block_pointers, terms)
        owner = np.repeat(passage, self.block_pointers[terms + 1] - self.block_pointers[terms])
        return np.bincount(owner * width + self.blocks[at], self.block_max[at], count * width).reshape(count, width).max(1)

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items that a passage (its different terms) scores at least ``threshold``."""
        at = _gather(self.pointers, terms)
        scores = np.bincount(self.item[at], self.impact[at])
        return [(int(self.numbers[i]), float(scores[i])) for i in np.nonzero(scores >= threshold)[0]]


@dataclass
class WordStatistics:
    """Number and mean length of all test items, and how many hold each word."""

    items: int
    average: float
    found_in: dict[str, int]


class ItemIndex:
    """Index of test items (id, text) in classes of doubling length.  Passages
    are twice as long as the longest item of a class and overlap by half, so
    each occurrence of an item lies whole in one passage."""

    def __init__(
        self, items: list[tuple[int, str | None]], statistics: WordStatistics, threshold: float, overlap: float, shingle_words: int, block: int = 8
    ):
        self.threshold, self.overlap, self.shingle_words = threshold, overlap, shingle_words
        self.terms: dict[str, int] = {}
        self.ids, self.parts, classes = [], [], {}
        counts = []
        for item_id, text in items:
            question, answer = question_and_answer(text or "")
            if not question:
                continue
            codes = [[self.terms.setdefault(w, len(self.terms)) for w in part] for part in (question, answer)]
            classes.setdefault(len(question + answer).bit_length(), []).append(len(self.ids))
            self.ids.append(item_id)
            self.parts.append([self._shingles(np.array(c, dtype=np.int64)) if c else None for c in codes])
            counts.append(Counter(codes[0] + codes[1]))
        found_in = np.array([statistics.found_in[w] for w in self.terms], dtype=float)
        idf = np.log(1 + (statistics.items - found_in + 0.5) / (found_in + 0.5))
        self.classes = [_Postings([counts[i] for i in own], own, idf, statistics.average, block) for own in classes.values()]

    def _shingles(self, codes: np.ndarray, length: int | None = None) -> tuple[int, np.ndarray]:
        """Shingle length and one number for each word sequence of that length."""
        length = length or min(self.shingle_words, len(codes))
        sums = np.zeros(max(0, len(codes) - length + 1), dtype=np.uint64)
        for i in range(length):
            sums = sums * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(sums)].astype(np.uint64) + np.uint64(1)
        return length, np.unique(sums)

    def _held(self, part: tuple[int, np.ndarray] | None, passage: np.ndarray) -> float:
        return 1.0 if part is None else float(np.isin(part[1], self._shingles(passage, part[0])[1]).mean())

    def _within_blocks(self, postings: _Postings, near: np.ndarray, low: np.ndarray, high: np.ndarray, codes: np.ndarray, previous: np.ndarray) -> Iterator[int]:
        """Passages of ``near`` that some block of items may still score high enough."""
        for start in range(0, len(near), 2000):
            some = near[start : start + 2000]
            sizes = high[some] - low[some]
            ends = np.cumsum(sizes)
            passage = np.repeat(np.arange(len(some)), sizes)
            at = np.arange(ends[-1]) + (low[some] - ends + sizes)[passage]
            counts = (codes[at] >= 0) & (previous[at] < low[some][passage])
            reach = postings.reach(passage[counts], codes[at][counts], len(some))
            yield from some[reach >= self.threshold - 1e-6]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """(text number, item id, score, question overlap, answer overlap)."""
        words, chunk_codes, starts = word_codes(texts)
        known = [[self.terms.get(w, -1) for w in _words(c)] for c in words]
        pointers = np.concatenate(([0], np.cumsum([len(k) for k in known]))).astype(np.int64)
        codes = np.array([code for k in known for code in k], dtype=np.int64)[_gather(pointers, chunk_codes)]
        starts = np.concatenate(([0], np.cumsum(np.diff(pointers)[chunk_codes])))[starts]
        sizes = np.diff(starts)
        # the position before at which the same text has the same word
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(text_of * (len(self.terms) + 1) + codes, kind="stable")
        same = (codes[order][1:] == codes[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
        previous = np.full(len(codes), -1)
        previous[order[1:][same]] = order[:-1][same]
        place = np.arange(len(codes)) - starts[text_of]
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for postings in self.classes:
            # a passage is two neighbouring halves; each of its words counts once
            half = postings.window // 2
            halves = -(-sizes // half)
            offset = np.cumsum(halves) - halves
            own = offset[text_of] + place // half
            begins = starts[text_of] + place // half * half
            most = postings.most[codes]
            count = int(halves.sum()) + 1
            alone = np.bincount(own, np.where(previous < begins, most, 0.0), count)
            after = np.bincount(own, np.where(previous < begins - half, most, 0.0), count)
            passages = np.where(sizes > 0, np.maximum(1, halves - 1), 0)
            text = np.repeat(np.arange(len(sizes)), passages)
            number = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
            low = starts[text] + number * half
            high = np.minimum(low + 2 * half, starts[text + 1])
            first = offset[text] + number
            bound = alone[first] + np.where(halves[text] > 1, after[first + 1], 0.0)
            near = np.nonzero(bound >= self.threshold - 1e-6)[0]
            for i in self._within_blocks(postings, near, low, high, codes, previous):
                passage = codes[low[i] : high[i]]
                terms = np.unique(passage)
                for item, score in postings.search(terms[terms >= 0], self.threshold):
                    question, answer = (self._held(p, passage) for p in self.parts[item])
                    if min(question, answer) >= self.overlap:
                        key = (int(text[i]), item)
                        best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
        for (text_number, item), found in best.items():
            yield (text_number, self.ids[item], *found)


def _item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [question_and_answer(text) for text in batch["item"]]
        words = [question + answer if question else None for question, answer in parts]
        yield pd.DataFrame({"shard": batch["shard"], "words": words})


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.6,
    overlap: float = 0.8,
    shingle_words: int = 5,
    index_bytes: int = 32 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Documents that contain a test item.

    Returns one row for each document row and item found in it: ``doc_id``,
    ``item_id``, ``score`` (BM25 as a share of the item's own score),
    ``question_overlap`` and ``answer_overlap`` (share of their word sequences
    in the passage).  NULL and blank texts hold and match nothing.  One index
    takes about ``index_bytes`` of item text; a larger benchmark is searched
    index by index, so that what is sent to the executors stays bounded.  Words
    are weighed by all items, so the result does not depend on ``index_bytes``.
    Items without an id are ignored.
    """
    items = benchmark.select("item_id", F.col("text").alias("item")).where("item_id is not null and item <> ''")
    total = items.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    shards = 1 + total // index_bytes
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "item"), F.lit(shards)).cast("int"))
    words = stored(items.select("shard", "item").mapInPandas(_item_words, "shard int, words array<string>").where("words is not null"), "item-words")
    count, average = words.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    by_word = words.select("shard", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
    by_word = stored(by_word.agg(F.count(F.lit(1)).alias("n"), F.collect_set("shard").alias("shards")), "item-word-counts")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = None
    for shard in range(shards):
        own = items.where(F.col("shard") == shard).toPandas()
        pairs = sorted((int(i), t) for i, t in zip(own["item_id"], own["item"]))
        held = by_word.where(F.array_contains("shards", F.lit(shard))).select("word", "n").toPandas()
        statistics = WordStatistics(count, average or 1.0, dict(zip(held["word"], held["n"])))
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(pairs, statistics, threshold, overlap, shingle_words))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch.column("text")):
                    ids, texts = batch.column("doc_id")[part], batch.column("text")[part]
                    hits = list(index.value.matches(texts))
                    if hits:
                        number, *columns = zip(*hits)
                        kinds = [pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                        yield pa.RecordBatch.from_arrays([ids.take(pa.array(number)), *map(pa.array, columns, kinds)], names)

        names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        kind = rows.schema["doc_id"].dataType.simpleString()
        part = rows.mapInArrow(search, f"doc_id {kind}, item_id long, score double, question_overlap double, answer_overlap double")
        found = part if found is None else found.unionByName(part)
    return found


def without_test_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a test item; all columns are
    kept.  If rows share an id, a contaminated one removes them all;
    rows without an id are judged by their own text."""
    keyed = docs.select(row_key(F.col(doc_id), F.col(text)).alias("key"), F.col(text).alias("text"))
    rejected = contaminated(keyed, benchmark, doc_id="key").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(rejected, row_key(docs[doc_id], docs[text]) == rejected["_id"], "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Items of the table ``benchmark`` found in the table ``documents``."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
