"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, the text can be cut for both, which gives the smallest groups of tokens
that hold the same bytes.  Inside a group, tokens whose bytes overlap are
linked.  How often two ids are linked in a whole corpus tells which token of
one vocabulary stands for which of the other.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recordlens.llm.common import join_by_key, stored
from recordlens.llm.tokens import text_slices
from recordlens.session import read_table

CACHED_LINKS = 2_000_000
#: texts whose new words are aligned in one go
LEARNED_TOGETHER = 32
#: pairs counted in more than one in this many rows are broadcast, so at most this many
COMMON_PAIRS = 500_000
# Neither tokenizer joins a visible character with a single space or line feed after it.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?=[ \n]\S)")


class ByteLevelTokens:
    """A byte-level vocabulary: encodes text as given; names of added tokens are plain text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # the visible characters that stand for bytes in such a vocabulary
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in kept]
        byte = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}
        entries = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = {i: bytes(byte[c] for c in token) for token, i in entries.items()}

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class PieceTokens:
    """A sentence-piece vocabulary with byte fallback, which adds a space before each text."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.token_bytes = {
            i: bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        }
        #: whether words can be encoded one by one: no piece goes on after a space or holds a line feed
        self.by_word = not any("▁" in p.lstrip("▁") or "\n" in p for p in pieces)

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of words that start with a space or a line feed."""
        given = [w[1:] if w[0] == " " else w for w in words]
        return [ids if w[0] == " " else ids[1:] for w, ids in zip(words, self.processor.encode(given, num_threads=1))]


def align(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """Cut two token lists over the same bytes into the smallest groups with
    equal bytes, given where each token ends.  Returns how many tokens of each
    list lie before the end of each group."""
    index_a = {end: i for i, end in enumerate(ends_a, 1)}
    index_b = {end: i for i, end in enumerate(ends_b, 1)}
    return [(index_a[end], index_b[end]) for end in sorted(index_a.keys() & index_b.keys())]


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens whose bytes overlap: each stretch between
    two neighbouring token ends, of either list, lies in one token of each."""
    ends = np.union1d(ends_a, ends_b)
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


class Aligner:
    """Alignments of whole texts.  Each different word is aligned once and
    looked up for all its occurrences, in a cache that starts anew before it
    exceeds ``CACHED_LINKS``."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteLevelTokens(definition), PieceTokens(model)
        self.split: Callable[[str], list[str]] = _BETWEEN_WORDS.split if self.b.by_word else lambda text: [text]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []  # by word number, as text
        self.sizes = array("q")  # for each word: tokens of A, of B, groups, and 1 if bytes were lost
        self.pairs = array("q")  # links of all words as a << 32 | b
        self.ends = array("q", [0])  # where each word's links end

    def _learn(self, words: list[str]) -> None:
        """Align new words, all in one go; in halves only if one of them loses bytes."""
        each_a, each_b = self.a.encode(words), self.b.encode(words)
        a, b = list(chain.from_iterable(each_a)), list(chain.from_iterable(each_b))
        parts_a, parts_b = list(map(self.a.token_bytes.__getitem__, a)), list(map(self.b.token_bytes.__getitem__, b))
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        last_a, last_b = list(accumulate(map(len, each_a))), list(accumulate(map(len, each_b)))
        given = [w.encode() for w in words]
        whole = b"".join(parts_a) == b"".join(parts_b) == b"".join(given)
        whole = whole and [ends_a[i - 1] for i in last_a] == [ends_b[i - 1] for i in last_b] == list(accumulate(map(len, given)))
        if not whole:
            half = len(words) // 2
            for part in (words[:half], words[half:]) if half else ():
                self._learn(part)
            if len(words) == 1:
                self._add(words, [""], [0, 0, 0, 1], [len(self.pairs)])
            return
        texts, i, j = [], 0, 0
        cuts = align(ends_a, ends_b)
        for to_a, to_b in cuts:
            if to_a - i == to_b - j == 1:
                texts.append(f"{a[i]}|{b[j]}")
            else:
                texts.append(f"{','.join(map(str, a[i:to_a]))}|{','.join(map(str, b[j:to_b]))}")
            i, j = to_a, to_b
        # each word ends with a group, and with a link
        groups = np.searchsorted([to_a for to_a, _ in cuts], last_a, "right")
        at_a, at_b = links(np.array(ends_a), np.array(ends_b))
        ends = np.searchsorted(at_a, np.array(last_a) - 1, "right") + len(self.pairs)
        self.pairs.frombytes((np.array(a)[at_a] << 32 | np.array(b)[at_b]).tobytes())
        sizes = np.zeros((len(words), 4), np.int64)
        sizes[:, 0], sizes[:, 1], sizes[:, 2] = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0), np.diff(groups, prepend=0)
        self._add(words, [";".join(texts[i:j]) for i, j in pairwise([0, *groups.tolist()])], sizes.ravel().tolist(), ends.tolist())

    def _add(self, words: list[str], groups: list[str], sizes: list[int], ends: list[int]) -> None:
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups.extend(groups)
        self.sizes.extend(sizes)
        self.ends.extend(ends)

    def _know(self, texts: list[list[str]]) -> None:
        """Align those words of a few texts that are new."""
        new = {w for words in texts for w in words if w not in self.number}
        if new and len(self.pairs) > CACHED_LINKS:
            self._forget()
            new = {w for words in texts for w in words}
        if new:
            self._learn(list(new))

    def _document(self, words: list[str]) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of A and B, groups, links, the groups as text, and the linked
        pairs with their counts.  A text without tokens, or whose bytes a
        tokenizer does not keep, has none."""
        nothing = np.empty(0, np.int64)
        if not words:
            return 0, 0, 0, 0, "", nothing, nothing
        numbers = list(map(self.number.__getitem__, words))
        own = np.array(numbers)
        n_a, n_b, n_groups, lost = np.frombuffer(self.sizes, np.int64).reshape(-1, 4).take(own, 0).sum(0).tolist()
        if lost:
            return 0, 0, 0, 0, "", nothing, nothing
        ends = np.frombuffer(self.ends, np.int64)
        counts = ends[own + 1] - ends[own]
        before = np.cumsum(counts) - counts
        pairs = np.frombuffer(self.pairs, np.int64)[np.repeat(ends[own] - before, counts) + np.arange(counts.sum())]
        return n_a, n_b, n_groups, len(pairs), ";".join([self.groups[w] for w in numbers]), *np.unique(pairs, return_counts=True)

    def documents(self, texts: list[str | None]) -> list[pa.Array]:
        """``_document`` of each text, as columns."""
        found = []
        for start in range(0, len(texts), LEARNED_TOGETHER):
            split = [self.split(" " + text) if text else [] for text in texts[start : start + LEARNED_TOGETHER]]
            # the cache may start anew for new words, so texts it knows come first
            known = len(list(takewhile(lambda words: all(map(self.number.__contains__, words)), split)))
            found.extend(map(self._document, split[:known]))
            self._know(split[known:])
            found.extend(map(self._document, split[known:]))
        *columns, pairs, counts = zip(*found)
        offsets = np.cumsum([0, *map(len, pairs)])
        pairs, counts = np.concatenate(pairs), np.concatenate(counts)
        linked = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, counts)], ["a", "b", "links"])
        kinds = [pa.int64()] * 4 + [pa.string()]
        return [*map(pa.array, columns, kinds), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), linked)]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner and cache for each worker process, which serves many tasks.
    Spark gives each task one core, so the tokenizer starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(definition, model)


def align_documents(
    docs: DataFrame,
    byte_level_file: str | None = None,
    piece_file: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Align both tokenizations of each whole text, with a space before it.

    Returns one row for every row of ``docs``: ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2,b3``:
    the ids of both sides, in order) and ``pairs``, each linked pair of ids
    with its number of links.  NULL and empty texts have no tokens, nor do
    texts whose bytes either vocabulary changes (such as those with U+2581,
    which sentence pieces use for a space).  Other columns are not read.  The
    vocabularies default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``
    in ``$TOKENIZER_DIR``.
    """
    with open(byte_level_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                part = batch[rows]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *aligner.documents(part.column("text").to_pylist())], names)

    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long"
    return given.mapInArrow(run, f"doc_id {kind}, {counts}, groups string, pairs array<struct<a:int,b:int,links:int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each pair of ids linked anywhere in the corpus: ``a``, ``b``, ``links``
    (how many), ``documents`` (how many hold it) and ``best`` (whether no other
    token of A has more links with this ``b``; ties are all best)."""
    pairs = aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b")
    pairs = stored(pairs.agg(F.sum("p.links").alias("links"), F.count(F.lit(1)).alias("documents")), "id-pairs")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))  # one row for each id of B at most
    return pairs.join(F.broadcast(most), "b").select("a", "b", "links", "documents", (F.col("links") == F.col("most")).alias("best"))


def score_documents(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``pairs``, and for each document ``n_best`` (its
    links between ids that are each other's best match in the corpus, as seen
    from B) and ``count_sum`` (corpus-wide links of the ids, over its links)."""
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    held = aligned.select("row", F.explode("pairs").alias("p")).select("row", "p.a", "p.b", F.col("p.links").alias("here"))
    scored = join_by_key(held, stored(pair_counts(aligned), "scored-pairs"), ["a", "b"], "documents", heavy=COMMON_PAIRS)
    sums = scored.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("here")).otherwise(0)).alias("n_best"), F.sum(F.col("here") * F.col("links")).alias("count_sum")
    )
    return aligned.drop("pairs").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Token alignment of the table ``documents``: counts, the SHA-256 of each
    text's groups, and how common its links are in the table."""
    aligned = align_documents(read_table(spark, root, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    scored = score_documents(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
