"""Fast exact tokenization of text columns with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import re
import string
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
SLICE_BYTES = 8 << 20


class BatchTokenizer:
    """Token ids of whole Arrow string arrays.

    With a vocabulary that drops white space, text between white space can be
    tokenized on its own.  Every different word of a batch is then looked up
    once, in a cache that starts anew before it exceeds ``CACHED_WORDS``, and
    the ids are gathered for all its occurrences.  Other vocabularies get whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        #: tokens such as <|endoftext|> that are found in the text as it is, before any other step
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_added = re.compile("|".join(map(re.escape, self.added)) or r"(?!)", re.I).search
        self.by_word = _drops_white_space(json.loads(definition)) and not any(re.search(r"\s", t) for t in self.added)
        self.cache: dict[str, int] = {}  # word: its number
        self.known = array("I")  # the ids of all cached words, one after another
        self.ends = array("q")  # where each word's ids end
        self.marks: dict[str, list[int]] = {}  # ids of short runs, most of them punctuation
        # the visible characters that stand for bytes in a byte-level vocabulary
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in kept]
        self.visible = {b: b for b in kept} | {b: 256 + i for i, b in enumerate(others)}

    def _ids(self, word: str) -> list[int]:
        if self.has_added(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        core = word.rstrip(string.punctuation)
        if core != word and core.isalpha() and "'" not in word and "İ" not in word:
            return self._ids(core) + self._ids(word[len(core) :])
        if word.isalpha() and unicodedata.is_normalized("NFC", word) and "Σ" not in word and "İ" not in word:
            # letters only: the steps before the merges are lower case and the byte mapping
            mapped = word.lower()
            if not mapped.isascii():
                mapped = mapped.encode().decode("latin-1").translate(self.visible)
            return [t.id for t in self.tokenizer.model.tokenize(mapped)]
        found = self.marks.get(word)
        if found is None:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            if len(word) < 4:
                self.marks[word] = found
        return found

    def _add(self, word: str) -> int:
        self.known.extend(self._ids(word))
        self.ends.append(len(self.known))
        self.cache[word] = number = len(self.cache)
        return number

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([*found, np.empty(0, np.uint32)]), np.array([len(f) for f in found], dtype=np.int64)
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = pc.dictionary_encode(split.flatten())
        if any(pc.any(pc.match_substring(coded.dictionary, t.lower())).as_py() for t in self.added):
            # added tokens depend on case, so words that may hold one keep theirs
            flat, as_given = split.flatten(), pc.ascii_split_whitespace(texts).flatten()
            for token in self.added:
                flat = pc.if_else(pc.match_substring(as_given, token, ignore_case=True), as_given, flat)
            coded = pc.dictionary_encode(flat)
        if len(self.cache) + len(coded.dictionary) > CACHED_WORDS:
            self.cache, self.known, self.ends, self.marks = {}, array("I"), array("q"), {}
        find = self.cache.get
        words = coded.dictionary.to_pylist()
        numbers = [n if (n := find(w)) is not None else self._add(w) for w in words]
        numbers = np.array(numbers, dtype=np.int64)
        ends = np.concatenate(([0], np.array(self.ends, dtype=np.int64)))
        first, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        ids = np.array(self.known, dtype=np.uint32)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        each = sizes[codes]
        ends = np.cumsum(each)
        at = np.repeat(first[codes] - (ends - each), each)
        at += np.arange(len(at))
        ends = np.concatenate(([0], ends))
        words = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        return ids[at], np.diff(ends[np.concatenate(([0], np.cumsum(words)))])


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Row ranges of about ``SLICE_BYTES`` of text, one row at least."""
    bytes_to = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = bytes_to[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(bytes_to, before + SLICE_BYTES, side="right")))
        yield slice(start, stop)
        start = stop


def _drops_white_space(definition: dict) -> bool:
    """Whether the vocabulary lower-cases, drops white space, and splits text
    into letter runs, single digits and runs of other characters."""
    normal = [n.get("type") for n in (definition.get("normalizer") or {}).get("normalizers", [])]
    steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    splits = [s["pattern"].get("Regex", "") for s in steps if s.get("type") == "Split" and s.get("invert")]
    rest = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    return normal == ["NFC", "Replace", "Lowercase"] and len(splits) == 1 and splits[0].endswith(rest)


@lru_cache(maxsize=1)
def batch_tokenizer(definition: str) -> BatchTokenizer:
    """One tokenizer and cache for each worker process, which serves many tasks."""
    return BatchTokenizer(definition)
