"""Toxicity scores from a learned lexicon with tolerance for misspellings.

Terms that occur in toxic documents far more often than chance allows form a
lexicon of whole words and word beginnings.  A trie of the lexicon is
intersected with a Levenshtein automaton, so one walk over a word tells whether
it is a term, a misspelled term or neither.  Each hit is weighed by its context
window: quoted or not, and how dense other hits are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.common import row_key, stored
from recordlens.llm.labelled import labelled_sample, measured, scored, sums, word_codes
from recordlens.session import read_table

FOLDS, HELD_OUT, THRESHOLD = 3, 1, 0.7
SAMPLE = 20_000
WINDOW = 12
QUOTATION = 100  # words that a quotation may span
_RUN = re.compile(r"[^\W_]+")
_QUOTES = re.compile('["“”„«»]')
_ENCLOSED = re.compile(r'["“”„«»][^"“”„«»]*[^\W_][^"“”„«»]*["“”„«»]')
_OPENS, _CLOSES, _EITHER, _WHOLE = 1, 2, 4, 8
_END = "\0"


def learn_terms(sample: DataFrame) -> list[str]:
    """Terms of toxic documents; one that ends in NUL is a whole word, another
    the beginning of words.

    A term needs more occurrences in toxic documents than chance would give to
    any of the candidates.  Occurrences with the same neighbours count once, so
    copies of one document do not make its rare words into terms.  Whole words
    of five letters or more stay beside a beginning that covers them, because
    only whole words are also found when misspelled.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    near = F.transform(
        F.col("w"), lambda x, i: F.struct(x.alias("word"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("near"))
    )
    places = sample.select("doc_id", "label", words.alias("w")).select("doc_id", "label", F.explode(near).alias("p"))
    places = places.groupBy("p.word", "p.near").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    by_word = places.groupBy("word", "doc_id").agg(F.max("label").alias("label")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")
    )
    whole = F.concat("word", F.lit(_END))
    starts = F.transform(F.sequence(F.lit(4), F.greatest(F.lit(4), F.length(whole))), lambda n: F.substring(whole, F.lit(1), n))
    starts = by_word.where(F.length("word") > 2).select(F.explode(F.array_distinct(starts)).alias("term"), "toxic", "n")
    terms = stored(starts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")), "toxic-terms")
    candidates = terms.count()
    toxic, n = by_word.agg(F.sum("toxic"), F.sum("n")).first()
    if not toxic or toxic == n:
        return []
    rate = toxic / n
    share = F.col("toxic") / F.col("n")
    # Chernoff bound on the logarithm of the chance of so many toxic occurrences
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    surprise = F.col("n") * (share * F.log(share / rate) + rest)
    # all terms that pass; the bounded sample bounds their number
    found = terms.where((share > 0.8) & (surprise > float(np.log(candidates)) + 3.0)).orderBy(surprise.desc(), "term").toPandas()
    counts = dict(zip(found["term"], found["n"]))
    one_longer: dict[str, int] = {}  # occurrences of the most frequent term with one more letter
    for term, n in counts.items():
        one_longer[term[:-1]] = max(n, one_longer.get(term[:-1], 0))
    kept: dict[str, None] = {}
    for term in sorted(counts, key=len):
        if term.endswith(_END) and len(term) > 5:
            kept[term] = None
            continue
        if any(term[:n] in kept for n in range(1, len(term))) or one_longer.get(term, 0) >= 0.95 * counts[term]:
            continue  # a shorter term covers it, or one longer term has nearly all its occurrences
        kept[term] = None
    return list(kept)


@dataclass
class TermAutomaton:
    """The deterministic automaton of all words within one edit of a term.

    An edit is a letter too many, too few or wrong, or two neighbours swapped.
    States are sets of (trie node, edits so far, letter that must follow to
    complete a swap) and are made when first reached.  Whole words of five
    letters or more may have one edit; word beginnings and shorter words must
    match as they are.
    """

    terms: list[str]
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.accepts: dict[int, tuple[int, bool]] = {}  # node: edits allowed, and whether any ending may follow
        for term in self.terms:
            node = 0
            for letter in term.rstrip(_END):
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            whole = term.endswith(_END)
            edits, open_end = self.accepts.get(node, (0, False))
            self.accepts[node] = (max(edits, int(whole and len(term) > 5)), open_end or not whole)
        self.start = self._closed({(0, 0, "")})
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, state: set[tuple[int, int, str]]) -> frozenset:
        skipped = {(child, 1, "") for node, edits, _ in state if edits == 0 for child in self.children[node].values()}
        return frozenset(state | skipped)

    def _move(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits, due in state:
            if due:
                if due == letter:
                    after.add((node, 1, ""))
                continue
            child = self.children[node].get(letter)
            if child is not None:
                after.add((child, edits, ""))
            if edits == 0:
                after.add((node, 1, ""))
                for first, c in self.children[node].items():
                    after.add((c, 1, ""))
                    if first != letter and letter in self.children[c]:
                        after.add((self.children[c][letter], 1, first))
        return self._closed(after)

    def match(self, word: str) -> int:
        """0: no term, 1: a term, 2: a misspelled term."""
        state = self.start
        for letter in word:
            after = self.moves.get((state, letter))
            if after is None:
                after = self.moves[state, letter] = self._move(state, letter)
            state = after
            if not state:
                return 0
            if any(edits == 0 and self.accepts.get(node, (0, False))[1] for node, edits, _ in state):
                return 1
        edits = [e for node, e, due in state if not due and node in self.accepts and e <= self.accepts[node][0]]
        return 0 if not edits else 1 + min(edits)

    def matches(self, chunk: str) -> int:
        """The best match among the runs of letters and digits of a chunk."""
        found = self.known.get(chunk)
        if found is None:
            if len(self.known) >= 300_000:
                self.known.clear()
            hits = [m for run in _RUN.findall(chunk.lower()) if (m := self.match(run))]
            found = self.known[chunk] = min(hits, default=0)
        return found


def quotation_marks(word: str) -> int:
    """What the quotation marks of a word do: open a quotation before it, close
    one after it, either of both (a mark on its own), or enclose part of it."""
    if not _QUOTES.search(word):
        return 0
    runs = [m.span() for m in _RUN.finditer(word)]
    if not runs:
        return _OPENS if set(word) & set("“„«") else _CLOSES if set(word) & set("”»") else _EITHER
    opens, closes = _QUOTES.search(word[: runs[0][0]]), _QUOTES.search(word[runs[-1][1] :])
    return _OPENS * bool(opens) + _CLOSES * bool(closes) + _WHOLE * bool(_ENCLOSED.search(word))


def quoted_words(marks: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words stand in a quotation: the nearest mark before opens one, the
    nearest mark after closes it, and both are in the same text and at most
    ``QUOTATION`` words apart.  A stray mark therefore quotes nothing.

    A mark on its own closes what is open and opens otherwise.
    """
    before, after = np.nonzero(marks & (_OPENS | _EITHER))[0], np.nonzero(marks & _CLOSES)[0]
    alone = (marks[before] & _EITHER) > 0
    # twice the word's position, plus one for a mark behind the word
    at = np.concatenate((2 * before, 2 * after + 1))
    kind = np.concatenate((np.where(alone, 0, 1), np.full(len(after), -1)))
    order = np.argsort(at, kind="stable")
    at, kind = at[order], kind[order]
    quoted = (marks & _WHOLE) > 0
    if len(at) < 2:
        return quoted
    joined = (text[at[1:] // 2] == text[at[:-1] // 2]) & (np.diff(at) <= 2 * QUOTATION)
    known = (kind != 0) | np.concatenate(([True], ~joined))
    number = np.arange(len(at))
    last = np.maximum.accumulate(np.where(known, number, 0))
    kind = np.where(kind[last] == 0, 1, kind[last]) * np.where((number - last) % 2, -1, 1)
    pair = np.nonzero(joined & (kind[:-1] == 1) & (kind[1:] == -1))[0]
    change = np.zeros(len(marks) + 1, dtype=np.int64)
    np.add.at(change, at[pair] // 2, 1)
    np.add.at(change, at[pair + 1] // 2 + 1, -1)
    return quoted | (np.cumsum(change[:-1]) > 0)


def context_features(texts: pa.Array, automaton: TermAutomaton) -> np.ndarray:
    """Per text: plain hits, misspelled hits and quoted hits (as logarithms),
    the largest number of plain hits in one window, and their share of words."""
    words, codes, starts = word_codes(texts)
    kind = np.array([automaton.matches(w) for w in words] + [0], dtype=np.int8)[codes]
    marks = np.array([quotation_marks(w) for w in words] + [0], dtype=np.int8)[codes]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    quoted = quoted_words(marks, text)
    plain = (kind > 0) & ~quoted
    hits = np.concatenate(([0], np.cumsum(plain)))
    at = np.nonzero(plain)[0]
    dense = np.zeros(len(starts) - 1)
    low, high = np.maximum(at - WINDOW, starts[:-1][text[at]]), np.minimum(at + WINDOW + 1, starts[1:][text[at]])
    np.maximum.at(dense, text[at], hits[high] - hits[low])
    exact, misspelled, cited = (sums(x, starts) for x in ((kind == 1) & ~quoted, (kind == 2) & ~quoted, (kind > 0) & quoted))
    share = 100 * (exact + misspelled) / np.maximum(np.diff(starts), 1)
    return np.log1p(np.column_stack((exact, misspelled, cited, dense, share)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the intercept first."""
    x = np.column_stack((np.ones(len(x)), x))
    penalty = np.diag([1e-3, *[ridge] * (x.shape[1] - 1)])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text", scored_docs: DataFrame | None = None
) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.7.

    The lexicon and the weights are learned from up to ``sample`` documents
    that ``labels`` marks in ``toxic``, outside the held-out fold.  NULL and
    empty texts have no hits and get the lowest score in use.  Without labels
    of both kinds every score is the share of toxic labels, or 0.  With
    ``scored_docs`` the rows of that table are scored instead of ``docs``.
    """
    known = stored(labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, sample, doc_id, text), "toxic-sample")
    automaton = TermAutomaton(learn_terms(known))
    x, y = measured(known, lambda texts: context_features(texts, automaton))
    weights = fit_logistic(x, y) if 0 < y.sum() < len(y) else None
    flat = float(y.mean()) if len(y) else 0.0

    def score(texts: pa.Array) -> np.ndarray:
        if weights is None:
            return np.full(len(texts), flat)
        return 1 / (1 + np.exp(-np.clip(weights[0] + context_features(texts, automaton) @ weights[1:], -30, 30)))

    return scored(docs if scored_docs is None else scored_docs, score, FOLDS, HELD_OUT, THRESHOLD, doc_id, text)


def without_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents predicted toxic; all columns are kept.
    If rows share an id, a toxic one removes them all; rows without an id are
    judged by their own text."""
    keyed = docs.select(row_key(F.col(doc_id), F.col(text)).alias(doc_id), F.col(text).alias(text))
    found = toxicity(docs, labels, doc_id=doc_id, text=text, scored_docs=keyed)
    rejected = found.where("predicted = 1").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(rejected, row_key(docs[doc_id], docs[text]) == rejected["_id"], "left_anti")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of the table ``documents``, learned from ``labels``."""
    return toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
