"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is article or not.  A logistic model of the
element alone gives its own evidence; a table of parent-child probabilities
ties it to its parent.  Sum-product messages up and down the tree give each
element's exact marginal probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.html_examples import labelled_pages
from recordlens.llm.html_tree import Node, Page, read_page
from recordlens.session import read_table

# Unnamed elements of these kinds share their parent's fate far more often.
_PLAIN = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tbody thead tr td th figure figcaption".split())
_LABEL = re.compile(r'data-main="([01])"')


def node_features(page: Page) -> list[list[str]]:
    """What each element shows by itself: tag, names, and how long, linked and
    sentence-like the text in it is."""
    text, link, sentences = ([getattr(n, k) for n in page.nodes] for k in ("text_size", "link_size", "sentences"))
    for i in range(len(page.nodes) - 1, 0, -1):
        parent = page.nodes[i].parent
        text[parent] += text[i]
        link[parent] += link[i]
        sentences[parent] += sentences[i]
    return [
        [
            f"tag {n.tag}",
            f"size {min(text[i], 400).bit_length() // 2}",
            f"links {min(3, 4 * link[i] // max(text[i], 1))}",
            f"sentences {min(sentences[i], 3)}",
            *(f"name {w}" for w in set(n.names)),
        ]
        for i, n in enumerate(page.nodes)
    ]


def _kind(page: Page, node: Node) -> int:
    """0: named or structural element, 1: plain element, 2: plain element that
    lies directly in the page."""
    if node.names or node.tag not in _PLAIN:
        return 0
    return 2 if page.nodes[node.parent].tag in ("html", "body") else 1


class Forest:
    """The elements of some pages as arrays: position of the parent (-1 for a
    page itself), kind, and the positions of all elements of each depth."""

    def __init__(self, pages: list[Page]):
        parents, kinds, depths = [], [], []
        for page in pages:
            first = len(parents)
            for node in page.nodes:
                inner = node.parent >= 0
                parents.append(first + node.parent if inner else -1)
                kinds.append(_kind(page, node) if inner else 0)
                depths.append(depths[parents[-1]] + 1 if inner else 0)
        self.parents, self.kinds = np.array(parents), np.array(kinds)
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])[1:]


def labels_of(pages: list[Page]) -> np.ndarray:
    """1 for each element that ``data-main`` marks as article, by itself or above it."""
    labels: list[int] = []
    for page in pages:
        first = len(labels)
        for node in page.nodes:
            own = _LABEL.search(node.attributes)
            labels.append(int(own[1]) if own else labels[first + node.parent] if node.parent >= 0 else 0)
    return np.array(labels)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def sum_product(evidence: np.ndarray, forest: Forest, child: np.ndarray) -> np.ndarray:
    """Exact probability of each element to be article.

    ``evidence`` holds the log-odds of each element by itself, and ``child``
    the probability that a child is article if its parent is not, and if it is,
    for each kind of element.  Messages are log-odds too."""
    up, sent = evidence.clip(-30, 30), np.zeros(len(evidence))
    low, high = child[forest.kinds].T
    for level in reversed(forest.levels):
        own = np.exp(up[level].clip(-30, 30))
        sent[level] = np.log((1 - high[level] + high[level] * own) / (1 - low[level] + low[level] * own))
        np.add.at(up, forest.parents[level], sent[level])
    for level in forest.levels:
        above = forest.parents[level]
        parent = _logistic((up[above] - sent[level]).clip(-30, 30))
        article = low[level] + parent * (high[level] - low[level])
        up[level] += np.log(article / (1 - article))
    return _logistic(up.clip(-30, 30))


@dataclass
class TreeModel:
    """Weights of features as log-odds, and P(child is article | parent is not,
    or is) for each kind of element."""

    bias: float
    weights: dict[str, float]
    child: np.ndarray

    @classmethod
    def fit(cls, pages: list[str], rounds: int = 300, ridge: float = 0.03) -> TreeModel:
        """Learn from pages whose article is marked by ``data-main``.

        Parent-child probabilities are counted.  The weights follow the gradient
        of the likelihood of whole trees: what is marked less the marginals."""
        trees = [read_page(page) for page in pages]
        forest, y, pairs = Forest(trees), labels_of(trees), np.ones((3, 2, 2))
        inner = np.concatenate(forest.levels)
        np.add.at(pairs, (forest.kinds[inner], y[forest.parents[inner]], y[inner]), 1)
        child = pairs[:, :, 1] / pairs.sum(2)
        rows = [["", *row] for page in trees for row in node_features(page)]  # the empty name is the bias
        names = {name: i for i, name in enumerate(sorted({f for row in rows for f in row}))}
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        column = np.array([names[f] for r in rows for f in r])
        w, mean, square = np.zeros((3, len(names)))
        for i in range(1, rounds + 1):  # Adam
            marginals = sum_product(np.bincount(row, w[column], len(rows)), forest, child)
            slope = np.bincount(column, (y - marginals)[row], len(names)) - ridge * w
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            w = w + 0.1 * (1 - i / (rounds + 1)) * mean / (1 - 0.9**i) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        weights = {name: float(w[i]) for name, i in names.items()}
        return cls(weights.pop("", 0.0), weights, child)

    def marginals(self, pages: list[Page]) -> np.ndarray:
        """Probability of each element, page after page, to belong to the article."""
        evidence = [self.bias + sum(self.weights.get(f, 0.0) for f in row) for page in pages for row in node_features(page)]
        return sum_product(np.array(evidence), Forest(pages), self.child)

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The blocks of each page that are more likely article than not, one per line."""
        trees = [read_page(page) for page in pages]
        article, first, texts = self.marginals(trees), 0, []
        for page in trees:
            texts.append("\n".join(text for node, text in page.blocks if article[first + node] > 0.5))
            first += len(page.nodes)
        return texts


def extract_main_text(pages: DataFrame, html: str = "html", examples: list[str] | None = None) -> DataFrame:
    """``page_id``, ``url``, the whole main ``text`` and its length ``n_chars``
    for every row of ``pages``; a NULL, empty or article-free page has an empty
    text.  The model is trained on ``examples`` (pages that mark their article
    with ``data-main``), by default those of ``html_examples``."""
    model = TreeModel.fit(examples or labelled_pages())

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        parts = (column.iloc[i : i + 50].tolist() for i in range(0, len(column), 50))
        return pd.Series([text for part in parts for text in model.main_texts(part)], dtype=object)

    found = pages.select("page_id", "url", extract(F.col(html)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of the table ``pages``."""
    return extract_main_text(read_table(spark, root, "pages"))
