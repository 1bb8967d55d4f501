"""Expressions over delimited list fields such as ``A|B| C``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = "N/A"


def split_items(c: Column, delimiter: str = "|") -> Column:
    """Split at every delimiter, keeping empty items (also a trailing one)."""
    return F.split(c, re.escape(delimiter), -1)


def trimmed_items(c: Column, delimiter: str = "|") -> Column:
    """Items with surrounding U+0020 spaces removed; empty items stay."""
    return F.transform(split_items(c, delimiter), lambda x: F.trim(x))


def clean_item_set(c: Column, delimiter: str = "|", drop=(PLACEHOLDER,)) -> Column:
    """Distinct trimmed items without empty ones and without ``drop`` values."""
    items = trimmed_items(c, delimiter)
    kept = F.filter(items, lambda x: (x != F.lit("")) & ~x.isin(*drop))
    return F.array_distinct(kept)


def classify_by_keywords(item: Column, rules, default: str = "Other") -> Column:
    """Label of the first ``(keyword, label)`` rule whose keyword the
    lower-cased item contains, else ``default``."""
    lowered = F.lower(item)
    expr = None
    for keyword, label in rules:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def negated_mention_pattern(stem: str) -> str:
    """Regex of a negated mention: word boundary, ``non``, white space or
    hyphens, the stem, more letters, word boundary."""
    return r"\bnon[\s-]*" + re.escape(stem.lower()) + r"[a-z]*\b"


def cohort_condition(conditions: Column, stem: str) -> Column:
    """True when the lower-cased text contains ``stem`` and holds no negated
    mention of it."""
    lowered = F.lower(conditions)
    return lowered.contains(stem.lower()) & ~lowered.rlike(negated_mention_pattern(stem))
