"""Document operators on small invented rows: NULLs, empty and long texts,
repeated rows and ids, clashing column names, and empty tables."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordlens.llm import decontamination, mixing, quality, rans, simhash, token_files, toxicity

LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(70_000))
ITEM = "Which river runs through the old town of Lorrin? It is the slow green Vessa."
ROWS = [
    (1, "the quick brown fox jumps over the lazy dog", "a", "x"),
    (1, "the quick brown fox jumps over the lazy dog", "a", "x"),
    (2, "The Quick brown fox jumps over the lazy dog", "b", "x"),
    (3, None, None, None), (4, "", "a", None), (5, " \t\n", "b", "x"), (6, "two words", "a", "x"), (7, LONG, "c", "x"),
    (8, f"Some text before. {ITEM.upper()} And much text after it, of another kind.", "c", "x"), (None, "a row without an id", "a", "x"),
]
SCHEMA = "doc_id long, text string, source string, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, docs, nothing):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    prints = [(i, plain_fingerprint(t)) for i, t, *_ in ROWS]
    assert sorted((r.doc_id or 0, r.fingerprint) for r in found) == sorted((i or 0, f"{p:016x}") for i, p in prints)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[2] == 1 and groups[4] == groups[5] == 3 and groups[7] == 7
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 8]
    assert simhash.near_duplicates(nothing).count() == 0


def test_covering_masks_miss_no_pair(spark):
    rng = np.random.default_rng(1)
    masks = np.array(simhash.covering_masks(4), dtype=np.int64)
    for _ in range(3000):
        flipped = sum(1 << int(b) for b in rng.choice(63, 4, replace=False))
        assert (masks & flipped == 0).any()
    base = [int(x) for x in rng.integers(-(1 << 62), 1 << 62, 40)]
    prints = base + [b ^ (1 << i) ^ (1 << 40) for i, b in enumerate(base)]
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = {(r.a, r.b) for r in simhash.link_fingerprints(frame, block=3).collect()}
    assert {frozenset(x) for x in links} >= {frozenset((b, b ^ (1 << i) ^ (1 << 40))) for i, b in enumerate(base)}


def test_items_are_found_and_clean_documents_stay(spark, docs, nothing):
    items = spark.createDataFrame([(9, ITEM), (10, None), (11, ""), (12, "Nobody wrote this question down. Nor its answer, ever.")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()] == [(8, 9)]
    assert decontamination.without_test_items(docs, items).count() == len(ROWS) - 1
    assert decontamination.contaminated(nothing, items).count() == decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_items_are_found_in_text_without_spaces(spark):
    item = "哪条河流经过洛林老城？是缓慢的绿色维萨河。"  # a made-up item
    texts = [f"从前有一个故事{item}然后故事继续下去，没有别的内容。", "这条河流很长，老城也很美丽，但是没有人问过这个问题。", "Plain words. " * 20, f"Mixed text 2024年{item}end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated(rows, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 3]


def test_the_number_of_indexes_changes_no_result(spark):
    # made-up items that share words, and documents that lack up to five of their first words
    texts = [" ".join(f"w{i * j % (7 + j)}" for j in range(1, 25)) + f"? It is {i} x{i % 5}." for i in range(40)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"so {' '.join(t.split()[i % 6 :])} and more") for i, t in enumerate(texts)], "doc_id long, text string")
    one, many = (
        {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(docs, items, index_bytes=size).collect()} for size in (1 << 20, 1500)
    )
    assert len(one) >= 20 and one == pytest.approx(many)


def test_mix_meets_targets_and_repeats(spark, docs, nothing):
    rows = [(i, "w " * (1 + i * 7919 % 400), f"s{i % 4}" if i % 5 else None) for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for block in (16, 200):  # blocks of 16 are merged several times before the landing
        found = mixing.mix(many, block=block).toPandas()
        sums = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
        assert len(found) == 3000 and (abs(sums["taken"] - sums["target"]) < 0.001 * sums["target"]).all()
    assert (found["taken"] <= 3 * found["size"]).all() and round(sums["target"].sum()) == found["size"].sum()
    again = mixing.mix(many.repartition(7), block=200).toPandas()
    assert sorted(zip(again["doc_id"], again["copies"])) == sorted(zip(found["doc_id"], found["copies"]))
    assert mixing.mix(docs).count() == len(ROWS) and mixing.repeat_documents(docs).columns == docs.columns
    assert mixing.mix(nothing).count() == 0


def test_rows_without_their_own_id_are_mixed_one_by_one(spark):
    rows = [(None if i % 3 else i % 30, f"t{i % 50} " * (1 + i % 40), f"s{i % 3}", i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int").repartition(5)
    taken = mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect()
    left = mixing.repeat_documents(docs)
    assert left.columns == docs.columns and {tuple(r) for r in left.collect()} <= set(rows)
    found = left.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert sorted(taken) == sorted(found)


def test_token_files_round_trip(spark, docs, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for i, text, *_ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((i or 0, len(ids), zlib.crc32(ids.tobytes())))
    found = sorted(token_files.write_and_locate(docs).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in found) == sorted(want)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    assert [r.doc_id or 0 for r in found] == sorted(i or 0 for i, *_ in ROWS)
    assert token_files.write_and_locate(nothing).count() == 0


def test_damaged_block_is_refused():
    ids = np.random.default_rng(2).zipf(1.3, 50_000).astype(np.uint32) % 5000
    table = rans.Table(np.bincount(ids))
    block = rans.encode(ids, table)
    assert (rans.decode(block, table) == ids).all()
    with pytest.raises(ValueError):
        rans.decode(block[:-3] + b"abc", table)


@pytest.mark.parametrize("score, label", [(toxicity.toxicity, "toxic"), (quality.quality, "quality")])
def test_scores_of_held_out_documents(spark, data_dir, docs, nothing, score, label):
    given, labels = (spark.read.parquet(str(data_dir / "sf0.1" / f"{t}.parquet")) for t in ("documents", "labels"))
    found = score(given, labels).toPandas().merge(labels.toPandas(), on="doc_id")
    held = found[found["held_out"]]
    assert (held["predicted"] == held[label]).mean() > 0.97
    assert score(docs, labels).count() == len(ROWS) and score(docs, labels.limit(0)).count() == len(ROWS)
    assert score(nothing, labels).count() == 0


def test_misspelled_terms_match():
    terms = toxicity.TermAutomaton(["moron\0", "loser\0", "vequ", "ab\0"])
    words = {"moron": 1, "mor0n": 2, "morn": 2, "morons": 2, "mrn": 0, "vequille": 1, "vekuille": 0, "ab": 1, "abc": 0, "": 0}
    assert {w: terms.match(w) for w in words} == words


def test_misspelled_term_with_a_plural_matches(spark):
    # made-up texts with a mild insult in several forms
    forms = ["idiot", "idiots", "idiotic"]
    rows = [(i, f"a{i} {forms[i % 3]} b{i}" if i % 2 else f"a{i} friend b{i}", i % 2) for i in range(240)]
    learned = toxicity.learn_terms(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    terms = toxicity.TermAutomaton(learned)
    words = {"idiot": 1, "idiots": 1, "idiotically": 1, "idoit": 2, "idoits": 2, "idoitic": 2, "idjot": 2, "idot": 2, "friend": 0, "odoit": 0}
    assert {w: terms.match(w) for w in words} == words, learned


@pytest.mark.parametrize("text, quoted", [
    ('a 12" pipe, you moron', 0), ('"It goes on. You moron. He said "no" twice.', 0), ('he said "you moron" to me', 1), ('"moron"', 1),
    ('" you moron " he said', 1), ('" yes " you moron " no "', 0), ("« oui » moron « non »", 0), ('„du moron“ sagte er', 1), ('say="moron"', 1),
    ('"yes" you moron "no"', 0), ('"' + "w " * 300 + "moron " + "w " * 300 + 'end"', 0),
])
def test_only_enclosed_terms_count_as_quoted(text, quoted):
    # made-up sentences with a mild insult
    plain, _, cited, *_ = toxicity.context_features(pa.array([text, 'x "', "moron"]), toxicity.TermAutomaton(["moron\0"])).round(3)[0]
    assert (plain > 0, cited > 0) == (not quoted, bool(quoted))


def test_rejected_documents_without_an_id_leave(spark):
    # made-up texts with a mild insult
    rows = [(i, f"a{i} moron b{i} moron" if i % 2 else f"a{i} friend b{i}") for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (None, "c moron d moron"), (None, "c friend d"), (None, None)], "doc_id long, text string")
    left = toxicity.without_toxic(docs, labels).collect()
    assert len(left) == 122 and {r.text for r in left if r.doc_id is None} == {"c friend d", None}
    items = spark.createDataFrame([(9, ITEM)], "item_id long, text string")
    docs = spark.createDataFrame([(None, f"Before. {ITEM} After."), (None, "another text"), (None, None), (1, "more")], "doc_id long, text string")
    assert {r.text for r in decontamination.without_test_items(docs, items).collect()} == {"another text", None, "more"}


def test_columns_with_clashing_names_stay(spark):
    # made-up texts with a mild insult; the extra columns are named like those that the steps use inside
    rows = [(i, f"a{i} moron b{i} moron" if i % 2 else f"a{i} friend b{i}", "s", i, 0) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int, _copies int")
    labels = docs.select("doc_id", (docs.doc_id % 2).cast("int").alias("toxic"))
    items = spark.createDataFrame([(9, ITEM)], "item_id long, text string")
    left = mixing.repeat_documents(decontamination.without_test_items(simhash.keep_one_of_each_group(toxicity.without_toxic(docs, labels)), items))
    assert left.columns == docs.columns and 0 < left.count() <= 120
