"""Token alignment against a plain version that looks at every byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recordlens.llm import alignment


def plain(rows):
    """The expected result rows, from whole texts and byte positions."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()

    documents, total = [], Counter()
    for doc_id, text in rows:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            documents.append((doc_id, 0, 0, [], []))
            continue
        owner_a = [n for n, (_, t) in enumerate(a) for _ in t]
        owner_b = [n for n, (_, t) in enumerate(b) for _ in t]
        linked = [(a[x][0], b[y][0]) for x, y in sorted(set(zip(owner_a, owner_b)))]
        groups, start = [], 0
        for at in range(1, len(owner_a) + 1):
            if at == len(owner_a) or owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]:
                sides = [",".join(str(side[n][0]) for n in range(owner[start], owner[at - 1] + 1)) for side, owner in ((a, owner_a), (b, owner_b))]
                groups.append("|".join(sides))
                start = at
        documents.append((doc_id, len(a), len(b), groups, linked))
        total.update(linked)
    most = defaultdict(int)
    for (_, y), n in total.items():
        most[y] = max(most[y], n)
    for doc_id, n_a, n_b, groups, linked in documents:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(total[p] == most[p[1]] for p in linked)
        yield doc_id, n_a, n_b, len(groups), len(linked), best, sum(total[p] for p in linked), digest


# made-up texts, some with control strings of tokenizers
ODD = [
    None, "", " ", "   ", "\n", "a", " a", "a ", "a  b", "a\nb \n c\r\n", "it's 'll we'd 's", "x\t y z 　w", "café café ﬁn ßİ",
    "uses ▁ as a mark", "nul \0 and \x1c \x85 here", "<s> </s> <|endoftext|> <unk> <0x41>", "你好世界 \U0001f600\U0001f468‍\U0001f469‍\U0001f467 ",
    "uncharacteristically   internationalization 1234567 12 345", "one two " * 4000, "z" * 5000, "one two", "one two",
]


def check(spark, folder, rows):
    docs = spark.read.parquet(folder)
    aligned = alignment.align_documents(docs)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.score_documents(aligned).withColumn("groups", digest)
    order = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = [tuple(r) for r in found.select(order).collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)


def test_odd_texts(spark, tmp_path):
    rows = [(i if i % 7 else None, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("row", "pairs", "n_a", "a", "b")})
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    check(spark, str(tmp_path / "docs"), rows)
    assert alignment.score_documents(alignment.align_documents(docs.limit(0))).count() == 0


def test_whole_table(spark, data_dir):
    path = str(data_dir / "sf0.001" / "documents.parquet")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(path).collect()]
    check(spark, path, rows)
    found = alignment.document_alignment(spark, str(data_dir / "sf0.001")).collect()
    assert sorted(map(tuple, found)) == sorted(plain(rows))


def test_cache_starts_anew(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        aligner = alignment.Aligner(f.read(), g.read())
    first = aligner.documents(["one two three", "four"])
    monkeypatch.setattr(alignment, "CACHED_LINKS", 1)
    assert aligner.documents(["one two three", "four", "five"])[4].to_pylist()[:2] == first[4].to_pylist() and len(aligner.number) == 1
