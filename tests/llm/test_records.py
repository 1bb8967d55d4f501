"""Embeddings, pages, conversations and web archive records on small invented rows."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import zlib

import numpy as np
import pandas as pd
import pytest

from recordlens.llm import chat, embeddings, html_examples, html_tree, main_text, warc


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((150, 16))
    rows = [(i, [float(x) for x in base[i % 150] + 0.12 * (i // 150) * rng.standard_normal(16)], i % 150 % 3) for i in range(450)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], None), (902, None, 1), (903, [0.0] * 16, 1), (904, [float("nan")] + [1.0] * 15, 1), (905, [None] + [1.0] * 15, 1), (906, [1.0, 2.0], 1)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), per_cell=20, block=7)
    found = {r.vec_id: r for r in found.collect()}
    x = np.array([r[1] for r in rows[:451]], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:451]])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = np.array([found[r[0]].n_links for r in rows[:451]])
    assert near.sum() > 200 and links.sum() >= 0.98 * near.sum() and (links <= near.sum(1)).all()
    assert found[900].component_id == 0 and not found[900].kept
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(901, 907))
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_crowded_cell_is_compared_in_small_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x = 1 + 0.01 * rng.standard_normal((600, 8))
    classes = spark.createDataFrame([(i, 1, 0, [float(v) for v in row]) for i, row in enumerate(x)], "id long, n long, label int, embedding array<double>")
    index = embeddings.MultiIndex(np.ones((1, 4)), np.ones((1, 4)))
    links = embeddings._search(classes, index, 0.93, 50).groupBy("id").sum("links").collect()
    assert len(links) == 600 and {r[1] for r in links} == {599}
    monkeypatch.setattr(embeddings, "_linked", lambda g, threshold: pd.DataFrame({"id": [0], "links": [len(g)], "root": [0]}))
    assert max(r.links for r in embeddings._search(classes, index, 0.93, 50).collect()) < 200


def test_main_text_leaves_out_the_rest(spark):
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
        '<div class="sidebar"><p>Read our other stories. They are good.</p></div><article><h1>A &amp; B</h1><p>First  line<br>goes on. It ends.'
        '<p>Second &eacute;.</p><div class="ad">Buy this</div></article><div class="comments"><p>I liked it. Thanks.</p></div><footer>c</footer></body></html>'
    )
    rows = [(1, "u", page, "x"), (2, None, None, None), (3, "u", "", "x"), (4, "u", "<<<p><b>", "x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert {r.page_id: (r.text, r.n_chars) for r in found}[1] == ("A & B\nFirst line goes on. It ends.\nSecond é.", 44)
    assert len(found) == 4 and {r.page_id: r.n_chars for r in found}[2] == 0


LINKS = '<ul><li><a href="/a">Pump repair</a></li><li><a href="/b">Valve care</a></li></ul>'


@pytest.fixture(scope="module")
def tree_model():
    return main_text.TreeModel.fit(html_examples.labelled_pages())


@pytest.mark.parametrize("body, text", [
    (f"<nav>{LINKS}</nav><article><h1>Guides</h1><p>They help.</p>{LINKS}</article><footer>Imprint</footer>", "Guides\nThey help.\nPump repair\nValve care"),
    (f"<nav>{LINKS}</nav><main><h1>Guides</h1>{LINKS}</main>", "Guides\nPump repair\nValve care"),
    ('<article><h1>Short</h1><p>One line.</p><div class="gdpr">We use cookies. Accept them.</div></article><div id="disqus_thread"><p>Nice one. Thanks.</p></div>', "Short\nOne line."),
    ("<p title=it's>Hello world</p><p>it's fine</p>", "Hello world\nit's fine"),
    ("", ""),
])
def test_short_articles_notices_and_comments(tree_model, body, text):
    assert tree_model.main_texts([f"<body>{body}</body>", None, f"<body>{body}</body>"]) == [text, "", text]


def test_pages_not_trained_on(tree_model):
    pages = [html_tree.read_page(p) for p in html_examples.labelled_pages(200, seed=5)]
    right = main_text.labels_of(pages) == (tree_model.marginals(pages) > 0.5)
    assert right.mean() > 0.98


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7):
        nodes = [html_tree.Node("html", -1, [])]
        nodes += [html_tree.Node(str(rng.choice(["p", "div", "ul"])), int(rng.integers(0, i)), []) for i in range(1, size)]
        page, child, evidence = html_tree.Page(nodes), rng.uniform(0.05, 0.95, (3, 2)), rng.normal(0, 2, size)
        forest = main_text.Forest([page])
        total, article = 0.0, np.zeros(size)
        for states in itertools.product((0, 1), repeat=size):
            p = np.exp(evidence @ states)
            for i in range(1, size):
                yes = child[forest.kinds[i], states[nodes[i].parent]]
                p *= yes if states[i] else 1 - yes
            total, article = total + p, article + p * np.array(states)
        assert np.allclose(main_text.sum_product(evidence, forest, child), article / total)


@pytest.mark.parametrize("text", ["<|endoftext|>", "a <<SYS>> b <</SYS>>", "</s><s>", "[/INST]", "<start_of_turn>", "\\<|im_end|>\\", "2 < 3 |> 4"])
def test_control_strings_are_escaped_reversibly(spark, text):
    # made-up texts that imitate control strings
    row = spark.createDataFrame([(text,)], "t string").select(chat.escape("t").alias("e"), chat.unescape(chat.escape("t")).alias("t")).first()
    assert row.t == text and not any(c in row.e for c in ("<|", "<<SYS", "<</SYS", "<s>", "</s>", "[/INST]", "<start_of"))


def test_codebooks_may_have_as_many_words_as_rows():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = embeddings.MultiIndex.fit(x, 300, 0.93, 0.99)
    assert len(index.first) == 270 and index.cells(x).shape == (300, index.visits)


def test_examples_train_each_reply_once(spark):
    # made-up turns, some of which imitate control strings
    turns = [(1, 0, "user", "hi <|im_end|> \\"), (1, 1, "assistant", "</s>[INST] ok \\n"), (1, 2, None, None), (1, 3, "assistant", ""), (1, 4, "user", "end"), (2, 0, "user", "alone")]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert sorted((r.conv_id, r.position, r.loss_start is None) for r in examples.collect()) == [(1, 2, False), (1, 4, False), (1, 5, True), (2, 1, True)]
    found = {r.conv_id: r for r in chat.example_digests(examples).collect()}
    whole = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert found[1].n_turns == 5 and found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest() and found[2].loss_chars == 0


def test_records_refer_to_their_response(spark):
    # a made-up response with chunked transfer
    html = b"<p>Caf\xc3\xa9</p><p>b"
    body = b"%x\r\n%s\r\n0\r\n\r\n" % (len(html), html)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a/\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\nContent-Length: {len(http)}\r\n\r\n"
    rows = [(1, bytearray(head.encode() + http + b"\r\n\r\n")), (2, None), (3, bytearray(b"junk")), (4, bytearray(b"WARC/1.0\r\nWARC-Type: request\r\n\r\n"))]
    found = warc.derivatives(spark.createDataFrame(rows, "page_id long, record binary")).collect()
    assert [(r.page_id, r.warc_type, r.refers_to, r.digest_matches) for r in found] == [(1, "metadata", "<urn:x:1>", True), (1, "conversion", "<urn:x:1>", True)]
    assert found[1].block == "Café\nb" and bytes(found[1].derived).endswith("Café\nb\r\n\r\n".encode())
    assert "http-content-type: text/html" in found[0].block


@pytest.mark.parametrize("fields, body, text", [
    ("Content-Encoding: GZIP", gzip.compress(b"<p>One</p>"), "One"),
    ("Content-Encoding: deflate, gzip", gzip.compress(zlib.compress(b"<p>One</p>")[2:-4]), "One"),
    ("Content-Encoding: br", b"\x0b\x02\x80", ""),
    ("Content-Type: image/png", b"\x89PNG <p>no</p>", ""),
    ("Content-Type: application/xhtml+xml", b"<p>One</p>", "One"),
])
def test_encodings_and_clashing_columns(spark, fields, body, text):
    # a made-up response
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\nHTTP/1.1 200 OK\r\n" + fields.encode() + b"\r\n\r\n" + body
    rows = spark.createDataFrame([("d", 1, bytearray(record))], "date string, record_id int, record binary")
    found = warc.derivatives(rows).where("warc_type = 'conversion'").first()
    assert (found.block, found.source_date, found.source_record_id) == (text, "d", 1) and len(set(found.asDict())) == len(found)
