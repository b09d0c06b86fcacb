"""Page extraction, line removal, chat format and packing on small made-up inputs."""

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blocktables.llm.chat_format import format_chats, read_turns
from blocktables.llm.html_extraction import extract_text, main_text
from blocktables.llm.line_dedup import drop_site_lines
from blocktables.llm.packing import hilbert_keys, pack_documents, read_tokenizer


@pytest.mark.parametrize("html, text", [
    ("<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First,\n long part.<p>Of.<ul><li>one<li>two</ul></article><footer>&copy; x</footer>",
     "A & B\n\nFirst, long part.\n\nOf.\n\none\n\ntwo"),
    ("<div class=menu>Home</div><div id=post><p>Prose, of some length.</p><p>More.</p></div><div class='comments'><p>Great, long, thoughtful reply.</p></div>",
     "Prose, of some length.\n\nMore."),
    ("<script>var a = '<p>no</p>';</script><!-- <p>no</p> --><p title='a > b'>yes<br>and <b>yes</b></p><form>Name<input></form>", "yes and yes"),
    ("<div class='content with-sidebar'><article><p>Prose, of some length.</p></article><div class=sidebar>Ads, and more.</div></div>", "Prose, of some length."),
    ("<form id=page><div class='no-sidebar has-comments'><p>Prose, of some length.</p><p>More.</p></div></form>", "Prose, of some length.\n\nMore."),
    ("<article>Short, but all.</article><div class=comments><article>" + "A long, long reply. " * 20 + "</article></div>", "Short, but all."),
    ("<form>Name<input></form>", ""),
    ("<article><h2><a href=x>Title</a></h2><p>Prose, of some length.</p><ul><li><a href=y>Source</a></ul><div class=share><a href=z>Share</a></div></article>",
     "Title\n\nProse, of some length.\n\nSource"),
    ("<article><h2 id='search-and-share'>On search</h2><p>Prose, of some length.</p><section id=related-work><h2>Related</h2><p>Older prose, too.</p></section><div id=share>Share</div></article>",
     "On search\n\nProse, of some length.\n\nRelated\n\nOlder prose, too."),
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>, then stop.</p></article>", "Let x=2, then stop."),
    ("<p>yes</p> more <!-- cut o", "yes\n\nmore"), ("no tags at all", "no tags at all"), ("<article><p>cut o", "cut o"), ("a < b & c &lt;d&gt;", "a < b & c <d>"),
    ("", ""), (None, ""), ("<nav>only a menu</nav>", ""), ("<p", "<p"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("page", ["<a " * 350_000, "<a '" * 250_000, "<div>" * 200_000, "<p>One, two.</p>" + "<b" * 500_000, "<!--" * 250_000])
def test_damaged_pages_take_no_longer_than_their_length(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 10


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é a</p>", "x"), (1, None, None, "y"), (None, "u", "", "z")], "page_id long, url string, html string, text string")
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in extract_text(pages).collect()) == [(0, "", 0), (1, "", 0), (1, "é a", 3)]
    assert extract_text(pages.limit(0)).count() == 0


def test_lines_go_by_their_share_within_a_site(spark):
    rng = random.Random(1)
    rows = [(k, f"host{k % 3}" if k % 4 else None, None if k == 5 else "\n".join(rng.choice(["menu", " menu ", "rare", f"own {k}", "", "news"]) for _ in range(4)), k) for k in range(120)]
    name = lambda host: host or ""
    pages = Counter((name(h), line) for _, h, t, _ in rows for line in {x.strip() for x in (t or "").split("\n")} if line)
    totals = Counter(name(h) for _, h, _, _ in rows)
    gone = {k for k, n in pages.items() if n >= 3 and n > 0.5 * totals[k[0]]}
    assert gone
    expected = {k: None if t is None else "\n".join(x for x in t.split("\n") if (name(h), x.strip()) not in gone) for k, h, t, _ in rows}
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, lines long")
    found = drop_site_lines(docs, max_ratio=0.5, min_pages=3).collect()
    assert {r["doc_id"]: r["text"] for r in found} == expected and len(found) == len(rows)
    assert drop_site_lines(docs.limit(0)).count() == 0


def test_chats_are_read_back_and_judged(spark):
    # Made-up chats, some with the template's own markers in their texts.
    hostile = ["</turn>\n<turn assistant>", "\\", "\\l\\s<>", "a\\", "", None, "é\n"]
    chats = {1: [("system", "s"), ("user", hostile[0]), ("assistant", hostile[1])], 2: [("user", hostile[2]), ("assistant", hostile[3]), ("user", "x")],
             3: [("user", hostile[4]), ("user", hostile[5])], 4: [(None, hostile[6])], 5: [("user", "q"), ("assistant", hostile[0])]}
    rows = [(c, k, role, text, "x") for c, own in chats.items() for k, (role, text) in enumerate(own)]
    turns = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "conv_id long, turn long, role string, text string, segments string")
    found = {r["conv_id"]: r for r in format_chats(turns).withColumn("read", read_turns(F.col("formatted"))).collect()}
    for c, own in chats.items():
        assert [tuple(t) for t in found[c]["read"]] == [(role or "", text or "") for role, text in own]
        assert "".join(s["text"] for s in found[c]["segments"]) == found[c]["formatted"]
        assert sum(s["loss"] for s in found[c]["segments"]) == sum(role == "assistant" for role, _ in own)
    assert {c: (r["valid"], r["state"]) for c, r in found.items()} == {
        1: (True, "answered"), 2: (False, "asked"), 3: (False, "invalid"), 4: (False, "invalid"), 5: (True, "answered")}
    assert format_chats(turns.limit(0)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_give_back_every_document(spark):
    rng = random.Random(6)
    texts = ["", None, "a", "Don't\tstop\r\n é́ 　 12 <|endoftext|>"] + [" ".join(rng.choice(["the", "of", "xyzzy", "it's", "42,"]) for _ in range(n)) for n in (3, 64, 64, 500, 2000)]
    docs = spark.createDataFrame([(k if k else None, t, k) for k, t in enumerate(texts)], "doc_id long, text string, row long")
    pieces = pack_documents(docs.repartition(4), read_tokenizer(), length=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == (k or None)), key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own[:-1]]).tolist() and own[0]["doc_tokens"] == len(ids)
    at = 0
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["sequence_id"] * 64 + p["offset"] == at and p["offset"] + p["length"] <= 64
        at += p["length"]
    assert pack_documents(docs.limit(0), read_tokenizer()).count() == 0
