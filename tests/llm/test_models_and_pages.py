"""Language, quality, extraction and archive operators on small inputs made up for the tests."""

import math
import random
import time

import numpy as np
from pyspark.sql import functions as F

from tally.llm import compression, extract, language, warc

LETTERS = {"xa": "abcde ", "xb": "cdefg "}


def _text(rng, lang, n):
    return "".join(rng.choice(LETTERS[lang]) for _ in range(n))


def test_code_lengths_equal_sequential_prediction():
    rng = random.Random(2)
    text = _text(rng, "xa", 4000).encode()
    d = np.frombuffer(text, np.uint8).astype(np.uint32)
    grams, n = np.unique((d[:-3] << 24) | (d[1:-2] << 16) | (d[2:-1] << 8) | d[3:], return_counts=True)
    model = language.ContextTrees(["xa"], [grams], [n.astype(float)])
    counts = {}
    for k in range(3, len(text)):
        for order in range(4):
            c = counts.setdefault((order, text[k - order:k]), {})
            c[text[k]] = c.get(text[k], 0) + 1
    size = len(set(text)) + 1
    probe = b"abcade"
    padded, bits = b"\n\n\n" + probe, 0.0
    for k in range(3, len(padded)):
        p = 1 / size
        for order in range(4):
            # Bytes not seen in training share one code, so no context holds line feeds.
            c = counts.get((order, padded[k - order:k]), {})
            if order == 3 and sum(c.values()) < language.MIN_CONTEXT or not c:
                continue
            p = (c.get(padded[k], 0) + len(c) * p) / (sum(c.values()) + len(c))
        bits -= math.log2(p)
    got = model.code_lengths(np.frombuffer(probe, np.uint8), np.array([0, len(probe)]))
    assert abs(got[0, 0] - bits) < 1e-3


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, lang, 200), lang) for i in range(300) for lang in [("xa", "xb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, "xa"), (901, "12 34 !", None), (902, "", "xb")], "doc_id long, text string, lang string")
    model = language.train_context_trees(docs.where(language.trained_rows(F.col("doc_id"))))
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert {r.lang_pred for r in language.identify_languages(docs, language.train_context_trees(docs.limit(0))).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(("river", "stone", "walks", "under", "quiet", "light")) for _ in range(80))
    bad = lambda: " ".join(rng.choice(("CLICK!!", "FREE$$", "WIN##", "NOW!!")) for _ in range(80))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = compression.train_compression_model(docs.where("doc_id < 200"))
    found = {r.doc_id: r.score for r in compression.quality_scores(docs, model).collect()}
    assert all((found[i] >= 0.7) == bool(q) for i, _, q in rows) and found[900] == found[901]
    # One class only, or no labels at all, still gives a score.
    for part in ("quality = 1", "quality = 7"):
        assert 0 <= compression.train_compression_model(docs.where(part)).score(0.0) <= 1


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a> Site name</header>
<nav><ul><li><a href=/a>One</a></li><li><a href=/b>Two</a></li></ul></nav><div class="cookie-notice">We use cookies on this site to make it work.</div>
<article><h1>A &amp; B</h1><p>First <b>para</b>graph with&nbsp;a <a href=/x>link</a>.<p>Second<br>line<script>if (a<b) "</p>"</script></p>
<form><input value="q"><label>Your mail</label></form><ul><li>item</li></ul></article>
<section id="comments"><p>I liked this long story very much, thank you for writing all of it down.</p></section>
<aside><p>Read more of our stories about the same subject and many others here.</p></aside><footer>&copy; Site</footer></body></html>"""


def test_main_text(spark):
    assert extract.main_text(PAGE) == "A & B\nFirst paragraph with a link.\nSecond line\nitem"
    plain = "<body><div><a href=/>x</a></div><div>" + "word " * 60 + "</div><div>" + "more " * 50 + "</div><div><a href=/>y</a></div>"
    assert extract.main_text(plain) == ("word " * 60).strip() + "\n" + ("more " * 50).strip()
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (None, "u", ""), (3, "u", "<p"), (4, "u", "a < b")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract.extract_pages(pages).collect()}
    assert len(found) == 5 and found[2] == "" and found[None] == ""


def test_articles_inside_wrappers_named_like_margins():
    story = "<article><h1>Title</h1><p>" + "word " * 60 + "</p></article>"
    text = "Title\n" + ("word " * 60).strip()
    head = "<html><head><title>T</title><meta charset=utf-8>"
    comment = "<article><p>I liked this long story very much, thank you for writing all of it down.</p></article>"
    for page in (
            f'<body class="single has-sidebar">{story}</body>', f'<html class="has-nav"><body>{story}</body></html>',
            f'<div class="content-sidebar-wrap">{story}</div>', f'<div class="content-sidebar-wrap"><main>{story}</main></div>',
            f"{head}<body>{story}</body></html>", f"{head}{story}</html>", f"{head}<noscript><p>Off</p></noscript><body>{story}",
            # Comments stay out, also as article elements and inside such a wrapper.
            f'<div class="has-sidebar">{story}<div id="comments">{comment}</div></div>', f"{story}<aside>{comment}</aside>"):
        assert extract.main_text(page) == text, page
    assert extract.main_text('<body class="has-sidebar"><p>' + "word " * 60) == ("word " * 60).strip()
    assert extract.main_text(f"{head}" + "word " * 60) == ("word " * 60).strip()


def test_open_tags_and_quotes_take_time_in_proportion():
    start = time.perf_counter()
    for piece in ("a<b", "a<b '", 'a<b "x', "<div></p>", "<a href=/>", "<!-", "<p><b class='"):
        extract.main_text(piece * 100_000)
    assert time.perf_counter() - start < 20


def test_anchors_names_and_short_paragraphs():
    long = "word " * 60
    text = long.strip()
    # An anchor without an address is no link, and an unclosed link ends with its paragraph.
    assert extract.main_text(f'<article><a name="top"><p>{long}</p><p>{long}</p></article>') == f"{text}\n{text}"
    assert extract.main_text(f"<article><p>See <a href=/x>this<p>{long}<p>{long}</article>") == f"See this\n{text}\n{text}"
    assert extract.main_text(f'<article><header class="entry-header"><h1>Title</h1></header><p class="share-price">Up again.</p><p>{long}'
                             '<div class="share"><p>Tell your friends about it</p></div></article>') == f"Title\nUp again.\n{text}"
    assert extract.main_text(f"<body><p>{long}</p><p>He said no.</p><p>{long}</p>") == f"{text}\nHe said no.\n{text}"


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(
        [(1, "http://a/ b", "<p>é\r\n\r\nx</p>"), (5, "http://c", "same"), (3, None, "same"), (7, "http://d", "same"), (8, "u", None), (9, "u", ""),
         (None, "u", "same"), (2, "u", "long " * 50_000)], "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(pages, scratch)
    found = {r.page_id: r for r in warc.read_records(index, scratch).collect()}
    assert len(found) == 8 and found[1].payload.decode() == "<p>é\r\n\r\nx</p>" and found[1].url == "http://a/%20b"
    assert found[3].record_type == "response" and all(
        (found[i].record_type, found[i].refers_to, found[i].payload_bytes) == ("revisit", 3, 4) for i in (5, 7, None))
    assert found[8].record_type == "response" and found[9].refers_to == 8 and found[2].payload_bytes == 250_000
    assert found[5].payload_digest == found[3].payload_digest == warc.payload_digest(b"same")
    assert warc.read_records(index.where("page_id = 1"), scratch).count() == 1


def test_nearby_ranges_are_read_at_once():
    assert warc.coalesced([("a", 0, 10), ("a", 10, 5), ("a", 10_000_000, 5), ("b", 0, 1)]) == [[0, 1], [2], [3]]
