"""Main text of pages, near-duplicate vectors and the corpus pipeline."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from stockpulse.llm import embeddings, pages
from tests.llm.conftest import prose

PAGE = """<!DOCTYPE html><html><head><title>T {0}</title><script>var a="</p>";</script></head><body>
<div class="cookie-notice">We use cookies</div><nav><ul><li><a href="/">Home</a></li></ul></nav>
<article class="post"><header><h1>Title {0}</h1></header><p>First &amp; <b>bo</b>ld {0}.<br>Next<p>Second
  line</p><div class="ad">Buy</div></article><!-- <p>hidden</p> --><section id="comments"><p>Nice!</p></section>
<aside>More</aside><form><input name="q">Search</form><footer>&copy; Site</footer></body></html>"""


def test_main_text_leaves_out_everything_else(spark):
    rows = [(i, f"https://site.example/{i}", PAGE.format(i)) for i in range(6)]
    rows += [(6, None, None), (7, "x", ""), (8, "https://other.example", "<p>Alone &lt;here&gt;"), (0, *rows[0][1:])]
    found = pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert all(texts[i] == f"Title {i} First & bold {i}. Next Second line" for i in range(6))
    assert (texts[6], texts[7], texts[8]) == ("", "", "Alone <here>")


def test_classes_of_the_frame_do_not_drop_the_article():
    page = ('<html class="has-menu"><body class="no-sidebar"><main class="has-header">'
            '<article class="post category-social"><p>Text</p></article></main></body></html>')
    assert pages.main_text(page, frozenset()) == "Text"


def test_an_advert_ends_with_its_own_end_tag():
    page = ('<p>Text<div class="ad"><div>x</div>Buy now<table><tr><td>a</div>b<td>c</table><span>d</span></div>'
            '<ul class="share"><li>e<ul><li>f</ul>g</ul><p class="notice">h<p>More</b> text')
    assert pages.main_text(page, frozenset()) == "Text More text"


def test_text_that_pages_share_is_left_out_whatever_its_element(spark):
    layouts = [
        '<div class="c1">We like tea</div><div class="x has-sidebar"><p>Own {0}</p><p>More {0}</p></div>',
        '<div class="c2">Open all day</div><article id="post-{0}"><p>Own {0}</p><p>More {0}</p>'
        '<p>Join our <b>club</b></p></article>',
        '<div class="c3">Closed today</div><main><p>Own {0}</p><p>More {0}</p></main><p>Aside {0}</p>',
    ]
    rows = [(i, f"https://site.example/{i}", f"<body>{layouts[i % 3].format(i)}</body>") for i in range(15)]
    copy = "<article><p>The same text everywhere</p></article>"
    rows += [(100 + i, "https://copies.example/", copy) for i in range(4)]
    found = pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        i: f"Own {i} More {i}" if i < 100 else "The same text everywhere" for i, *_ in rows}


def test_versions_of_an_article_keep_what_they_share(spark):
    shared = [f"Paragraph {w} of the common story" for w in ("one", "two", "three", "four")]

    def page(i, paragraphs):
        body = "".join(f"<p>{p}</p>" for p in [f"Title {i}", *paragraphs, f"Last line {i}"])
        return f"<body><div class='top'>Our fine site</div><article>{body}</article></body>", " ".join(
            [f"Title {i}", *paragraphs, f"Last line {i}"])

    pages_of = {"a": [page(i, shared if i < 4 else [f"Story {i} {k}" for k in range(4)]) for i in range(7)],
                "b": [page(i, shared) for i in range(4)]}
    rows = [(f"https://{host}.example/{i}", html, text) for host, found in pages_of.items()
            for i, (html, text) in enumerate(found)]
    table = spark.createDataFrame([(n, url, html) for n, (url, html, _) in enumerate(rows)],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.page_texts(table).collect()} == {n: r[2] for n, r in enumerate(rows)}


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 40)
    monkeypatch.setattr(embeddings, "BLOCK", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 6))
    rows = [(i, (centres[i % 30] + rng.normal(size=6) * 0.12).astype(np.float32).tolist(), i % 2) for i in range(400)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(20)]
    odd = [(2000, None, 1), (2001, [0.0] * 6, 1), (2002, [float("nan")] * 6, 1), (2003, rows[3][1], None),
           (2004, [None] * 6, 1), (2005, [], 1)]
    short = [(3001, [1.0, 2.0], 1), (3002, [2.0, 4.0], 1), (3003, [2.0, -4.0], 1), (3004, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(
        spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    np.fill_diagonal(linked, False)
    lowest = np.array([r[0] for r in rows])
    for _ in rows:
        lowest = np.minimum(lowest, np.where(linked, lowest[None], 10**6).min(1))
    assert [found[r[0]].n_links for r in rows] == linked.sum(1).tolist()
    assert [found[r[0]].component_id for r in rows] == lowest.tolist()
    assert all((found[r[0]].n_links, found[r[0]].component_id, found[r[0]].kept) == (0, r[0], True) for r in odd)
    # Vectors of another length link among themselves.
    assert [(found[i].n_links, found[i].component_id) for i in (3001, 3002, 3003, 3004)] == [
        (1, 3001), (1, 3001), (0, 3003), (0, 3004)]


def test_pipeline_stages_pass_on_documents(spark, sf001):
    docs = corpus_pipeline.documents(spark, sf001)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.5 * before < docs.count() < before
        before = docs.count()


def test_texts_that_share_a_doc_id_are_no_copies(spark):
    texts = [(1, prose(21, 60)), (1, prose(22, 60)), (1, prose(21, 60)), (2, prose(22, 60)), (0, prose(23, 60)),
             (3, prose(21, 60)), (None, prose(21, 60))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [texts[0], texts[1], texts[4], texts[6]], key=str)
