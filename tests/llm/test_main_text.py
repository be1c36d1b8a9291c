"""Tests for main text extraction. All pages here are synthetic."""

import html
import re
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import sites
from tests.llm.corpora import stored
from tests.support import data_dir, make_df, collect_sorted_rows
from tidings.llm import queries
from tidings.llm.main_text import dom, extraction, layouts
from tidings.llm.main_text.tree_field import Forest, FeaturizedForest, TreeField

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after nine weeks of repairs to the outer wall, the council said. "
    * 2
)
SECOND = "Ferries will run to the summer timetable from May, and fares are to stay as they are for a year."
READER_COMMENT = (
    "I have taken that ferry every day for twenty years and never once seen it leave on time. "
    * 4
)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Weather")
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Fares</h2><p>{SECOND}</p><p>Yes.</p>"
ARTICLE = "\n".join(
    ["Harbour reopens", FIRST_PARAGRAPH.strip(), "Fares", SECOND, "Yes."]
)

PAGES = {
    "semantic tags": f"""<header><h1>Coast Courier</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>Harbour reopens</h1></header>{BODY}<footer>Filed under transport</footer></article>
        <section id=comments><article><p>{READER_COMMENT}</article></section></main>
        <aside><p>{READER_COMMENT}</aside><footer>Coast Courier, all week</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieBanner">We value your privacy.</div>
        <div id=top-menu><ul>{LINKS}</ul></div><div class="post"><h1>Harbour reopens</h1>
        <div class="entry-content">{
            BODY
        }<div class="ad-slot">Boats for hire, all summer long.</div></div></div>
        <div class="comment-list">{f'<div class="text"><p>{READER_COMMENT}</div>' * 40}</div>""",
    "bare containers": f"""<div><ul>{LINKS}</ul></div><div><div><h1>Harbour reopens</h1>{BODY}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div></div><div>&copy; Coast Courier</div>""",
    "a table inside a form": f"""<form><table><tr><td><ul>{LINKS}</ul><td><h1>Harbour reopens</h1>{BODY}
        <tr><td class=footer>Printed on the coast</table></form>""",
    "a form inside the article": f"""<article><h1>Harbour reopens</h1>{BODY}
        <form><p>Get the morning letter.</p><label>Name</label><input><button>Send</button></form>
        </article>""",
}

BLOCK_CASES = {
    "a<b>b</b> \n c<br>d<p>e&amp;lt;&nbsp;&#x1F680;<p>f</div>g": [
        "ab c",
        "d",
        "e&lt; 🚀",
        "f",
        "g",
    ],
    '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p a=">">1 < 2': [
        "1 < 2"
    ],
    "<p>a<span hidden>b</span><svg><text>c</text></svg>d<div style='display: none'><p>e</div>f": [
        "ad",
        "f",
    ],
    "a<svg><svg/><svg>b</svg>c</svg>d<script><script></script>e": ["ade"],
    "<x-a>a <x-a>b</x-a> c</x-a><x-b>d</x-b><h2><x-c>e</x-c> f</h2>": [
        "a b c",
        "d",
        "e f",
    ],
    "<svg/>a<button>b<script>c": ["ab"],
    "<p>&#" + "9" * 5000 + ";<a href='": ["�"],
}


@pytest.fixture(scope="module")
def model(spark):
    return extraction.train(layouts.generate_synthetic_pages(spark))


def test_marginals_and_gradients_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5])
    kinds = np.array([0, 0, 1, 1, 1, 0])
    trees = FeaturizedForest(
        Forest(parents, np.array([0, 1, 2, 2, 1, 0])), kinds, rng.normal(size=(6, 4))
    )
    crf = TreeField(rng.normal(size=(2, 4, 3)), rng.normal(size=(2, 3, 3)))
    labellings = np.array(list(product(range(3), repeat=6)))

    def compute_probs():
        unary = sum(
            (trees.features[n] @ crf.weights[kinds[n]])[labellings[:, n]]
            for n in range(6)
        )
        pairwise = sum(
            crf.links[kinds[n], labellings[:, parents[n]], labellings[:, n]]
            for n in range(1, 5)
        )
        return np.exp(unary + pairwise) / np.exp(unary + pairwise).sum()

    assert np.allclose(
        crf.marginals(trees)[0],
        [np.bincount(states, compute_probs()) for states in labellings.T],
    )
    for params, gradient in zip(
        (crf.weights, crf.links), crf.gradients(trees, labellings[100])
    ):
        for idx in np.ndindex(params.shape):
            prob_before = compute_probs()[100]
            params[idx] += 1e-7
            assert np.log(prob_before / compute_probs()[100]) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-4
            )


@pytest.mark.parametrize("page", BLOCK_CASES, ids=range(len(BLOCK_CASES)))
def test_parses_visible_text_into_blocks(page):
    assert [node.text for node in dom.parse(page) if node.text] == BLOCK_CASES[page]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(model, layout):
    assert extraction.extract_text_batch([PAGES[layout]], model) == [ARTICLE]


@pytest.mark.parametrize("site", sites.SITES)
def test_extracts_same_article_from_every_site_layout(model, site):
    assert extraction.extract_text_batch([sites.SITES[site]], model) == [
        sites.EXPECTED_MAIN_TEXT
    ]


def test_wrapper_divs_do_not_change_parsed_tree():
    wrapped = BODY.replace("<p>", "<div><div class=x1><p>").replace(
        "</p>", "</p></div></div>"
    )
    assert dom.parse(f"<div><article>{wrapped}</article></div>") == dom.parse(
        f"<article>{BODY}</article>"
    )


def test_block_precision_and_recall_are_high_on_unseen_layouts(model):
    pages, expected_texts = zip(
        *(layouts.generate_page(f"unseen {i}") for i in range(400))
    )
    actual, expected = (
        {(i, line) for i, text in enumerate(texts) for line in text.splitlines()}
        for texts in (extraction.extract_text_batch(pages, model), expected_texts)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_training_labels_determine_extracted_text(spark):
    labelled = [
        (f"<article>a{n}</article><aside>b{n}</aside>", f"b{n}") for n in range(5)
    ] + [(None, "x")]
    aside_model = extraction.train(make_df(spark, labelled, "html string, text string"))
    assert extraction.extract_text_batch(
        ["<article>c1</article><aside>d1</aside>"], aside_model
    ) == ["d1"]
    with pytest.raises(ValueError, match="no labelled pages"):
        extraction.train(make_df(spark, labelled[-1:], "html string, text string"))


def test_handles_pathological_html_within_time_limit(model):
    payloads = [
        "<div>" * 10_000,
        "<a b='" * 50_000,
        "<!--" * 50_000,
        "<svg>" * 50_000,
        "<i><div></i>" * 5000,
    ]
    start_time = time.monotonic()
    texts = extraction.extract_text_batch(
        [f"<article><p>{SECOND}</article>{payload}x" for payload in payloads], model
    )
    assert (
        all(text.startswith(SECOND) for text in texts)
        and time.monotonic() - start_time < 30
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    page = PAGES["semantic tags"]
    long_page = f"<article>{f'<p>{SECOND}' * 20_000}<p>The end.</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, "<html><nav>Home</nav>"),
        (4, page),
        (4, page),
        (None, page),
        (5, long_page),
    ]
    pages = make_df(spark, rows, "page_id int, html string").withColumns(
        {"text": F.lit(1), "kept": F.lit("own")}
    )
    texts = ["", "", "", ARTICLE, ARTICLE, "\n".join([*[SECOND] * 20_000, "The end."])]
    assert collect_sorted_rows(
        extraction.extract_main_text(pages, model), "page_id", "text", "kept"
    ) == [
        (page_id, text, "own")
        for page_id, text in zip((None, 1, 2, 3, 4, 4, 5), [ARTICLE, *texts])
    ]
    assert extraction.extract_main_text(pages.limit(0), model).isEmpty()


def test_extracts_articles_from_shared_dataset(spark):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    assert collect_sorted_rows(
        queries.page_main_texts(spark, data_dir("sf0.01"))
    ) == sorted(map(build_expected_row, stored("sf0.01", "pages")))
