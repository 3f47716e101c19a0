"""Test HTML parsing, exact inference, and content extraction on layouts unseen in training."""

import random
from itertools import product

import numpy as np
import pytest

from tallywatch.llm.html.dom import parse_page
from tallywatch.llm.html.extraction import extract_main_text, train_content_model
from tallywatch.llm.html.labels import bootstrap_labels
from tallywatch.llm.html.layouts import SyntheticPageBuilder
from tallywatch.llm.html.tree_model import Forest, sum_product
from tests.llm.corpus import make_documents_df
from tests.support import make_dataframe, values

PAGES = "page_id long, url string, html string"
LABELLED = "html string, main_blocks array<string>"

# The article, page layouts and reader comments are synthetic test data.
TITLE = "Harbour bridge reopens"
FIRST_PARAGRAPH = (
    "The harbour bridge opened again on Monday, after nine months of repairs to its deck. "
    * 3
)
SECOND_PARAGRAPH = "Tolls stay as they are."
THIRD_PARAGRAPH = (
    "Engineers replaced the cables & bearings, and widened the lane for cyclists. " * 2
)
ARTICLE = [TITLE, FIRST_PARAGRAPH.strip(), SECOND_PARAGRAPH, THIRD_PARAGRAPH.strip()]
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH.replace('&', '&amp;')}</p>"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul>'
READER_COMMENT = (
    "I cross that bridge every day and I cannot say that I am pleased with the result. "
    * 8
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{MENU}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<footer>Filed under transport</footer></article>
        <section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>All rights reserved.</footer>""",
    "class names": f"""<div class="cookieBar">We use cookies to run this site.</div>
        <div id="page" class="with-sidebar"><div class="topnav">{MENU}</div><div class="post">
        <h1>{TITLE}</h1><div class="advert">Cheap flights to anywhere, this week only.</div>{BODY}
        </div><div class="user-comments"><div><p>{READER_COMMENT}</p></div></div></div>""",
    "no telling names": f"""<div class="a1">{MENU}</div><div class="b2">Sale ends on Sunday.</div>
        <div class="c3"><h1>{TITLE}</h1>{BODY}</div><div class="d4"><h3>2 responses</h3>
        <div><div>Kim</div><p>{READER_COMMENT}</p></div><div><div>Lee</div><p>Agreed.</p></div></div>
        <div class="e5">Copyright The Gazette. All rights reserved.</div>""",
    "table": f"""<table><tr><td>{MENU}<td><h2>{TITLE}</h2>{BODY}
        <tr><td>Copyright The Gazette</table>""",
    "all in a form": f"""<form id="f"><div>{MENU}</div><div><h1>{TITLE}</h1><div>{BODY}</div></div>
        <div class="footer">Copyright The Gazette</div></form>""",
    "inserts": f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<aside>Read also our guide to ferries.</aside>
        <p>{SECOND_PARAGRAPH}<form><p>Get our newsletter.</p><button>Go</button></form><p>{THIRD_PARAGRAPH}
        <div><a href="/s">Share</a> <a href="/p">Print</a></div>""",
    "line breaks": f"""<div>{MENU}</div><div>Sale ends on Sunday.</div>
        <div>{TITLE}<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>{THIRD_PARAGRAPH}</div><div>Copyright</div>""",
    "inline adverts": f"""<article><h1>{TITLE}</h1><span class="ad">Sale ends on Sunday.</span>
        {BODY}<ins class="sponsored">Cheap flights to anywhere.</ins></article>""",
    "nested inline advert": f"""<article><h1>{TITLE}</h1>{BODY}
        <span class="sponsored"><span>Advert</span> Cheap flights to anywhere.</span></article>""",
    "flat": f"<nav>{MENU}</nav><h1>{TITLE}</h1>{BODY}<footer>Copyright The Gazette</footer>",
}


def extract_text_blocks(html: str) -> list[str]:
    return [node.text for node in parse_page(html) if node.text]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a<b>b</b> \n c<br>d&nbsp;&lt;&#233;&amp;amp;<p>e",
            ["ab c d <é&amp;", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<p>a<span hidden><span>b</span>c</span>d<div style='display: none'>e</div>",
            ["ad"],
        ),
        ("<div>a<div>b</div>c</div></div></body>d", ["a", "b", "c", "d"]),
        ("<p>a <svg><path/><text>b</text></svg>c 1 < 2", ["a c 1 < 2"]),
        ("<p hidden>a<p>b<![odd]>", ["b"]),
        ("<span class=ad><span>a<span hidden>x</span></span> b</span>c", ["a b", "c"]),
        ("<div><span class=ad><span>a</div><span class=ad>b</span>c", ["a", "b", "c"]),
        ("<P title='1 > 0'>a<script src=x />b<!-- never closed <p>c", ["ab"]),
        pytest.param("&#" + "9" * 5_000 + "<a " * 50_000, ["\ufffd"], id="hostile"),
    ],
)
def test_extracts_visible_text_blocks(html, expected):
    assert extract_text_blocks(html) == expected


def test_table_parses_identically_with_or_without_tbody():
    def parse_table(rows_html: str) -> list[tuple]:
        page = (
            f"<table><tbody id=page><tr><td><table>{rows_html}</table>b</tbody></table>"
        )
        return [(node.tag, node.parent, node.text) for node in parse_page(page)]

    assert parse_table("<tbody><tr><td>a</tbody>") == parse_table("<tr><td>a")


def test_sum_product_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = [-1, 0, 0, 1, 1, 3, -1, 6, -1]
    edge_types = [0, 0, 1, 0, 1, 1, 0, 1, 0]
    scores = rng.normal(size=9) * 2
    potentials = rng.normal(size=(2, 2, 2)) * 2
    total_weight = 0.0
    content_weights = np.zeros(9)
    pair_counts = np.zeros((2, 2, 2))
    for labels in product((0, 1), repeat=9):
        edge_counts = np.zeros((2, 2, 2))
        for child, parent in enumerate(parents):
            edge_counts[edge_types[child], labels[parent], labels[child]] += parent >= 0
        weight = np.exp(scores @ labels + (edge_counts * potentials).sum())
        total_weight = total_weight + weight
        content_weights = content_weights + weight * np.array(labels)
        pair_counts += weight * edge_counts
    beliefs = sum_product(Forest(parents, edge_types), scores, potentials)
    assert beliefs.content == pytest.approx(content_weights / total_weight)
    assert beliefs.pair_counts == pytest.approx(pair_counts / total_weight)
    assert beliefs.log_partition == pytest.approx(np.log(total_weight))


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(bootstrap_labels(make_documents_df(spark, [], PAGES)))


def extract_main_blocks(model, html: str) -> list[str]:
    nodes = parse_page(html)
    (probabilities,) = model.marginals([nodes])
    return [
        node.text
        for node, probability in zip(nodes, probabilities)
        if node.text and probability > 0.5
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_main_blocks(model, LAYOUTS[layout]) == ARTICLE


def test_precision_and_recall_on_held_out_pages(model):
    correct_chars = extracted_chars = expected_chars = 0
    for seed in range(300):
        html, expected = SyntheticPageBuilder(random.Random(seed)).page()
        blocks = extract_main_blocks(model, html)
        correct_chars += sum(map(len, set(blocks) & set(expected)))
        extracted_chars = extracted_chars + sum(map(len, blocks))
        expected_chars = expected_chars + sum(map(len, expected))
    assert (
        correct_chars / extracted_chars > 0.96 and correct_chars / expected_chars > 0.96
    )


def test_handles_edge_case_pages(spark, model):
    long_html = f"<article><h1>{TITLE}</h1>{BODY * 2_000}</article>"
    nested_html = "<div>" * 3_000 + LAYOUTS["flat"] + "</span>" * 3_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p><"),
        (4, "u", long_html),
        (5, "u", nested_html),
    ]
    rows += [(None, "u", FIRST_PARAGRAPH)] * 2
    extracted_df = extract_main_text(make_documents_df(spark, rows, PAGES), model)
    actual = values(
        extracted_df.filter("page_id IS DISTINCT FROM 3"), "page_id", "blocks"
    )
    assert actual[:4] == [(None, ARTICLE[1:2]), (None, ARTICLE[1:2]), (1, []), (2, [])]
    assert actual[4:] == [(4, [TITLE, *ARTICLE[1:] * 2_000]), (5, ARTICLE)]
    assert extract_main_text(make_documents_df(spark, [], PAGES), model).count() == 0


def test_model_learns_main_content_from_manual_labels(spark):
    def make_page(step: int) -> str:
        return f"<div class='recipe'>step {step}</div><article>{BODY}</article>"

    rows = [(make_page(step), [f"step  {step}"]) for step in range(10)] + [
        (None, []),
        ("", None),
    ]
    assert extract_main_blocks(
        train_content_model(make_dataframe(spark, LABELLED, rows)), make_page(77)
    ) == ["step 77"]
    with pytest.raises(ValueError, match="no labelled page"):
        train_content_model(make_dataframe(spark, LABELLED, []))
