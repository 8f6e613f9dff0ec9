"""Tests for the minimum cut against exhaustive search, and for extraction from synthetic pages."""

import random
from itertools import product

import pytest

from tableferry.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
)
from tableferry.llm.min_cut import find_source_side
from tests.llm.texts import collect_column, create_documents_df, prose
from tests.support.tables import to_sorted_tuples

_RNG = random.Random(1)
ONE, TWO, REMARK = (prose(_RNG, 60) + "." for _ in range(3))
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
BODY_HTML = (
    f"<h1>Title</h1><p>{ONE}<p>Short.</p><p><a href='/x'>A link</a></p><p>{TWO}</p>"
)
ARTICLE_TEXT = f"Title\n{ONE}\nShort.\nA link\n{TWO}"

PAGES = {
    "semantic": (
        f"<title>Site</title><script>x = '</p><p>no'</script><style>p {{}}</style><header>{REMARK}"
        f"</header><nav><ul>{MENU_HTML}</ul></nav><main><article>{BODY_HTML}<aside>{REMARK}</aside><form>"
        f"<label>Your name</label><input><button>Send</button></form></article><section "
        f'id="comments"><article><p>{REMARK * 9}</p></article></section></main><footer>{REMARK}',
        ARTICLE_TEXT,
    ),
    "class names": (
        f'<body class="sidebar-left"><div class="page has-sidebar"><div id="cookieNotice">{REMARK}'
        f'</div><div class="post-body"><p>{ONE}</p><div class="ad-slot">{REMARK}</div><p>{TWO}</p>'
        f'</div><div class="sidebar"><div class="content"><p>{REMARK}</div></div></div>',
        f"{ONE}\n{TWO}",
    ),
    "no telling markup": (
        f"<div><ul>{MENU_HTML}</ul></div><div><div>{BODY_HTML}</div><div><p>Buy one now.</p><ul>{MENU_HTML}</ul>"
        "</div></div><div>All rights reserved.</div>",
        ARTICLE_TEXT,
    ),
    "unmarked notice and comments": (
        f"<div><p>{REMARK[:150]}.</p></div><div>{BODY_HTML}</div><div>"
        f"{f'<div><b>Ann</b><p>{REMARK}</p></div>' * 4}</div>",
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{MENU_HTML}</ul><p>Buy one now."
        f"<td>{ONE}<br>Short.<br>{TWO}<tr><td>Imprint</table>",
        f"{ONE}\nShort.\n{TWO}",
    ),
    "wrapped in a form": (
        f"<form><nav>{MENU_HTML}</nav><div>{BODY_HTML}</div></form>",
        ARTICLE_TEXT,
    ),
    "title in a header": (
        f"<article><header><h1>Title</h1></header><p>{ONE}",
        f"Title\n{ONE}",
    ),
    "references and space": (
        "<article><p> a &amp;amp; <b>b</b>c\n\t&#x1F600;&nbsp;&lt;p&gt; <!-- no --> 1 < 2</p>"
        "<p hidden>no<p style='display: none'>no</p><ul><li>x<li>y</ul><![if x]></article>",
        "a &amp; bc 😀 <p> 1 < 2\nx\ny",
    ),
    "only furniture": (f"<nav>{MENU_HTML}</nav><footer>{REMARK}</footer>", ""),
    "very long": (
        f"<article>{'<div><p>A line.' * 30_000}",
        "\n".join(["A line."] * 30_000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_minimizes_cost_then_source_side_size(seed):
    rng = random.Random(seed)
    terminal_weights = [rng.randint(-6, 6) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randrange(5)) for _ in range(14)]

    def compute_cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if label != (weight > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(find_source_side(terminal_weights, edges)) == min(
        product([False, True], repeat=9), key=compute_cost
    )


@pytest.mark.parametrize("fitted_on", ["nothing", "these pages", "the sample"])
def test_extracts_main_text_across_layouts(spark, sample_dir, fitted_on):
    pages = create_documents_df(spark, [html for html, _ in PAGES.values()]).selectExpr(
        "*", "text AS html"
    )
    training_sets = {
        "nothing": pages.limit(0),
        "these pages": pages,
        "the sample": spark.read.parquet(f"{sample_dir}/pages.parquet"),
    }
    classifier = fit_block_classifier(training_sets[fitted_on])
    assert (classifier == BlockClassifier()) == (fitted_on == "nothing")
    texts = dict(
        zip(PAGES, collect_column(extract_main_text(pages, classifier), "text"))
    )
    assert {
        name: text[:2000] for name, text in texts.items() if text != PAGES[name][1]
    } == {}


def test_handles_malformed_html_and_plain_text(spark, odd_docs, odd_rows):
    rng = random.Random(2)
    fragments = '< > </ <! <![ <? <!-- --> & &# &#xD800; ; = "'.split()
    fragments += "p div a script svg td li article x".split()
    malformed_df = create_documents_df(
        spark, ["".join(rng.choices([*fragments, " "], k=60)) for _ in range(500)]
    )
    pages = odd_docs.unionByName(malformed_df, allowMissingColumns=True).selectExpr(
        "*", "text AS html"
    )
    texts = to_sorted_tuples(extract_main_text(pages).select("text"))
    assert len(texts) == len(odd_rows) + 500 and (None,) not in texts
