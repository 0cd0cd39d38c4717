"""Tests for HTML template detection on synthetic sites with known article text."""

import html
import random
import re

import pyarrow as pa
import pytest

from nightledger.llm.html_extraction import extract_main_text
from nightledger.llm.html_tokens import Page
from nightledger.llm.queries import page_texts
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import sort_rows, read_records, collect_sorted


def _run_extraction(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pages_df = with_clashing_columns(spark.createDataFrame(table).repartition(3))
    return collect_sorted(extract_main_text(pages_df))


def _render_paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


def _render_semantic_page(draw, title, body):
    return (
        f"<html><head><title>{title}</title></head><body><header><h1>Site</h1></header>"
        f"<nav><a href='/'>{generate_text(draw, 2)}</a></nav><div class='has-sidebar'><article>"
        f"<header><h1>{title}</h1></header><div>{_render_paragraphs(body[:1])}"
        f"<div class='adSlot'>{generate_text(draw, 9)}</div>{_render_paragraphs(body[1:])}</div>"
        f"<section id='comments'>{_render_paragraphs([generate_text(draw, 300)])}</section></article>"
        f"<aside>{generate_text(draw, 40)}</aside></div><form>Search<input></form><footer>Legal</footer>"
    )


def _render_non_semantic_page(draw, title, body):
    """Render a page without semantic markup, so boilerplate is only detectable by comparing pages."""
    comments = "".join(
        f"<div class=e><div class=f>{generate_text(draw, 1)}</div><p>{generate_text(draw, 60)}</p></div>"
        for _ in range(draw.randrange(2, 6))
    )
    return (
        f"<div class=a>{'We value your privacy. ' * 80}</div><div class=b><h1>{title}</h1></div>"
        f"<div class=c>{_render_paragraphs(body)}<p>Follow us for more.</p></div>"
        f"<div class=d>{comments}</div><div class=g>{generate_text(draw, 12)}</div>"
    )


def test_extracts_articles_without_boilerplate(spark, many_partitions):
    rng, rows, expected = random.Random(12), [], []
    sites = [
        ("a", _render_semantic_page, 40),
        ("b", _render_non_semantic_page, 15),
        ("c", _render_semantic_page, 1),
    ]
    for host, render_page, num_pages in sites:
        for page_index in range(num_pages):
            # The last article on the non-semantic site is shorter than the adjacent teaser.
            body = [generate_text(rng, 40) for _ in range(rng.randrange(8, 11))]
            body = (
                ["Brief."]
                if render_page is _render_non_semantic_page and page_index == 14
                else body
            )
            body += ["A line that many articles quote."] * (page_index % 3 == 0)
            title = generate_text(rng, 4)
            url = f"https://{host}.example.org:80/{page_index}?x=1"
            expected.append((len(rows), url, "\n".join([title, *body])))
            rows.append((len(rows), url, render_page(rng, title, body)))
    assert _run_extraction(spark, rows) == expected


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(random.Random(n), 30) for n in range(3000)]
    cases = [
        (1, "http://a.example.org/", None, ""),
        (2, None, "", ""),
        (None, "not a url", "bare &amp; plain", "bare & plain"),
        (4, "", "<nav>Only a menu</nav>", ""),
        (5, "http://deep.example.org/", "<div>" * 5000 + "deep", "deep"),
        (
            6,
            "http://long.example.org/",
            _render_paragraphs(paragraphs),
            "\n".join(paragraphs),
        ),
        *[
            (
                7,
                "http://copies.example.org/",
                "<nav>Menu</nav><div><p>Same</div>",
                "Same",
            )
        ]
        * 5,
    ]
    extracted = _run_extraction(spark, [case[:3] for case in cases])
    assert extracted == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert _run_extraction(spark, []) == []


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a<b>b</b>\n\t c&nbsp;&#233;&lt;p&gt;<br>d<P>e", ["ab c é<p>", "d", "e"]),
        ('<script>x="</p>"</script><!-- <p>no --><style>p{}</style>1 < 2', ["1 < 2"]),
        ('<p title="a > b">x<button><i>no</i></button>y', ["xy"]),
        ('x<span hidden=""><span>no</span>no</span>y', ["xy"]),
        ("<ul><li>a<li>b</ul></div><table><tr><td>c<td>d", ["a", "b", "c", "d"]),
        ("kept<script>never closed", ["kept"]),
        ('kept<a href="cut off', ["kept"]),
    ],
)
def test_parses_malformed_markup_into_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_sample_page_text_matches_article_elements(spark, sample_tables):
    expected = []
    for page in read_records(sample_tables, "pages"):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(page_texts(spark, sample_tables)) == sort_rows(expected)
