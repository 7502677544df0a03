import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import queries
from keelwatch.llm.main_text import extract_main_text, main_text
from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support import index_by_key, records, read_table_records

ONE, TWO, THREE, NOISE = (generate_text(seed, 40) for seed in range(4))
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><h2>Part</h2><p>{TWO}</p><p>No.</p>"
EXPECTED_BLOCKS = ["Title", ONE, "Yes.", "Part", TWO, "No."]
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENTS = f"<div><b>ann</b><p>{NOISE}</p></div>" * 5

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}<footer>{NOISE}</footer></article>
        <section id="comments"><article><p>{NOISE * 40}</p></article></section></main><aside>{NOISE}</aside>""",
    "classes": f"""<div class="cookie-notice">{NOISE}</div><div class="page has-sidebar"><div id=content>{ARTICLE}</div>
        <div class="rightSidebar"><p>{NOISE * 9}</div></div><div class='user_comments'>{COMMENTS}</div>""",
    "unnamed boxes": f"""<div>{MENU}</div><div>Sale ends today</div><div>{ARTICLE}</div><div>{COMMENTS}</div>
        <div>{NOISE}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>{NOISE}<p>Buy<tr><td colspan=3>All rights reserved</table>",
    "flat": f"{MENU}{ARTICLE}{MENU}<p>All rights reserved</p>",
    "form around the page": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div><select><option>{NOISE}</select></form>",
    "unclosed menu": f"<nav>{MENU}<article>{ARTICLE}</article><div>{NOISE}</div>",
    "teasers": f"<article><h3>Other</h3><p>{NOISE * 3}</p></article><article>{ARTICLE}</article>",
    "hidden": f'<div hidden>{NOISE}</div><div>{ARTICLE}<p style="display: none">{NOISE}</p><button>Like</button></div>',
    "notices beside the paragraphs": f"<div><div>{MENU}</div><div>Sale</div>{ARTICLE}<div>Since 1990</div></div>",
    "divided article": f"""<div class="post-header"><h1>Title</h1><p>By ann</div><div class="text"><p>{ONE}<p>Yes.</div>
        <div><p>Sale<p>{NOISE}</div><div class="text"><h2>Part</h2><p>{TWO}<p>No.<span class="ad">Buy</span></div>""",
    "row of links": f"<article>{ARTICLE}<p>{' | '.join(['<a href=x>Share here</a>'] * 3)}</article>",
    "article in a named wrapper": f'<div class="post-page"><div>Sale</div><article>{ARTICLE}</article>{COMMENTS}</div>',
}
FRAGMENTS = [*re.findall(r"<[^>]*>", " ".join(LAYOUTS.values())), *"<>&\"' ab"]


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_from_each_layout(page):
    assert (
        main_text(
            f"<html><head><title>{NOISE}</title></head><body>{page}</body></html>"
        ).split("\n\n")
        == EXPECTED_BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f'<div><p>{ONE}</p><div class="ad">{NOISE}</div>{MENU}<p>End.</p></div>',
            [ONE, "End."],
        ),
        (
            f"<div><div>{ONE}</div><div><p>Hm.</p></div><div>{TWO}</div></div>",
            [ONE, "Hm.", TWO],
        ),
        (
            f"<div><p>{ONE}<p>{TWO}</div><div>Sale</div><div><p>{THREE}<p>{ONE}</div>",
            [ONE, TWO, THREE, ONE],
        ),
        (
            f"<div>Sale</div><div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div></div>",
            ["Title", ONE, TWO],
        ),
        (
            f"<article><header><h1>Title</h1><p>By ann</p></header><p>{ONE}</article>",
            ["Title", ONE],
        ),
        (
            f"<article><p>{ONE}<p><a href=x>Source</a><p>a<p><a href=x>More</a></article>",
            [ONE, "Source", "a", "More"],
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre> e\n f</pre></article>",
            [*"abcd", "e f"],
        ),
        (
            "<p> a&nbsp;\n b<b>c</b> &lt;i&gt; &amp;amp; &#233;&#xE9; 1 < 2 <3</p>",
            ["a bc <i> &amp; éé 1 < 2 <3"],
        ),
        ("a<br>b<BR/> <br>c", ["a b", "c"]),
        (
            '<p title="a>b">c<!-- <p>d --><script>"</p>e"</script><STYLE>f</style ><svg><text>g</text></svg>h',
            ["ch"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        (f"<nav>{MENU}</nav><footer>{NOISE}</footer>", [""]),
    ],
    ids=range(12),
)
def test_extracts_expected_blocks(page, blocks):
    assert main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize(
    "body",
    [
        "<div class=content>{0}{0}</div>",
        "<div class=content>{0}{1}{0}</div>",
        "<div><div>{0}{0}</div></div>",
    ],
    ids=["sibling", "interrupted", "wrapped"],
)
def test_extracts_lead_and_body_from_adjacent_containers(body):
    body = body.format(f"<p>{TWO}</p><p>{THREE}</p>" * 2, MENU)
    page = (
        f"<div class=lead><h1>Title</h1><p>{ONE}</p></div>{body}<div>{COMMENTS}</div>"
    )
    assert main_text(page).split("\n\n") == ["Title", ONE, *[TWO, THREE] * 4]


def test_larger_window_includes_longer_gap_between_paragraphs():
    page = f"<p>{ONE}</p>{MENU}<p>{TWO}</p>"
    assert "Section 3" not in main_text(page) and "Section 3" in main_text(
        page, window=7
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40), st.integers(1, 4))
def test_random_markup_yields_whitespace_normalized_blocks(fragments, window):
    text = main_text("".join(fragments), window)
    assert all(
        block == " ".join(block.split()) and (block or not text)
        for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>a", "<b>", "<", '<a b="', "<!--", "</i>", "<p><b>x", "&#" + "9" * 50, "9"],
)
def test_pathological_html_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    main_text("<i>&#" + unit * 40_000)
    assert time.process_time() - start_time < 5


def test_returns_one_row_per_input_row(spark):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀"),
        (3, "u", f"<p>{long_text}"),
        (2, "u", ""),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )
    actual = sorted(
        (tuple(row.values()) for row in records(extract_main_text(pages_df))), key=str
    )
    assert actual == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (2, "u", "", 0),
        (3, "u", long_text, len(long_text)),
        (None, "u", "😀", 1),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_query_extracts_sample_articles(spark, dirty):
    actual = index_by_key(queries.page_texts(spark, dirty), "page_id")
    for page in read_table_records(dirty, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert actual[page["page_id"]]["text"] == "\n\n".join(filter(None, blocks))
