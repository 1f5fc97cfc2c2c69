"""Tests for article extraction, using synthetic pages with known article text."""

import html
import math
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millage.llm.html_tree import TEXT, parse_page
from millage.llm.main_text import extract_main_text, extract_article, measure
from millage.llm.queries import page_articles
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import frame, in_order, physical_plan, rows

ARTICLE_TEXT = " ".join(generate_text(0, 60).split())

# The layouts wrap the article in similar boilerplate, with progressively fewer semantic hints.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{notice}</p></header><nav>{menu}</nav><main><article><header>{title}</header>
        {first}<aside>{advert}</aside>{rest}<footer>{notice}</footer></article><section id=comments>{comments}</section>
        </main><aside>{teasers}</aside><form><p>{notice}<input name=q><button>Go</button></form><footer>{notice}""",
    "classes": """<div class="page has-sidebar"><div id=siteHeader>{menu}</div><div class=cookie-bar>{notice}</div>
        <div class=post>{title}<div class=text>{first}</div><div class=ad_slot>{advert}</div><div class=text>{rest}
        </div></div><ol class=comment-list>{comments}</ol><div id=sidebar>{teasers}<p>{notice}</div></div>""",
    "form": "<form id=all><div role=navigation>{menu}</div><div>{title}{first}{rest}</div><div>{teasers}</div></form>",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{teasers}<td>{title}{first}{rest}
        <tr><td colspan=2>{notice} {menu}</table>""",
    "unnamed": """<div>{menu}</div><div>{notice} <a href=/ok>Accept</a></div><div><div>{title}{first}
        <div>{menu}</div>{rest}</div><div>{teasers}</div></div><div>{comments}</div><div>{notice} {menu}</div>""",
}


def build_page(layout, seed):
    rng = Random(seed)

    def generate_line(min_words, max_words):
        return " ".join(
            generate_text(rng.random(), rng.randint(min_words, max_words)).split()
        )

    def render_paragraph(text):
        words = html.escape(text).split(" ")
        index = rng.randrange(len(words))
        markup = rng.choice(
            ("{}", "<b>{}</b>", "<a href='/a>b'>{}</a>", "<!-- x -->{}\n")
        )
        words[index] = markup.format(words[index])
        return "<p>" + " ".join(words) + rng.choice(("</p>", ""))

    title = generate_line(3, 8)
    blocks = [
        generate_line(*rng.choice(((4, 8), (40, 90), (40, 90))))
        + rng.choice(("", " <&>"))
        for _ in range(9)
    ]
    blocks = [generate_line(40, 90), *blocks[: rng.randint(2, 9)]]
    comment_template = (
        "<div><a href=/u>{}</a> <span>today</span><p>{}</p><a href=#r>Reply</a></div>"
    )
    page = LAYOUTS[layout].format(
        title=f"<h1>{title}</h1>",
        first="".join(map(render_paragraph, blocks[:2])),
        rest="".join(map(render_paragraph, blocks[2:])),
        menu="<ul>"
        + "".join(f"<li><a href=/{n}/>{generate_line(1, 2)}</a>" for n in range(8))
        + "</ul>",
        teasers="".join(
            f"<div><a href=/t>{generate_line(5, 9)}</a> <i>{generate_line(1, 2)}</i></div>"
            for _ in range(5)
        ),
        comments="".join(
            comment_template.format(generate_line(1, 2), generate_line(5, 50))
            for _ in range(rng.randrange(7))
        ),
        notice=generate_line(8, 20),
        advert=generate_line(8, 20),
    )
    return (
        f"<!DOCTYPE html><title>{title}</title><script>a = '<p>' + b</script><body>{page}",
        [title, *blocks],
    )


def pages(spark, records):
    return with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", records)
    )


@pytest.mark.parametrize("layout", ["semantic", "classes", "form", "table"])
def test_extracts_exact_article_text(layout):
    for seed in range(100):
        page, blocks = build_page(layout, seed)
        assert extract_article(page).split("\n") == blocks


def test_text_density_finds_article_without_semantic_hints():
    article_chars = extracted_chars = 0
    for seed in range(200):
        page, blocks = build_page("unnamed", seed)
        extracted = extract_article(page).split("\n")
        assert [block for block in extracted if block in blocks] == blocks
        article_chars = article_chars + sum(map(len, blocks))
        extracted_chars = extracted_chars + sum(map(len, extracted))
    assert article_chars > 0.97 * extracted_chars


@pytest.mark.parametrize(
    "clutter",
    [
        "<div>"
        + f"<div><a href=/u>Ann</a> <i>now</i><p>{ARTICLE_TEXT}</p><a href=#r>Antworten</a></div>"
        * 9
        + "</div>",
        "<ol>"
        + f"<li><b><a href=/u>Ann</a></b><div>{ARTICLE_TEXT}</div><p><a href=#l>Like</a> <a href=#r>Reply</a>"
        * 9,
        "<div><h3><span>9</span> Comments</h3>"
        + f"<div><h4>Ann</h4><p>{ARTICLE_TEXT}</div>" * 9
        + "</div>",
        "<h2>Readers’ comments</h2>" + f"<h3>Ann</h3>{ARTICLE_TEXT}" * 9,
        *(
            f"<div class={name}>" + f"<p>{ARTICLE_TEXT}" * 9
            for name in ("commentlist", "cookiebar", "sitefooter")
        ),
    ],
    ids=range(7),
)
def test_extracts_short_article_followed_by_long_boilerplate(clutter):
    assert extract_article(
        f"<div><h1>News</h1><p>It rained.<p>Then it stopped.</div>{clutter}"
    ) == ("News\nIt rained.\nThen it stopped.")


@pytest.mark.parametrize(
    "markup",
    [
        f"<p>{ARTICLE_TEXT}<h2>Comments</h2><p>{ARTICLE_TEXT}",
        f"<h4>12 comments</h4><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}",
        f"<p>{ARTICLE_TEXT}<h3>Leave a reply</h3><p>Be kind.<h2>Part two</h2><p>{ARTICLE_TEXT}",
        "<ul>" + f"<li><a href=/a>Study</a> {ARTICLE_TEXT} <a href=/s>source</a>" * 2,
        f"<section><h2><a href=#p>Part</a></h2><p>{ARTICLE_TEXT}</p><a href=#top>Back to top</a></section>"
        * 2,
        f"<div class=commentary>{ARTICLE_TEXT}</div><div class=address>{ARTICLE_TEXT}</div>",
    ],
    ids=range(6),
)
def test_preserves_article_sections_that_resemble_comments(markup):
    assert extract_article(f"<div><h1>News</h1>{markup}").count(ARTICLE_TEXT) == 2


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            f"<div role=main><h2>Use</h2><pre>run</pre><section><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</section></div>",
            ["Use", "run", ARTICLE_TEXT, ARTICLE_TEXT],
        ),
        (
            f"<div><h1>Law</h1><p>{ARTICLE_TEXT}<h2>Text</h2><ul><li>In full</ul><table><td>{f'<p>{ARTICLE_TEXT}' * 9}</table></div>",
            ["Law", ARTICLE_TEXT, "Text", "In full", *[ARTICLE_TEXT] * 9],
        ),
        (
            f"<div><h2>Steps</h2><ol>{'<li>Stir the pot.' * 90}</ol></div>",
            ["Steps", *["Stir the pot."] * 90],
        ),
        (
            "<div><h1>Book</h1><div class=part><h2>One</h2><p>Short.</div><div class=part><h2>Two</h2>"
            f"<div class=sub><h3>Long</h3><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div><div class=sub><h3>Last</h3>End.</div></div></div>",
            [
                "Book",
                "One",
                "Short.",
                "Two",
                "Long",
                ARTICLE_TEXT,
                ARTICLE_TEXT,
                "Last",
                "End.",
            ],
        ),
        (
            f"<div class=row><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div></div><div class=row>Open daily.</div>",
            [ARTICLE_TEXT, ARTICLE_TEXT],
        ),
    ],
    ids=[
        "a lead",
        "a long quotation",
        "little else than a list",
        "nested sections",
        "but no other row of a grid",
    ],
)
def test_includes_article_content_outside_densest_paragraphs(markup, blocks):
    assert (
        extract_article(
            f"{markup}<div>Volunteers keep up this site in their spare time.</div>"
        ).split("\n")
        == blocks
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_subtree_densities_and_sums_match_reference_formula(layout):
    nodes = parse_page(build_page(layout, 1)[0])
    node_metrics = measure(nodes)

    def get_path_to_root(index):
        return [index, *get_path_to_root(nodes[index].parent)] if index else [0]

    def compute_subtree_counts(root):
        subtree = [
            index for index in range(len(nodes)) if root in get_path_to_root(index)
        ]
        char_counts = {
            index: len(" ".join(nodes[index].text.split())) for index in subtree
        }
        link_indices = [
            index
            for index in subtree
            if any(nodes[ancestor].tag == "a" for ancestor in get_path_to_root(index))
        ]
        tags = [
            nodes[index].tag
            for index in subtree
            if index != root and nodes[index].tag != TEXT
        ]
        return (
            sum(char_counts.values()),
            sum(map(char_counts.get, link_indices)),
            max(1, len(tags)),
            max(1, tags.count("a")),
        )

    def compute_density(chars, link_chars, tags, link_tags):
        noise = (
            chars / max(1, chars - link_chars) * max(1, link_chars)
            + body_link_chars / body_chars * chars
        )
        inverse_link_ratio = chars / max(1, link_chars) * tags / link_tags
        return chars and chars / tags * math.log(inverse_link_ratio) / math.log(
            math.log(noise + math.e)
        )

    body_chars, body_link_chars, *_ = compute_subtree_counts(0)
    densities = [
        compute_density(*compute_subtree_counts(index)) for index in range(len(nodes))
    ]
    content_indices = [
        index for index in range(1, len(nodes)) if not node_metrics[index].aside
    ]
    density_sums = [
        sum(
            densities[child]
            for child in content_indices
            if nodes[child].parent == index
        )
        for index in range(len(nodes))
    ]
    assert [metrics.density for metrics in node_metrics] == pytest.approx(densities)
    assert [metrics.density_sum for metrics in node_metrics] == pytest.approx(
        density_sums
    )


def test_density_threshold_keeps_second_section_unless_container_is_tag_heavy():
    menu = "<a href=/>menu</a>" * 10
    section = f"<div><p>{ARTICLE_TEXT}</p></div>"
    page = f"<div>{menu}</div><div><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div></div><div>{section}{{}}</div>"
    assert extract_article(page.format("")).count(ARTICLE_TEXT) == 3
    assert extract_article(page.format("<img><i></i>" * 400)).count(ARTICLE_TEXT) == 2


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a&nbsp;\t<b>b</b>c &amp;lt; &#x1F3E0;&euro &#0; 1 < 2 &c",
            "a bc &lt; 🏠&euro \ufffd 1 < 2 &c",
        ),
        ("<p>a<br>b<br>\n<br/>c<hr>d", "a b\nc\nd"),
        ("<div>a<p>b</p>c</div><pre>d\n  e</pre>", "a\nb\nc\nd e"),
        (
            "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul><table><tr><th>f<td>g<tr><td>h</table>",
            "a\nb\nc\nd\ne\nf\ng\nh",
        ),
        ("<b><p>a</b>b</i></p></div></p><P>c<SCRIPT>'</p>'</Script >d", "ab\ncd"),
        (
            "<p>a<span hidden>x</span><span style='display: none'>y</span><svg><g/><text>z</text></svg>b",
            "ab",
        ),
        (
            "<h2 id=related-work>a</h2><pre><span class=comment>b</span></pre><p><a href=/>c</a>",
            "a\nb\nc",
        ),
        (
            "<p>same<p>same<p><b>open<br><p>last<!-- never closed",
            "same\nsame\nopen\nlast",
        ),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;<a href='cut off", "\ufffdA"),
    ],
    ids=range(9),
)
def test_handles_blocks_whitespace_entities_and_malformed_html(markup, text):
    assert (
        extract_article(f"<article><p>{ARTICLE_TEXT}</p>{markup}")
        == f"{ARTICLE_TEXT}\n{text}"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&#;",
                "<!--",
                "<![",
                "<p>",
                "<td>",
                "<a href>",
                "</div>",
                "<nav>",
            ]
        )
    )
)
def test_arbitrary_input_yields_normalized_blocks(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (
            3,
            "u",
            "<nav><a href=/>Home</a></nav><div class=ad>Buy now.</div><article></article><footer>Ours",
            "",
        ),
        (4, "u", "\ufeffjust  🏠 text", "just 🏠 text"),
        *[(None, "u", "<div><p>one</div><div><p>two</div>", "one\ntwo")] * 2,
        (5, "u", "<div><b>" * 30_000 + ARTICLE_TEXT, ARTICLE_TEXT),
        (
            6,
            "u",
            f"<p>{ARTICLE_TEXT}" * 10_000 + "<a <a" * 50_000,
            "\n".join([ARTICLE_TEXT] * 10_000),
        ),
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert rows(result_df) == in_order(
        (*case[:2], case[3], len(case[3])) for case in cases
    )
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert rows(extract_main_text(pages(spark, []))) == []


def test_sample_page_text_matches_article_element(spark, sample_dirs):
    def extract_expected_text(page):
        inner_html = page.partition("<article><h1>")[2].partition("</article>")[0]
        for tag in ("</h1>", "</p>", "<b>", "<br>"):
            inner_html = inner_html.replace(tag, "")
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block).split())
                    for block in inner_html.split("<p>")
                ),
            )
        )

    source_rows = rows(spark.read.parquet(str(sample_dirs / "sf0.1" / "pages.parquet")))
    actual = rows(page_articles(spark, str(sample_dirs / "sf0.1")).drop("n_chars"))
    assert actual == [
        (page_id, url, extract_expected_text(page))
        for page_id, url, page in source_rows
    ]
