"""Tests for template inference and main text extraction on synthetic sites."""

import html
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweigh.llm import jobs
from starweigh.llm.html_extraction import (
    infer_templates,
    extract_main_text,
    with_template,
)
from starweigh.llm.kernels import markup
from starweigh.llm.kernels.slots import extract_main_texts
from starweigh.llm.kernels.templates import TokenRole, find_invalid_classes
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_checked,
    documents,
    generate_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "url string, html string, expected string"

# Page template and reader comment template for each layout. Most have no semantic markup.
LAYOUTS = {
    "named": (
        """<header><h1>Site</h1></header><nav>{menu}</nav><div id="cookie-notice">{fixed}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{advert}</div>
        </article><section class="comments">{comments}</section></main><aside>{advert}</aside>
        <form><label>Name</label><textarea>Say <b>hi</textarea></form><footer>{fixed}</footer>""",
        "<article><b>{name}</b><p>{text}</p></article>",
    ),
    "opaque": (
        """<div class="q1">{menu}</div><div class="q2"><p>{fixed}</p><p>{fixed}!</p></div>
        <div class="q3"><div class="q4"><h1>{title}</h1><div class="q5">{body}
        <div class="q6">Tell your friends</div><p>Read us every day.</p></div></div>
        <div class="q7">{advert}</div><div class="q8"><h3>Your say</h3>{comments}</div></div>""",
        '<div class="q9"><div class="k1">{name}</div><p>{text}</p></div>',
    ),
    "misnamed": (
        """<div id="header"><h1>Site</h1>{menu}</div><div class="post"><div class="post-header">
        <h1>{title}</h1>by the staff</div><div class="post-text">{body}</div></div>
        <ol class="comment-list">{comments}</ol><div role="contentinfo">{fixed}</div>""",
        "<li>{name}<p>{text}</p></li>",
    ),
    "bare": (
        """<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{advert}</div>
        <div>{comments}</div><div>{fixed}</div>""",
        "<div><p>{name}: {text}</p></div>",
    ),
    "table": (
        """<table><tr><td colspan=2>{fixed}<tr><td>{menu}<br>{advert}<td><h1>{title}</h1>{body}
        <tr><td>{fixed}</table>""",
        "",
    ),
}


def page(layout: str, page_id: int, article: int | None = None) -> tuple[str, str, str]:
    article = page_id if article is None else article
    sizes = random.Random(article).choices([1, 40, 90], k=1 + article % 6)
    title, *paragraphs = (
        generate_text(10 * article + i, size) for i, size in enumerate([5, *sizes])
    )
    page_template, comment_template = LAYOUTS[layout]
    body = page_template.format(
        menu="".join(
            f'<a href="/{word}">{word}</a> '
            for word in generate_text(page_id % 3, 6).split()
        ),
        fixed=generate_text(1, 120),
        advert=generate_text(-page_id, 12),
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        comments="".join(
            comment_template.format(
                name=generate_text(i, 1), text=generate_text(999 * page_id + i, 45)
            )
            for i in range(page_id * 7 % 5)
        ),
    )
    source = f"<!doctype html><html><head><title>{title}</title></head><body>{body}</body></html>"
    return (
        f"https://{layout}.example.org/{page_id}",
        source,
        "\n\n".join([title, *paragraphs]),
    )


def extract_single_page(source: str) -> str:
    return extract_main_texts(
        pa.array([source.encode()]), pa.array([None], pa.string())
    )[0].as_py()


def assert_extracted(spark, rows: list[tuple], templates=None) -> None:
    pages = with_clashing_columns(documents(spark, rows, PAGES_SCHEMA), "Text")
    actual = collect_checked(extract_main_text(pages, templates))
    assert len(actual) == len(rows)
    assert {row["url"]: row["text"] for row in actual} == {
        url: text for url, _, text in rows
    }


def test_extracts_exact_article_text_for_every_layout(any_spark):
    assert_extracted(
        any_spark, [page(layout, n) for layout in LAYOUTS for n in range(2, 26)]
    )


def test_template_extraction_works_without_boilerplate_keywords(spark, monkeypatch):
    monkeypatch.setattr(markup, "FURNITURE_WORDS", frozenset())
    assert extract_single_page(page("named", 3)[1]) != page("named", 3)[2]
    assert_extracted(
        spark, [page(layout, n) for layout in LAYOUTS for n in range(2, 26)]
    )


def with_same_host(rows: list[tuple]) -> list[tuple]:
    return [(f"https://example.org/{i}", *row[1:]) for i, row in enumerate(rows)]


@pytest.mark.parametrize("n_named", [24, 600])
def test_infers_template_for_each_layout_on_same_host(any_spark, n_named):
    page_counts = {**dict.fromkeys(LAYOUTS, 24), "named": n_named}
    rows = [
        page(layout, 2 + n)
        for layout, count in page_counts.items()
        for n in range(count)
    ]
    assert_extracted(any_spark, with_same_host(rows))


def test_distinguishes_layouts_by_order_of_unnamed_elements(spark):
    rows = [page("bare", page_id) for page_id in range(2, 126)]
    banner = "<body><div>Open all day</div><div>Free delivery</div>"
    rows[24:] = [
        (url, source.replace("<body>", banner), text) for url, source, text in rows[24:]
    ]
    assert_extracted(spark, with_same_host(rows))


def test_infers_template_for_rare_layout_differing_only_in_class_names(spark):
    rows = [page("opaque", page_id) for page_id in range(2, 126)]
    rows[24:] = [
        (url, source.replace('="q', '="z'), text) for url, source, text in rows[24:]
    ]
    assert_extracted(spark, with_same_host(rows))


def test_quotes_and_duplicates_with_rare_markup_are_not_boilerplate(spark):
    rows = [page("bare", page_id) for page_id in range(2, 62)]
    quote = generate_text(7, 20)
    for i, (url, source, text) in enumerate(rows[:2]):
        source_with_quote = source.replace(
            "</h1>", f"</h1><blockquote>{quote}</blockquote>"
        )
        rows[i] = (url, source_with_quote, text.replace("\n\n", f"\n\n{quote}\n\n", 1))
    duplicate = (None, f'<div class="story"><p>{quote}</p></div>', quote)
    other_rows = [page("named", page_id) for page_id in range(2, 26)]
    assert_extracted(spark, with_same_host(rows + other_rows + [duplicate] * 10))


def test_opaque_layout_requires_template(spark):
    unseen_page = page("opaque", 60)
    assert extract_single_page(unseen_page[1]) != unseen_page[2]
    train_df = documents(
        spark, [page("opaque", page_id) for page_id in range(2, 14)], PAGES_SCHEMA
    )
    assert_extracted(spark, [unseen_page], infer_templates(train_df))


def test_article_shared_by_many_pages_is_not_boilerplate(spark):
    mostly_shared = [
        page("bare", page_id, article=max(page_id, 9)) for page_id in range(2, 14)
    ]
    all_shared = [page("named", page_id, article=5) for page_id in range(2, 14)]
    assert_extracted(
        spark, mostly_shared + all_shared + [page("table", 4)] * 3 + [page("table", 5)]
    )


def make_article_page(
    host: str, page_id: int, trailing_html: str = "", *extra_blocks: str
) -> tuple[str, str, str]:
    """Build a page with ``trailing_html`` appended to the article and ``extra_blocks`` to the expected text."""
    blocks = [
        generate_text(3 * page_id + i, size) for i, size in enumerate([5, 50, 40])
    ]
    article = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*blocks) + trailing_html
    source = f"<div>Welcome</div><article>{article}</article><div>Goodbye</div>"
    return (
        f"https://{host}.example.org/{page_id}",
        source,
        "\n\n".join([*blocks, *extra_blocks]),
    )


def test_keeps_text_shared_by_some_articles_regardless_of_frequency(spark):
    table = ("<table><tr><th>Name<td>Price</table>", "Name", "Price")
    cases = [(n_sharing, n) for n_sharing in (2, 7, 8, 100, 199) for n in range(200)]
    assert_extracted(
        spark, [make_article_page(f"h{k}", n, *table * (n < k)) for k, n in cases]
    )


def test_template_distinguishes_sections_from_comments_inside_article(spark):
    comments = [
        '<div class="k"><div class="j">{}</div><p>{}</p></div>',
        "<div><b>{}</b><p>{}</p></div>",
    ]
    sections = [
        '<section id="binary-search"><h2>{}</h2><p>{}</p></section>',
        '<div class="k"><h2>{}</h2><p>{}</p></div>',
        "<ul><li>{}<p>{}</p></ul>",
        '<div class="k"><p>{}</p><p>{}</p></div>',
    ]
    rows = []
    for page_id in range(20):
        records = [
            (generate_text(99 * page_id + i, 2), generate_text(-99 * page_id - i, 20))
            for i in range(4)
        ]
        records = records[: page_id % 4]
        for variant, template in enumerate(comments + sections):
            records_html = "".join(template.format(*record) for record in records)
            expected_blocks = [
                block for record in records for block in record if template in sections
            ]
            rows.append(
                make_article_page(
                    f"loose{variant}", page_id, records_html, *expected_blocks
                )
            )
        comments_html = "".join(
            f"<div><p>{name}: {text}</p></div>" for name, text in records
        )
        rows.append(
            make_article_page(
                "boxed", page_id, f"<div><h3>Your say</h3>{comments_html}</div>"
            )
        )
    assert_extracted(spark, rows)


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    rows = [page("opaque", page_id) for page_id in range(2, 26)]
    trees = [markup.parse(source) for _, source, _ in rows]
    counts = [Counter(node.token for node in tree) for tree in trees]
    element_tokens = {node.token for tree in trees for node in tree if node.tag}
    tokens_by_vector = defaultdict(set)
    for token in set().union(*counts):
        tokens_by_vector[tuple(count[token] for count in counts)].add(token)
    expected = [
        (sorted(tokens), sum(map(bool, vector)), sum(vector))
        for vector, tokens in tokens_by_vector.items()
        if sum(map(bool, vector)) > 1 and tokens & element_tokens
    ]
    classes = infer_templates(documents(spark, rows, PAGES_SCHEMA))
    actual = classes.selectExpr("sort_array(tokens.token)", "pages", "times").collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_page_template_size_does_not_grow_with_host_size(spark):
    def get_max_template_size(n_articles: int) -> int:
        slugs = (generate_text(n, 4).replace(" ", "-") for n in range(n_articles))
        sections = (f'<section id="{slug}"><p>{slug}</p></section>' for slug in slugs)
        rows = [
            make_article_page("big", 2 * n + i, section)
            for n, section in enumerate(sections)
            for i in range(2)
        ]
        templates = with_template(documents(spark, rows, PAGES_SCHEMA))
        return templates.selectExpr("max(length(template))").first()[0]

    assert get_max_template_size(2500) < 1.1 * get_max_template_size(25)


def test_handles_edge_case_pages(spark):
    long_text = generate_text(4, 80_000)
    rows = [
        ("https://a.example.org/null", None, ""),
        ("https://a.example.org/empty", "", ""),
        (
            "https://a.example.org/blank",
            "<body><nav>Home</nav><article> </article></body>",
            "",
        ),
        ("https://b.example.org/long", f"<article><p>{long_text}", long_text),
        (
            "https://c.example.org/deep",
            "<div>" * 20_000 + "At the bottom",
            "At the bottom",
        ),
        ("https://d.example.org/twice", "<p>Once</p>", "Once"),
        ("https://d.example.org/twice", "<p>Once</p>", "Once"),
        ("::not a url", "Just  text", "Just text"),
        (None, *page("named", 3)[1:]),
    ]
    assert_extracted(spark, rows)
    assert_extracted(spark, [])


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;\n\t<b>c</b>d</p>", "a &lt; b é cd"),
        (
            '<script>x = "</p><p>no"</script><p title="a > b">yes<!-- <p>no --></p>',
            "yes",
        ),
        (
            "<p><b>one<br><p>two<br>three<ul><li>4<li>5</ul>",
            "one\n\ntwo three\n\n4\n\n5",
        ),
        ("<div>one<br> <br>two</div>", "one\n\ntwo"),
        ("<p>1 < 2 <span hidden>no</span><button>no</button>holds", "1 < 2 holds"),
        (
            '<P>See <A HREF="/">this</A>.<p><a href="/">A link</a>',
            "See this.\n\nA link",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>a<p>b</div></form>',
            "T\n\na\n\nb",
        ),
        (
            '<div class="sidebar-left"><h1>T</h1><div><p>a</div><nav>x</nav></div>',
            "T\n\na",
        ),
        ("<p>kept<style>never closed", "kept"),
        (
            '<p>The <span class="share">quick</span> <a class="related" href="/">fox',
            "The quick fox",
        ),
        ("<p>before <svg/> after <a href=/x/>link</a>", "before after link"),
        ('<p>An <abbr title="a hidden Markov model">HMM</abbr>', "An HMM"),
        ("<form><nav>x</nav><article><h2>T</h2><p>a b</article></form>", "T\n\na b"),
        (
            "<article><header><h1>T</h1>Today<p>Lead</header><p>a</article>",
            "T\n\nLead\n\na",
        ),
        ('<article></article><div id="comments"><article><p>Nice</article></div>', ""),
    ],
)
def test_parses_html_like_a_browser(source, expected):
    assert extract_single_page(source) == expected


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        ('<h2 id="related-work">Related work</h2><p>b', ["Related work", "b"]),
        ('<h2 class="section-header">Two</h2><p>b', ["Two", "b"]),
        (
            '<h2><span id="Social_life">Social life</span></h2><p>b',
            ["Social life", "b"],
        ),
        ('<pre>x = 1 <span class="hljs-comment"># one</span></pre>', ["x = 1 # one"]),
        ('<table><tr class="header"><th>Year<tr><td>1999</table>', ["Year", "1999"]),
        ('<section id="binary-search"><p>Halve it</section>', ["Halve it"]),
        ('<table><tr><td class="market-share">12%</table>', ["12%"]),
        (
            '<div class="partner-ad">Buy</div><div><span class="share">Share</span></div>',
            [],
        ),
        ('<h3 class="share-title">Share this</h3>', []),
        ("<h2>Two<span hidden>no</span></h2><h2 hidden>no</h2>", ["Two"]),
    ],
)
def test_keeps_article_elements_with_boilerplate_like_names(part, expected):
    assert (
        extract_single_page(f"<article><h1>T</h1><p>a</p>{part}</article>").split(
            "\n\n"
        )[2:]
        == expected
    )


@pytest.mark.parametrize(
    "frame",
    [
        "<main><h1>T</h1><section><p>{a}</section><section><p>{b}</section></main>",
        "<div><section><h1>T</h1><p>{a}</section><section><p>{b}</section></div>",
        "<div><h1>T</h1><p>{lead}</p><div><p>{a}<p>{b}</div></div><div><p>Elsewhere</div>",
        "<div><h1>T</h1><div><div><p>{a}</div><div><p>{b}</div></div><ul><li>{lead}</ul></div>",
        "<main><div><h1>T</h1><p>{b}</div><div><p>{a}</div></main>",
        "<div><h1>T</h1>{lead}<div><p>{a}</div><div>Buy</div><div><div><p>Nice</div></div></div>",
    ],
)
def test_extracts_full_article_spanning_multiple_slots(frame):
    parts = {
        "a": generate_text(1, 60),
        "b": generate_text(2, 40),
        "lead": generate_text(3, 8),
    }
    expected = ["T", *(parts[name] for name in re.findall(r"{(\w+)}", frame))]
    assert extract_single_page(frame.format(**parts)).split("\n\n") == expected


@pytest.mark.parametrize("depth", [10, 300, 20_000])
def test_extraction_is_independent_of_nesting_depth(depth):
    nested_divs = "<div>" * depth
    source = f"{nested_divs}<nav><p>Menu</nav><div><h1>T</h1><p>a</div><footer><p>End</footer>"
    assert extract_single_page(source) == "T\n\na"
    assert (
        extract_single_page(f"<main><div><p>a b<p>c d</div>{nested_divs}e")
        == "a b\n\nc d"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;x", *"<p> </p> <td> </div> <h1> <!-- <a".split()])
    )
)
def test_handles_malformed_html(fragments):
    assert "  " not in extract_single_page("".join(fragments))


def test_classes_must_be_ordered_and_nested():
    a, b = (
        [TokenRole(class_id, i, 2, 9 - class_id, False, 0) for i in range(2)]
        for class_id in range(2)
    )
    assert find_invalid_classes([a[0], *b, *b, a[1]]) == set()
    assert find_invalid_classes([a[0], b[1], b[0], a[1]]) == {1}
    assert find_invalid_classes([a[0], b[0], a[1], b[1]]) == {1}
    assert find_invalid_classes([b[0], a[0], b[1], a[1]]) == {1}


def test_job_returns_text_of_article_elements(spark, medium_site):
    expected = []
    for row in pq.read_table(f"{medium_site}/pages.parquet").to_pylist():
        parts = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", row["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(jobs.extract_articles(spark, medium_site), expected)
