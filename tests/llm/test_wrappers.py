"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixloom.llm import queries, wrappers
from pixloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, read_stored_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)
BOILERPLATE_HTML = f"<p>{generate_text('fixed', 150)}</p><p>All rights reserved.</p>"
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{menu}</header><main><article><h1>{title}</h1>{body}<footer>tags</footer>"
    "<section id=comments><article><p>{noise}</article></section></article></main><aside><p>{noise}</aside>",
    "named": "<div class='page has-sidebar'><div class=cookie-notice>{noise}</div><div class=post><h1>{title}</h1>"
    "<div class=entry>{body}<div class=ad>{noise}</div></div></div><div id=sidebar><p>{noise}</div></div>",
    "nameless": "<div>{menu}</div><div>{fixed}</div><div><h2>{title}</h2>{body}</div><div>{fixed}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{fixed}</table>",
    "inside a form": "<form><nav>{menu}</nav><div><h1>{title}</h1>{body}</div><div>{fixed}</div></form>",
    "template inside": "<article><h1>{title}</h1><p>Follow us for more.</p>{body}{menu}</article>",
    "nameless comments": "<div><h1>{title}</h1>{body}</div><div><div><p>{noise}</div><div><p>ok</div></div>",
    "announced comments": "<main><h1>{title}</h1>{body}<div><h3>2 comments</h3></div><div><p>{noise}</div></main>",
    "comments under a constant heading": "<article><h1>{title}</h1>{body}<section><h3>Your voices</h3>"
    "<div><b>Ann</b><p>{noise}</div><div><b>Bo</b><p>{title}</div></section></article>",
    "title in a header": "<header><h1>Site</h1></header><div><header><h1>{title}</h1></header><div>{body}</div></div>",
    "title in a named header": "<div><div class=entry-header><h1>{title}</h1></div><div class=text>{body}</div></div>",
    "small title": "<div class=layout-sidebar><div><h2>{title}</h2>{body}</div><div class=r><p>{noise}</div></div>",
    "teasers": "<div><h1>{title}</h1>{body}</div><div><article><h3><a href=/b>Next</a></h3><p>{noise}</article></div>",
    "rows of links": "<p><a href=/>Home</a> | <a href=/a>News</a> | <a href=/b>{title}</a></p><h1>{title}</h1>{body}",
    "inline adverts": "<article><h1>{title}</h1><span class=ad>{noise}</span>{body}</article>",
}
MULTIPART_ARTICLE_LAYOUTS = {
    "sibling articles": "<article><h1>{title}</h1><p>{first}</article><article><p>{second}</article>"
    "<article><h3><a href=/b>Next</a></h3><p>{noise}</article>",
    "around an advert": "<div><h1>{title}</h1><p>{first}</div><div class=ad>{noise}</div><div><p>{second}</div>",
    "around a nameless advert": "<div><h1>{title}</h1><p>{first}</div><div><p><a href=/b>Buy it</a></div>"
    "<div><p>{second}</div><div>{fixed}</div>",
    "before comments": "<div><h1>{title}</h1><p>{first}</div><iframe></iframe><div><p>{second}</div>"
    "<h3>Your voices</h3><div><p>{noise}</div>",
    "beside a slight article": "<div><p>{title}<p>{first}<p>{second}</div><article><p>{noise:.40}</article>",
}
TAGS = re.findall("<[^>]*>", "".join(LAYOUTS.values()))


def page(layout, seed):
    title = generate_text(seed, 5)
    paragraphs = [generate_text((seed + 1) * 100 + i, 25) for i in range(2 + seed % 3)]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    rendered = LAYOUTS[layout].format(
        menu=MENU_HTML,
        fixed=BOILERPLATE_HTML,
        title=title,
        body=body,
        noise=generate_text(-seed - 0.5, 120),
    )
    return f"<html><head><title>{title}</title></head><body>{rendered}", " ".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_variable_slot(layout):
    pages, articles = zip(*(page(layout, seed) for seed in range(6)), strict=True)
    assert wrappers.extract_cohort(pages) == list(articles)


def test_handles_multiple_layouts_per_host():
    layouts = ["semantic", "named", "nameless", "table"] * 5
    pages, articles = zip(
        *(page(layout, seed) for seed, layout in enumerate(layouts)), strict=True
    )
    assert wrappers.extract_cohort(pages) == list(articles)


@pytest.mark.parametrize("n_comments", [48, 49, 500])
@pytest.mark.parametrize(
    "around",
    ["{story}<div>{comments}", "{comments}{story}", "{comments}<div><main>{story}"],
)
def test_extraction_is_independent_of_comment_count(around, n_comments):
    pages, articles = [], []
    for seed in range(6):
        title = generate_text(seed, 5)
        text = generate_text(seed + 100, 75)
        comments = "".join(
            f"<div><p>{generate_text(f'{seed} {i}', 120)}</div>"
            for i in range(n_comments)
        )
        pages.append(
            around.format(
                story=f"<div><h1>{title}</h1><p>{text}</div>", comments=comments
            )
        )
        articles.append(f"{title} {text}")
    assert wrappers.extract_cohort(pages) == articles


@pytest.mark.parametrize("n_rows", [48, 49, 500])
def test_preserves_all_data_table_rows(n_rows):
    rows = [
        (generate_text(seed, 3), generate_text(-seed - 0.5, 9))
        for seed in range(n_rows)
    ]
    page_html = "<table>" + "".join(
        f"<tr><td>{name}<td>{value}" for name, value in rows
    )
    assert wrappers.extract_cohort([page_html]) == [" ".join(map(" ".join, rows))]


@pytest.mark.parametrize("n_words", [(80, 20), (10, 200)])
@pytest.mark.parametrize("layout", MULTIPART_ARTICLE_LAYOUTS)
def test_extracts_multipart_article_in_document_order(layout, n_words):
    pages, articles = [], []
    for seed in range(6):
        title, first, second = (
            generate_text(f"{seed} {part}", n) for part, n in enumerate((5, *n_words))
        )
        filler_fields = {"fixed": BOILERPLATE_HTML, "noise": generate_text(seed, 30)}
        pages.append(
            MULTIPART_ARTICLE_LAYOUTS[layout].format(
                title=title, first=first, second=second, **filler_fields
            )
        )
        articles.append(f"{title} {first} {second}")
    assert wrappers.extract_cohort(pages) == articles


@pytest.mark.parametrize("n_paragraphs", [48, 49, 500])
def test_extracts_many_wrapped_paragraphs_without_headline(n_paragraphs):
    paragraphs = [generate_text(seed, 20) for seed in range(n_paragraphs)]
    assert wrappers.extract_cohort(
        ["".join(f"<div><p>{text}</div>" for text in paragraphs)]
    ) == [" ".join(paragraphs)]


def test_merges_paragraphs_wrapped_in_separate_divs():
    page_html, article = page("nameless comments", 2)
    assert wrappers.extract_cohort(
        [re.sub("(<p>[^<]*</p>)", r"<div>\1</div>", page_html)]
    ) == [article]


def test_leading_comment_count_and_inline_links_do_not_truncate_article():
    page_html = "<article><h1>A</h1><h4>3 comments</h4><p>See <a href=1>b</a>, <a href=2>c</a> or <a href=3>d</a></article>"
    assert wrappers.extract_cohort([page_html]) == ["A 3 comments See b, c or d"]


def test_detecting_unlabelled_boilerplate_requires_multiple_pages():
    pages, articles = zip(*(page("nameless", seed) for seed in range(6)), strict=True)
    untitled_pages = [re.sub("<title>.*</title>", "", page_html) for page_html in pages]
    assert "All rights reserved" in wrappers.extract_cohort(untitled_pages[:1])[0]
    assert wrappers.extract_cohort(untitled_pages) == list(articles)


def test_uses_title_to_locate_article_on_single_page():
    page_html, article = page("nameless", 0)
    assert wrappers.extract_cohort([page_html]) == [article]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    page_html, article = page("semantic", 1)
    assert (
        wrappers.extract_cohort([f"{page_html}<!-- {i} -->" for i in range(8)])
        == [article] * 8
    )


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page_html = "<p>a<b>b</b>\n c&amp;d&#233;<br>e<script>'</p>'</script><span hidden><span>x</span>y</span><p>1 < 2"
    assert wrappers.extract_cohort([page_html]) == ["ab c&dé e 1 < 2"]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*TAGS, "x ", "<![", "<", "&#", "<h3>Comments", "<title>x</title>"]
            )
        )
    )
)
def test_accepts_malformed_html(fragment_lists):
    assert len(
        wrappers.extract_cohort(["".join(fragments) for fragments in fragment_lists])
    ) == len(fragment_lists)


def test_handles_edge_case_pages_and_large_host(spark):
    rows = [
        (page_id, f"https://Big.example/{page_id}", *page("nameless", page_id))
        for page_id in range(90)
    ]
    rows += [
        (-1, None, None, ""),
        (-2, "no url", "", ""),
        (None, "//a.example", "<nav>menu</nav>", ""),
    ]
    rows += [(-3, "http://b.example", "<div>a" * 30_000, " ".join("a" * 30_000))] * 2
    result_df = wrappers.extract_main_text(
        with_conflicting_columns(
            create_small_dataframe(spark, [row[:3] for row in rows], PAGES_SCHEMA)
        ),
        32,
    )
    assert_same_rows(
        result_df.select("page_id", "text", "host"),
        [(row[0], row[3], "mine") for row in rows],
    )
    assert (
        wrappers.extract_main_text(
            create_small_dataframe(spark, [], PAGES_SCHEMA)
        ).collect()
        == []
    )


def test_removes_boilerplate_from_rare_layouts_on_large_hosts(spark):
    host_layouts = [
        ("template inside", "table"),
        ("template inside", "inline adverts"),
        ("nameless", "nameless comments"),
    ]
    rows = []
    for host, (rare_layout, common_layout) in enumerate(host_layouts):
        for i in range(640):
            page_html, article = page(rare_layout if i < 4 else common_layout, i)
            rows.append(
                (
                    len(rows),
                    f"//{host}.example/{i}",
                    re.sub("<title>.*</title>", "", page_html),
                    article,
                )
            )
    result_df = wrappers.extract_main_text(
        create_small_dataframe(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    text_by_page_id = dict(result_df.select("page_id", "text").collect())
    assert [
        page_id for page_id, *_, article in rows if text_by_page_id[page_id] != article
    ] == []


def test_template_detection_counts_distinct_pages_per_host_across_batches(
    spark, as_if_large, settings_of
):
    settings_of("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    rows = []
    for host, seeds in {"a": [0, 1, 2] * 3, "b": [3], "c": [0, 1, 2, 3]}.items():
        for seed in seeds:
            (page_html, article), title = page("template inside", seed), generate_text(
                seed, 5
            )
            expected = (
                article
                if host == "c"
                else article.replace(title, f"{title} Follow us for more.", 1)
            )
            rows.append((len(rows), f"//{host}.example", page_html, expected))
    page_html, article = page("semantic", 9)
    rows += [
        (100 + i, "//c.example", f"{page_html}<!-- {i} -->", article) for i in range(8)
    ]
    result_df = wrappers.extract_main_text(
        create_small_dataframe(spark, [row[:3] for row in rows], PAGES_SCHEMA), 2
    )
    assert_same_rows(
        result_df.select("page_id", "text"), [(row[0], row[3]) for row in rows]
    )


def test_query_extracts_article_from_every_page(spark, data_dir):
    expected = []
    for row in read_stored_rows(data_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
