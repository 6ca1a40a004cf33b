"""Tests that article extraction relies on tree alignment, not class/id names or block sizes. All pages are synthetic."""

import itertools
import random
import re
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixloom.llm import tree_matching, wrappers
from pixloom.runtime import create_small_dataframe
from tests.comparing import read_stored_rows
from tests.llm.corpora import generate_text
from tests.llm.test_wrappers import (
    BOILERPLATE_HTML,
    LAYOUTS,
    MENU_HTML,
    PAGES_SCHEMA,
    page,
)

# Placeholders: T is an article heading, P is an article paragraph, and t and p are variable non-article text.
MISLEADING_LAYOUTS = {
    "misnamed section": "<article><h1>T</h1><p>P<section id=related-work><h2>T</h2><p>P</section></article>",
    "bare misnamed section": "<article><h1>T</h1><p>P<section id=related-work><p>P</section></article>",
    "section about furniture": "<article><h1>T</h1><p>P<section id=cookies><h2>T</h2><p>P</section><p>P</article>",
    "heading named like furniture": "<article><h1>T</h1><p>P<h2 id=social-policy>T</h2><p>P</article>",
    "body with a state": "<h1>T</h1><div class='article-body share-enabled'><p>P<p>P</div>",
    "body in a widget": "<main><h1>T</h1><div class=text-widget><p>P<p>P</div></main>",
    "body named as comments": "<main><h1>T</h1><div class=comment-piece><p>P<p>P<p>P</div></main>",
    "post in a widget": "<div class='widget Blog'><h3>T</h3><div><p>P<p>P</div></div><div class=widget><p>p</div>",
    "story in named parts": "<div class=part-one><h1>T</h1><p>P<p>P</div><div class=ending><p>P</div>",
    "parts under one headline": "<div><h1>T</h1><div class=a><p>P<p>P</div><div class=b><p>P</div></div>",
    "unannounced comment": "<div><h1>T</h1><p>P<p>P</div><div><p>p<p>p</div>",
    "comments inside the article": "<article><h1>T</h1><p>P<p>P<div><div><p>p</div><div><p>p<p>p</div></div></article>",
    "listed comments": "<div><h1>T</h1><p>P<ul><li>P<li>P</ul><ol><li><b>t</b><p>p<li><b>t</b><p>p</ol></div>",
    "lead above the body": "<div><div><h1>T</h1><p>P</div><div><p>P<p>P<p>P<p>P<p>P</div></div><div><p>p</div>",
    "lead above wrapped paragraphs": "<div><h1>T</h1><p>P<div><p>P</div><div><p>P</div><div><p>P</div></div>",
    "sections": "<main><h1>T</h1><section><h2>T</h2><p>P</section><section><h2>T</h2><p>P<ul><li>P</ul></section>",
}


def filled(layout, seed):
    """Render the layout between a menu and a footer, returning the HTML and the expected article text blocks."""
    rng, article_blocks = random.Random(seed), []

    def fill_placeholder(match):
        text = generate_text(
            rng.random(), 3 if match[0] in "Tt" else rng.randint(10, 30)
        )
        article_blocks.extend([text] * match[0].isupper())
        return text

    return (
        f"<div>{MENU_HTML}</div>{re.sub('(?<=>)[TPtp](?=<)', fill_placeholder, layout)}<div>{BOILERPLATE_HTML}</div>",
        article_blocks,
    )


def scrambled(text):
    """Replace semantic tags with divs and obfuscate class and id values."""
    text = re.sub(
        r"<(/?)(?:article|aside|footer|form|header|main|nav|section)\b", r"<\1div", text
    )
    attr_pattern = re.compile(r"""(class|id)=("[^"]*"|'[^']*'|[\w-]+)""")
    return attr_pattern.sub(
        lambda match: f"{match[1]}=q{zlib.crc32(match[2].encode()):x}", text
    )


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_variable_slots_take_precedence_over_class_and_id_hints(layout):
    pages, articles = zip(
        *(filled(MISLEADING_LAYOUTS[layout], seed) for seed in range(8)), strict=True
    )
    assert wrappers.extract_cohort(pages) == list(map(" ".join, articles))


@pytest.mark.parametrize(
    "markup", ["<h2>Reply</h2><p>P", "<table><tr><th>Reply<td>T</table>"]
)
def test_preserves_constant_headings_and_labels_within_content(markup):
    pages, articles = zip(
        *(
            filled(f"<article><h1>T</h1><p>P{markup}<p>P</article>", seed)
            for seed in range(8)
        )
    )
    assert wrappers.extract_cohort(pages) == [
        " ".join([*texts[:2], "Reply", *texts[2:]]) for texts in articles
    ]


# Without its class name, an ad with variable text is indistinguishable from the surrounding paragraphs.
@pytest.mark.parametrize(
    "layout", [name for name, markup in LAYOUTS.items() if "class=ad>" not in markup]
)
def test_extracts_article_without_attribute_hints_or_semantic_tags(layout):
    pages, articles = zip(*(page(layout, seed) for seed in range(6)), strict=True)
    assert wrappers.extract_cohort(map(scrambled, pages)) == list(articles)


def test_extracts_stored_pages_without_attribute_hints_or_semantic_tags(data_dir):
    pages = [row["html"] for row in read_stored_rows(data_dir, "pages")]
    assert wrappers.extract_cohort(map(scrambled, pages)) == wrappers.extract_cohort(
        pages
    )


def test_detects_single_comment_from_repeated_blocks_on_other_pages():
    layouts = [
        f"<article><h1>T</h1><p>P<p>P<div>{'<div><p>p</div>' * n}</div></article>"
        for n in (1, 3, 2, 0)
    ]
    pages, articles = zip(*map(filled, layouts, range(4)), strict=True)
    assert wrappers.extract_cohort(pages) == list(map(" ".join, articles))
    assert wrappers.extract_cohort(pages[:1]) != [" ".join(articles[0])]


def test_boilerplate_only_page_yields_empty_text():
    pages = [
        filled("<div><h1>T</h1><p>P</div>" * (seed > 0), seed)[0] for seed in range(6)
    ]
    assert wrappers.extract_cohort(pages)[0] == ""


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_extraction_is_independent_of_dom_shape_scripts_and_batch_size(
    spark, settings_of, batch_rows
):
    settings_of("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng, rows = random.Random(0), []
    cases = [*itertools.product((5, 55, 500), (10, 64, 1000), [0]), (30, 1, 5 << 20)]
    for (n_comments, depth, script_bytes), seed in itertools.product(cases, range(6)):
        lengths = (1 + int(rng.expovariate(1 / 40)) for _ in range(n_comments))
        comments = "".join(
            f"<div><p>{generate_text(rng.random(), length)}</div>" for length in lengths
        )
        body = f"<script>{'x' * script_bytes}</script><div><h1>T</h1><p>P<p>P</div><section>{comments}</section>"
        page_html, article_blocks = filled(
            "<div>" * depth + body + "</div>" * depth, seed
        )
        rows.append(
            (
                len(rows),
                f"//{n_comments}-{depth}.example/{seed}",
                page_html,
                " ".join(article_blocks),
            )
        )
    result_df = wrappers.extract_main_text(
        create_small_dataframe(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    assert dict(result_df.select("page_id", "text").collect()) == {
        row[0]: row[3] for row in rows
    }


TREE_STRATEGY = st.recursive(
    st.just([]),
    lambda children: st.lists(st.tuples(st.sampled_from("ab"), children), max_size=5),
)


@given(TREE_STRATEGY, TREE_STRATEGY)
def test_alignment_size_matches_dynamic_programming_reference(left, right):
    def compute_reference_size(nodes_a, nodes_b):
        dp = [[0] * (len(nodes_b) + 1) for _ in range(len(nodes_a) + 1)]
        for (i, (label_a, children_a)), (j, (label_b, children_b)) in itertools.product(
            enumerate(nodes_a), enumerate(nodes_b)
        ):
            match_score = (
                dp[i][j] + compute_reference_size(children_a, children_b)
                if label_a == label_b
                else 0
            )
            dp[i + 1][j + 1] = max(dp[i][j + 1], dp[i + 1][j], match_score)
        return dp[-1][-1] + 1

    def build_slot_tree(label, children):
        return tree_matching.Slot(
            label, frozenset(), list(itertools.starmap(build_slot_tree, children))
        )

    pairs = [(build_slot_tree("", left), build_slot_tree("", right))]
    alignments = tree_matching._match_trees(*pairs[0])
    for pair in pairs:
        pairs += alignments[pair]
    assert len(pairs) == compute_reference_size(left, right)
