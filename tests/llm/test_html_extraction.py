"""Tests for main text extraction by diffing pages. All pages and sites are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyword.llm import page_differences, queries
from tallyword.llm.html_extraction import extract_main_text
from tallyword.llm.page_differences import find_lcs_indices, strip_boilerplate
from tallyword.llm.page_lines import parse_page
from tallyword.session import create_small_df
from tests.comparing import collect_by_key
from tests.llm.made_up import generate_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_unmarked_page(site, paragraphs):
    """Build a page with no semantic markup, so boilerplate can only be found by diffing pages."""
    blocks = [
        f"Welcome to {site}.",
        "We love readers.",
        *paragraphs,
        f"Made by {site}.",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def dp_lcs_length(left, right):
    row = [0] * (len(left) + 1)
    for right_item in right:
        prev_row, row = row, [0]
        for i, left_item in enumerate(left):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(row[i], prev_row[i + 1])
            )
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(
    st.text("abcde", max_size=25),
    st.text("abcdf", max_size=25),
    st.sampled_from([1, 4, 512]),
)
def test_alignment_is_longest_common_subsequence(left, right, rows_per_stripe):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(page_differences, "_ROWS_PER_STRIPE", rows_per_stripe)
        indices = find_lcs_indices(left, right)
        right_iter = iter(right)
    assert len(indices) == dp_lcs_length(left, right)
    assert all(left[index] in right_iter for index in sorted(indices))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("bare &amp;amp; &#x41;&nbsp;\n text &lt;p&gt;", "bare &amp; A text <p>"),
        (
            "<p><b>un<i>clo</i>sed<br>line<p>next<br> <br>last",
            "unclosed line\n\nnext\n\nlast",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c --><p>x",
            "x",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><footer>f</footer>",
            "x",
        ),
        (
            "<div class='topAd'>a</div><p class=road>x</p><form><p>f</form><p hidden>h",
            "x",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/a>Us</a></ul><p>see <a href=/>it</a>",
            "see it",
        ),
        ("<form class=has-sidebar><h1>T</h1><p>the story</p></form>", "T\n\nthe story"),
        (
            "<article><header><h1>T</h1></header><ul><li>a<li>b</ul></article><p>c",
            "T\n\na\n\nb",
        ),
        (
            "<div><h1>T</h1><p>the story</p></div><div><p>a reply</p></div>",
            "T\n\nthe story",
        ),
        (
            "<title>T</title><div><h2>T</h2><p>story</div>" + "<div><p>ok</div>" * 9,
            "T\n\nstory",
        ),
        (
            "<div><div><h1>T</h1><p>Me</div><div><p>the story</div></div>",
            "T\n\nMe\n\nthe story",
        ),
        (
            "<section><h1>T</h1><p>most</section><section><p>end</section>",
            "T\n\nmost\n\nend",
        ),
        ("<article><div><h1>T</h1><p>most</div><p>end</article>", "T\n\nmost\n\nend"),
        (
            "<title>T</title><nav>a long menu</nav><div id=share><h1>T</h1>x</div>",
            "T\n\nx",
        ),
        ("<div class='post has-comments tag-cookies'><p>x</p></div>", "x"),
        (
            "<p>x</p><section id=comments><article><p>a long reply</article></section>",
            "x",
        ),
        ("<![if x]></div></p><p>x<button>b</button>y", "xy"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_unpaired_page_is_cleaned_using_markup(markup, text):
    assert strip_boilerplate(parse_page(markup), set()) == text


def test_keeps_shared_prose_only_inside_article_element():
    template = "<p>Hello.</p><article><p>{}</p><p>A common quote.</p><div>Like it?</div></article>"
    page, other_page = (
        parse_page(template.format(story)) for story in ("First.", "Second.")
    )
    assert (
        strip_boilerplate(page, page_differences.find_shared_lines(page, other_page))
        == "First.\n\nA common quote."
    )


def test_boilerplate_only_page_yields_empty_text():
    empty_page, full_page = (
        parse_page(make_unmarked_page("a.test", blocks))
        for blocks in ([], ["A story."])
    )
    assert (
        strip_boilerplate(
            empty_page, page_differences.find_shared_lines(empty_page, full_page)
        )
        == ""
    )
    assert page_differences.find_shared_lines(full_page, full_page) is None


def test_removes_boilerplate_regardless_of_partitioning(spark, monkeypatch):
    rng, rows, expected = random.Random(0), [], {}
    for page_id in range(60):
        site = ["big.test/news", "big.test/shop", "small.test/news"][page_id % 5 // 2]
        paragraphs = generate_prose(rng, 40).split("\n")
        rows.append(
            (page_id, f"https://{site}/{page_id}", make_unmarked_page(site, paragraphs))
        )
        expected[page_id] = "\n\n".join(paragraphs)
    rows.append((60, "http://user@BIG.test:80/news/0?copy", rows[0][2]))
    expected[60] = expected[0]

    results = []
    for n_partitions in (1, 25):
        monkeypatch.setattr(
            "tallyword.llm.html_extraction.shuffle_partitions", lambda _: n_partitions
        )
        results.append(
            collect_by_key(
                extract_main_text(create_small_df(spark, rows, PAGES_SCHEMA)), "page_id"
            )
        )
    assert results[0] == results[1]
    assert {page_id: row.text for page_id, row in results[0].items()} == expected
    assert {row.n_shared_lines for row in results[0].values()} == {3}


def test_extraction_handles_edge_cases(spark):
    lines = [f"line {i % 9_000}" for i in range(20_000)]
    rows = [
        (1, None, "<p>no url"),
        (2, "not a url", "<p>no url<p>either"),
        (3, "//a.test", None),
    ]
    rows += [(None, "http://b.test/", "<p>é😀")] * 2 + [(None, None, None)]
    rows += [
        (4 + i, f"http://c.test/{i}", "<p>".join([*lines, f"own {i}"]))
        for i in range(2)
    ]
    pages = with_conflicting_columns(create_small_df(spark, rows, PAGES_SCHEMA))
    texts = ["no url", "no url\n\neither", "", "é😀", "é😀", "", "own 0", "own 1"]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    assert Counter(row[:4] for row in extract_main_text(pages).collect()) == Counter(
        expected
    )
    assert extract_main_text(create_small_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, small_dir):
    actual = collect_by_key(queries.page_texts(spark, small_dir), "page_id")
    for page in queries.read_corpus_table(spark, small_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert actual.pop(page.page_id).text == "\n\n".join(filter(None, texts))
    assert not actual
