"""Tests for article extraction on synthetic sites, with and without semantic markup."""

import re
from collections import Counter
from html import unescape
from random import Random

import pytest

from rollcall.llm.dom import parse
from rollcall.llm.extraction import extract_articles, run_article_texts
from rollcall.llm.tables import PAGES
from rollcall.llm.wrappers import Slot, Wrapper, align, match
from rollcall.operators.frames import create_small_df
from rollcall.sources.tables import read_table
from tests.llm.support import random_text
from tests.support import collect_row_counts, collect_rows

LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>var a = "</p>";</script></head><body>
        <header><h1>The Site</h1><nav>{menu}</nav></header><div class="ad">{noise}</div>
        <main><article><header><h1>{title}</h1><p>{noise}</p></header>{body}
        <div class="share-bar">{noise}</div><section id="comments">{comments}</section></article>
        <aside><p>{noise}</p></aside></main><footer>&copy; {noise}</footer></body></html>""",
    "opaque": """<div class="x"><div class="a">{menu}</div><div class="b"><p>{legal}</p></div>
        <div class="c"><div class="d"><h1>{title}</h1><div class="e">{body}
        <p>Tell your friends about us.</p></div></div><div class="f"><p>{noise}</p></div>
        <div class="g">{comments}</div></div><div class="h">All rights reserved</div></div>""",
    "unlabelled": """<div>{menu}</div><div><p>{legal}</p></div><div><h2>{title}</h2>{body}</div>
        <div><p>{noise}</p></div><div>Imprint</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}
        <tr><td>Imprint</table></form>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    rng = Random(seed)
    title, *paragraphs = (random_text(rng, n) for n in [5, *[40] * rng.randint(2, 5)])
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="<ul>" + f'<li><a href="/{seed}">{random_text(rng, 2)}</a>' * 6 + "</ul>",
        legal=random_text(Random(0), 400),
        noise=random_text(rng, 12),
        comments="".join(
            f'<div class="k"><h4>{random_text(rng, 1)}</h4><p>{random_text(rng, 30)}</p></div>'
            for _ in range(rng.randint(0, 9))
        ),
    )
    return html, "\n".join([title, *paragraphs])


def articles(*pages: str) -> list[str]:
    trees = [parse(html) for html in pages]
    wrapper = Wrapper(trees)
    return [wrapper.article(tree)[0] for tree in trees]


def test_tree_matching_respects_order_and_depth():
    def match_score(left_html: str, right_html: str) -> float:
        return match(Slot(parse(left_html), 0), Slot(parse(right_html), 1), {}) / 3

    assert (
        match_score("<h1></h1><div><p></div>", "<h1></h1><ul></ul><div><p></div>") == 4
    )
    assert match_score("<h1></h1><div><p></div>", "<div><p></div><h1></h1>") == 3
    assert match_score("<div><p></div>", "<p>") == 1


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("count", [3, 12])
def test_extracts_article_without_boilerplate(layout, count):
    pages, expected = zip(
        *(make_page(layout, seed) for seed in range(1, count + 1)), strict=True
    )
    assert articles(*pages) == list(expected)


def test_detecting_long_boilerplate_requires_multiple_pages():
    html, expected = make_page("unlabelled", 1)
    assert articles(html) != [expected]
    assert articles(html, make_page("unlabelled", 2)[0])[0] == expected


@pytest.mark.parametrize("layout", ["semantic", "table"])
def test_article_on_duplicate_pages_is_not_treated_as_boilerplate(layout):
    html, expected = make_page(layout, 1)
    assert articles(html, html, html) == [expected] * 3


def test_preserves_paragraph_shared_by_two_articles():
    pages = [f"<article><h1>{n}</h1><p>Shared.<p>Own text {n}.</article>" for n in "AB"]
    assert articles(*pages) == ["A\nShared.\nOwn text A.", "B\nShared.\nOwn text B."]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("just  text", "just text"),
        (
            "<p>a &amp;amp; &#233;\n\t<b>b</b>c &lt;i&gt;<p><i>d<br>e",
            "a &amp; é bc <i>\nd\ne",
        ),
        ("<b><p>one</b> block</p></div></p><p>cut <a hre", "one block\ncut"),
        ("<div>before<p>inside</p>after</div>", "before\ninside\nafter"),
        (
            "<p>a<!-- no --><script>no</script><span hidden>no</span><button>no</button>b",
            "ab",
        ),
        ("<nav>Menu</nav><article></article><footer>Footer</footer>", ""),
        (
            "<article><p>x</p><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "x\na\nb\nc\nd",
        ),
    ],
)
def test_extracts_text_from_single_page(html, expected):
    assert articles(html) == [expected]


def test_malformed_html_does_not_raise():
    rng = Random(1)
    fragments = "<p> </p> <div> </div> <a> </a> <li> <td> <svg> </svg> <br/> <![x <!-- --> &# < ' text"
    for _ in range(300):
        assert (
            len(
                articles(
                    *("".join(rng.choices(fragments.split(), k=30)) for _ in "abc")
                )
            )
            == 3
        )


def test_deep_and_wide_pages_are_not_truncated():
    assert articles("<div>" * 5000 + "deep") == ["deep"]
    words = [random_text(Random(seed), 3000).split() for seed in (1, 2)]
    wide_pages = [
        "".join(f'<p class="{word}">{word}{n}</p>' for word in words[n]) for n in (0, 1)
    ]
    assert [len(text.split("\n")) for text in articles(*wide_pages)] == [3000, 3000]


def test_long_sibling_alignment_matches_full_dp_table():
    rng = Random(1)

    def make_siblings(count: int) -> list[Slot]:
        tags = rng.choices(["div", "section"], k=count)
        contents = ["x", "<p>x", "<h2>x</h2><p>x"]
        html = "".join(
            f'<{tag} class="{random_text(rng, 1)}">{rng.choice(contents)}</{tag}>'
            for tag in tags
        )
        return [Slot(child, 0) for child in parse(html).children]

    for sizes in [(65, 64), (200, 90), (3, 1500), (1, 4200), (4200, 1)]:
        left_slots, right_slots = map(make_siblings, sizes)
        dp_row = [0] * (len(right_slots) + 1)
        for left in left_slots:
            prev_row, dp_row = dp_row, [0]
            for j, right in enumerate(right_slots):
                dp_row.append(
                    max(
                        dp_row[j], prev_row[j + 1], prev_row[j] + match(left, right, {})
                    )
                )
        weight, pairs = align(left_slots, right_slots, {})
        assert (
            weight
            == dp_row[-1]
            == sum(match(left_slots[i], right_slots[j], {}) for i, j in pairs)
        )
        assert all(
            list(indices) == sorted(set(indices))
            for indices in zip(*pairs, strict=True)
        )


def test_extracts_article_for_every_row(spark, no_broadcasts):
    rows = [
        (n, f"https://big.example/{n}", *make_page("opaque", n)) for n in range(1, 100)
    ]
    rows += [
        (n, f"HTTP://Small.example:80/{n}", *make_page("table", n))
        for n in range(100, 104)
    ]
    rows += [
        rows[0],
        (None, None, "<p>😀 é</p>", "😀 é"),
        (7, "?", None, ""),
        (8, "", "", ""),
    ]
    pages_df = create_small_df(spark, rows, f"{PAGES.ddl}, text string").selectExpr(
        "*", "1 as host"
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert collect_row_counts(
        extract_articles(pages_df).drop("content_path")
    ) == Counter(expected)
    assert extract_articles(pages_df.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def expected_article(html: str) -> str:
        inner_html = html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_rows(read_table(spark, sample_dir, PAGES))
    actual = collect_rows(
        run_article_texts(spark, sample_dir).select("page_id", "text")
    )
    assert dict(actual) == {
        page_id: expected_article(html or "") for page_id, _, html in pages
    }
