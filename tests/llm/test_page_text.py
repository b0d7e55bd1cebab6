"""Main text of web pages, on pages made up for the tests."""

import random

import pytest

from tabulon.llm.html_lines import ARTICLE, FRAME, OPEN, text_blocks
from tabulon.llm.line_alignment import common_lines
from tabulon.llm.page_text import extract_text

PAGES = "page_id long, url string, html string, host string"


def test_common_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        return row[-1]

    draw = random.Random(4)
    for _ in range(500):
        kinds = draw.choice([1, 3, 20])
        a, b = ([draw.randint(0, kinds) for _ in range(draw.randint(0, 30))] for _ in range(2))
        found = common_lines(a, b)
        rest = iter(b)
        assert found == sorted(set(found)) and all(any(a[i] == y for y in rest) for i in found)
        assert len(found) == longest(a, b)


@pytest.mark.parametrize("html, blocks", [
    ("<p>one<br>two &lt;b&gt; \n <i>x</i>y<p class=ad>buy<p>three", [("one two <b> xy", OPEN), ("buy", FRAME), ("three", OPEN)]),
    ("<div class='has-sidebar'><ul><li>a<li class='shareBox'>b<li>c</ul></div>", [("a", OPEN), ("b", FRAME), ("c", OPEN)]),
    ("<header>site</header><article><header>title</header>text<footer>by</footer><div id=comments><p>me too</div></article>",
     [("site", FRAME), ("title", ARTICLE), ("text", ARTICLE), ("by", FRAME), ("me too", FRAME)]),
    ("<script>x = '<p>no</p>'</script><style>p{}</style><!-- <p>no -->1 < 2 &amp 3<textarea><p>no</textarea>", [("1 < 2 & 3", OPEN)]),
    ("<p title='a > b'>q</p><p hidden>no</p><svg/>z<b unfinished", [("q", OPEN), ("no", FRAME), ("z", OPEN)]),
    ("<!-- never ends <p>no", []), ("", []), (" \n ", []),
])
def test_blocks_of_broken_and_odd_markup(html, blocks):
    assert [(text, kind) for text, kind, _ in text_blocks(html)] == blocks


def page(*lines):
    return "".join(f"<p>{line}</p>" for line in lines)


def test_lines_shared_with_the_nearest_page_go(spark):
    site = ["Home", "Prices", "Call us"]
    own = {n: [f"story {n} " + "abc " * 20, f"more on {n}"] for n in range(2500)}  # more than two blocks of neighbours
    rows = [(n, f"https://a.example/news/{n:05}?x=1", page(site[0], site[1], *text, site[2]), "kept") for n, text in own.items()]
    rows += [(3000, "https://a.example/news/00007", rows[7][2], "a copy"), (3001, "https://b.example/", page("Home", "alone"), "alone"),
             (3002, None, None, None), (3003, "https://a.example/x", "", "empty"), (None, "no address", page("text"), None),
             (3005, "https://a.example/news/1", "<nav>Home</nav><article><p>Home</p><p>marked</p></article>", "marked")]
    found = {r.page.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(found) == len(rows)
    assert {n: found[n] for n in own} == {n: "\n".join(" ".join(line.split()) for line in text) for n, text in own.items()}
    assert found[3000] == found[7] and found[3001] == "Home\nalone" and found[3005] == "Home\nmarked"
    assert found[3002] == found[3003] == "" and found[None] == "text"


def test_marked_article_that_other_pages_share_is_not_the_main_text(spark):
    offer = "<article>" + page("Our offer of the week", "It is long " * 30) + "</article>"
    rows = [(n, f"https://a.example/{n}", f"{offer}<article>{page(f'story {n} ' + 'abc' * 60, 'quoted by all')}</article>", "") for n in range(3)]
    found = {r.page.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {n: f"story {n} {'abc' * 60}\nquoted by all" for n in range(3)}


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], PAGES)).collect() == []


def test_very_long_page_stays_whole(spark):
    lines = [f"line {n} of a long page" for n in range(30_000)]
    rows = [(1, "https://a.example/1", page("Home", *lines), ""), (2, "https://a.example/2", page("Home", "short"), "")]
    found = {r.page.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {1: "\n".join(lines), 2: "short"}
