"""Main text of small made-up pages: wrappers around the article, several articles, templates, deep nesting."""

import pytest

from compoundry.llm.main_text import extracted, main_text

WORDS = "river stone lamp cloud paper garden window bridge copper violin".split()


def story(k: int, part: int = 0) -> str:
    """An invented paragraph that no other (k, part) has."""
    return f"The {WORDS[k % 10]} of {WORDS[k // 10 % 10]} town {WORDS[part % 10]} number {'x' * (k + 1)} was told again that evening."


@pytest.fixture(scope="module")
def texts(spark):
    def run(pages: list[tuple[str, str]]) -> list[str]:
        rows = [(i, f"http://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
        found = extracted(spark.createDataFrame(rows, "id long, url string, html string").repartition(3), "id", "url", "html")
        return [r.text for r in found.orderBy("id").collect()]

    return run


@pytest.mark.parametrize(
    "page",
    [
        '<form id="aspnetForm"><div class="menu">Home</div><div>{}</div></form>',
        '<div class="content-sidebar-wrap"><div>{}</div><div class="sidebar">Other</div></div>',
        '<div class="content-sidebar-wrap"><article class="post comments-open">{}</article><aside>Other</aside></div>',
        '<article class="post comments-open">{}</article><div id="comments">' + "<p>A long reader comment.</p>" * 20 + "</div>",
        '<nav><ul><li>Home</ul></nav><article><header class="entry-header">{}</header></article>',
    ],
)
def test_marked_wrappers_around_the_article_stay(page):
    assert main_text(page.format(f"<p>{story(1)}</p>")) == story(1)


def test_all_articles_and_the_lead_stay_in_page_order():
    many = "".join(f"<article><p>{story(k)}</p></article>" for k in range(4))
    assert main_text(f"<nav>Home</nav>{many}") == "\n".join(story(k) for k in range(4))
    body = "".join(f"<p>{story(k)}</p>" for k in range(20))
    assert main_text(f"<h1>Title</h1><p>Lead</p><div>{body}</div>").split("\n") == ["Title", "Lead", *[story(k) for k in range(20)]]


def test_new_layouts_odd_pages_and_copies_on_large_hosts(texts):
    old = [f"<div class=a>Old notice.</div><p>{story(k)}</p>" for k in range(60)]
    old[7] = old[7].replace("Old notice.", "Another notice.")
    new = [f"<div class=b><p>New notice.</p></div><p>{story(k)}</p>" for k in range(60, 80)]
    copies = [f"<h1>Title</h1><p>{story(5)}</p><div>Seen {k} times</div>" for k in range(12)]
    got = texts([("a.example", h) for h in old + new] + [("b.example", h) for h in copies])
    expected = [story(k) for k in range(80)]
    expected[7] = f"Another notice.\n{expected[7]}"
    assert got[:80] == expected
    assert got[80:] == [f"Title\n{story(5)}\nSeen {k} times" for k in range(12)]


@pytest.mark.parametrize("n", [2, 3, 9])
def test_small_hosts_lose_unmarked_boilerplate(texts, n):
    page = "<div><a>Home</a> <a>News</a></div><h1>{}</h1><p>{}</p><p>{}</p><div>All rights reserved by the makers of this page.</div>"
    got = texts([("c.example", page.format(WORDS[k], story(k), story(k, 1))) for k in range(n)])
    assert got == [f"{WORDS[k]}\n{story(k)}\n{story(k, 1)}" for k in range(n)]


def test_thousands_of_unclosed_elements(texts):
    deep = "<div>" + "<font><span class=menu>x</span><span>y" * 5000 + "<div>" * 5000 + story(1)
    assert texts([("d.example", deep), ("d.example", f"<p>{story(2)}</p>")]) == ["y" * 5000 + "\n" + story(1), story(2)]


@pytest.mark.parametrize(
    "part, expected",
    [
        ('<p>See <a href="/item?id=share">the other page</a> for more</p>', "See the other page for more"),
        ('<p data-id="notice">A paragraph.</p>', "A paragraph."),
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<h2 id="search-trees">Search trees</h2>', "Search trees"),
        ('<section id="comments-on-method"><p>We chose it.</p></section>', "We chose it."),
        ('<div id="comments"><p>Nice.</p></div>', ""),
        ('<div class="left-sidebar"><p>Other pages.</p></div>', ""),
    ],
)
def test_only_names_made_of_aside_words_mark_an_element(part, expected):
    got = main_text(f"<article><p>{story(1)}</p>{part}</article>")
    assert got == f"{story(1)}\n{expected}".strip()


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div>{}</div>", "{}"])
def test_headings_that_articles_share_stay(texts, frame):
    body = "<h2>Introduction</h2><p>{}</p><h2>Results</h2><p>{}</p>"
    pages = [frame.format(body.format(story(k), story(k, 1))) + "<div><p>Printed with care.</p></div>" for k in range(4)]
    assert texts([("e.example", p) for p in pages]) == [f"Introduction\n{story(k)}\nResults\n{story(k, 1)}" for k in range(4)]


def test_null_pages_repeated_rows_and_an_empty_table(spark):
    rows = [(1, None, None), (None, "http://f.example/", "<p>One.</p>"), (None, "http://f.example/", "<p>One.</p>"), (2, "", "")]
    pages = spark.createDataFrame(rows, "id long, url string, html string")
    got = extracted(pages, "id", "url", "html").collect()
    assert sorted((r.id or 0, r.text) for r in got) == [(0, "One."), (0, "One."), (1, ""), (2, "")]
    assert extracted(pages.limit(0), "id", "url", "html").count() == 0
