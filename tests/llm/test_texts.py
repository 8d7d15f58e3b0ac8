"""Page text and personal data, on made-up pages, addresses and numbers."""

from __future__ import annotations

import random
import re

from sphaera.llm.html_text import extract_text, main_text
from sphaera.llm.personal_data import find_personal_data, passes_luhn, pattern_spans, written

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu entry</a></li></ul></nav><div class="ad">Buy this, now.</div>
<article><h1>A &amp; B</h1><p>First  paragraph, with text.<br>More of it, too.<p>Second <b>one, unclosed.</p><p>Short.</p></article>
<div id="comments"><p>I liked this text, very much, and wrote a long reply, to say so.</p></div>
<footer>&copy; someone, some day.</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "A & B\nFirst paragraph, with text. More of it, too.\nSecond one, unclosed.\nShort."
    assert [main_text(t) for t in (None, "", "plain", '<a href="x', "<p>1 < 2")] == ["", "", "plain", "", "1 < 2"]


LONG = "A long sentence of the text, with commas, and a stop. " * 8
LEAD = "The lead of the text, in one sentence, says what it is about."


def test_text_beside_the_longest_element_stays():
    body = f"<p>{LONG}</p><p>{LONG}</p>"
    for inner in (f"<div class=body>{body}</div>", f"<section>{body}</section>", f"<blockquote>{body}</blockquote>", f"<ul><li>{LONG}<li>{LONG}</ul>"):
        for outer in ("article", "main", "div"):
            page = f"<html><body><nav>Menu</nav><{outer}><h1>Title</h1><p>{LEAD}</p>{inner}<p>{LEAD}</p></{outer}></body></html>"
            assert main_text(page).split("\n") == ["Title", LEAD, LONG.strip(), LONG.strip(), LEAD]


def test_labelled_wrappers_of_the_text_stay():
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LEAD}</p>"
    expected = ["Title", LONG.strip(), LEAD]
    side = "<div class=sidebar><p>Some other text, at the side.</p></div>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class='post has-sidebar'", "form action=page.aspx", "div id=widget"):
        for inner in (f"<article>{text}</article>", f"<div>{text}</div>"):
            page = f"<html><body><{wrapper}>{inner}{side}</{wrapper.split()[0]}></body></html>"
            assert main_text(page).split("\n") == expected
    assert main_text(f"<body><article>{text}</article><form><p>{LEAD}</p></form></body>").split("\n") == expected


def test_labelled_parts_and_link_lists_go():
    """Comments, adverts and notices under common class names, and an unnamed list of links, inside and after the article."""
    text = f"<h1><a href=/>Title</a></h1><p>{LONG}</p><p>{LEAD}</p>"
    names = "comment-list comments-area ad-container ad-slot cookie-bar related-posts comments__thread newsletter-box share_links".split()
    parts = [f"<div class='{name}'><p>{LEAD} I say so, too.</p></div>" for name in names] + ["<ul>" + "<li><a href=/x>Another story, to read</a>" * 6 + "</ul>"]
    for part in parts:
        for page in (f"<article>{text}{part}</article>", f"<article>{text}</article>{part}", f"<div class=post>{text}</div>{part}"):
            assert main_text(f"<html><body>{page}</body></html>").split("\n") == ["Title", LONG.strip(), LEAD], part


def test_one_row_per_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (2, None, None, 0), (2, None, None, 0)], "page_id long, url string, html string, text int")
    rows = extract_text(pages).collect()
    assert sorted((r["page_id"], r["n_chars"]) for r in rows) == [(1, len(main_text(PAGE))), (2, 0), (2, 0)]


PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(x) <= 255 for x in s.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and passes_luhn(d)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
]


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice("012@@..+-- ()ab.5") for _ in range(rng.randint(0, 60)))
        expected = [
            (k, m.start(), m.end())
            for k, (pattern, sound) in enumerate(PATTERNS)
            for m in re.finditer(pattern, text)
            if sound(m[0], re.sub(r"\D", "", m[0]))
        ]
        assert pattern_spans(text)[0] == expected
    assert pattern_spans("1" * 200_000 + "@" + "a" * 200_000)[0] == []


def test_found_values_are_added_and_patterns_stay(spark):
    rng = random.Random(4)
    cards = ["".join(rng.choice("0123456789") for _ in range(16)) for _ in range(400)]
    rows = [(i, f"pay with {c} or call +1 (555) 555-{i:04d} or a.b{i}@mail.example, room {i % 50}") for i, c in enumerate(cards)]
    rows += [(1000, None), (1001, "no such thing here"), (None, "x@y.example")]
    out = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(out) == len(rows)
    for i, text in rows:
        base = set(filter(None, written(pattern_spans(text or "")[0]).split(",")))
        assert base <= set(out[i]["spans"].split(",")) and (i not in (1000, 1001) or out[i]["spans"] == "")
    assert sum("card:9:25" in out[i]["spans"] for i in range(400)) > 380


def test_texts_without_digits_hold_nothing(spark):
    """Plain prose, only nulls, an empty table, and a partition without digits beside one with an address."""
    prose, address = (1, "Nothing to be found in here."), (2, "x@y.example")
    for rows in ([prose], [(1, None), (2, None)], [], [prose] * 3 + [address]):
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        found = find_personal_data(docs.unionByName(docs.where("doc_id = 1"))).collect()
        assert {r["spans"] for r in found} <= {"", "email:0:11"} and sum(r["n_email"] for r in found) == rows.count(address)
