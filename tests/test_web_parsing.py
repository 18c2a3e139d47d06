"""HTML tree building, link and span extraction, and day-first dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wordloom.functions import html as H
from wordloom.functions.dates import parse_day_first

ARTICLE = """<!DOCTYPE html><html><head><title>t</title>
<script>var x = "<p>" + y + "</p>";</script><style>p { margin: 0 }</style></head><body>
<div class="meta post-date"><span>3rd Mar 2023</span> <span>edited</span></div>
<article><p>First &amp; <b>bold
<p>Second&nbsp;para<br> line</p>
<!-- <p>comment</p> -->
<div class="ad"><p>Ad text</p></div>
<p>Last</article><footer><p>&copy; x</p></footer></body></html>"""

ARCHIVE = """<html><body><main>
<div class="item list-title"><h2><span><a href="/p/1/a">A</a></span></h2></div>
<div class="item list-title"><h2><a href="/p/2/b">two levels</a></h2></div>
<div class="list-title"><h2><span><a>no href</a></span></h2></div>
<div class="list-title"><h2><span><a href="https://x.test/p/3">abs</a></span></h2></div>
</main></body></html>"""


def test_paragraphs_follow_implied_end_tags_and_skip_comments_and_scripts():
    root = H.parse(ARTICLE)
    assert H.paragraphs(root) == ["First & bold\n", "Second\xa0para line", "Ad text", "Last", "© x"]


def test_stray_end_p_makes_an_empty_paragraph():
    assert H.paragraphs(H.parse("<div>a</div></p><p>b</p>")) == ["", "b"]


def outline(node):
    """The tree as nested text, for comparison."""
    return "".join(c if isinstance(c, str) else f"<{c.tag}>{outline(c)}</{c.tag}>" for c in node.children)


def test_formatting_that_ends_inside_a_block():
    cases = {
        "<b><p>x</b>y</p>": "<b></b><p><b>x</b>y</p>",
        "<p>1<b>2<i>3</b>4</i>5</p>": "<p>1<b>2<i>3</i></b><i>4</i>5</p>",
        "<a>1<div>2<div>3</a>4</div>5</div>": "<a>1</a><div><a>2</a><div><a>3</a>4</div>5</div>",
        "<b>1<i>2<p>3</b>4": "<b>1<i>2</i></b><i><p><b>3</b>4</p></i>",
        "<i>a</b>c</i>": "<i>ac</i>",
    }
    for page, want in cases.items():
        assert outline(H.parse(page)) == want, page
    assert H.paragraphs(H.parse("<b><p>x</b>y</p>")) == ["xy"]


def test_tables_imply_rows_and_move_other_content_out():
    cases = {
        "<table><tr><td>a<td>b<tr><th>c</table>d": "<table><tbody><tr><td>a</td><td>b</td></tr><tr><th>c</th></tr></tbody></table>d",
        "<div><table><p>x</p><td>y</table></div>": "<div><p>x</p><table><tbody><tr><td>y</td></tr></tbody></table></div>",
        "<table>lost<thead><tr><td><p>in</table>": "lost<table><thead><tr><td><p>in</p></td></tr></thead></table>",
        "a<td>b</td>c": "abc",
        "<table><td><b>1</td><td>2</table>3": "<table><tbody><tr><td><b>1</b></td><td>2</td></tr></tbody></table>3",
        "<table><tr><td><table><tr><td>1</table>2": "<table><tbody><tr><td><table><tbody><tr><td>1</td></tr></tbody></table>2</td></tr></tbody></table>",
    }
    for page, want in cases.items():
        assert outline(H.parse(page)) == want, page


def test_template_content_is_not_part_of_the_page():
    assert H.paragraphs(H.parse("<template><p>no</p></template><p>yes</p>")) == ["yes"]


def test_spans_inside_date_container():
    assert H.spans_in(H.parse(ARTICLE), "post-date") == ["3rd Mar 2023", "edited"]


def test_links_exactly_three_levels_down():
    assert H.links_below(H.parse(ARCHIVE), "list-title", 3) == ["/p/1/a", "https://x.test/p/3"]


def test_day_first_dates(spark):
    values = [
        ("3rd Mar 2023", dt.date(2023, 3, 3)),
        ("03/04/2021", dt.date(2021, 4, 3)),
        ("4.7.2022", dt.date(2022, 7, 4)),
        ("14 May. 2022", dt.date(2022, 5, 14)),
        ("9th April, 2021", dt.date(2021, 4, 9)),
        ("  11-04-2022 ", dt.date(2022, 4, 11)),
        ("March 4, 2022", None),
        ("yesterday", None),
        ("31/02/2021", None),
        ("1 Sept 2020", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "value string")
    got = {r["value"]: r["d"] for r in df.select("value", parse_day_first(F.col("value")).alias("d")).collect()}
    for value, want in values:
        assert got[value] == want, value
