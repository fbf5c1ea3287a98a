import random
import time

import pytest

from readsmith.llm.html_text import extract_text, page_text

CASES = {
    "<p>One<p>two &amp; three<br>four": "One\n\ntwo & three\nfour",
    "<head><title>no</title><style>p{}</style><p>yes</p>": "yes",
    "a<!-- <p>b --> c<script>if (1 < 2) '</p>'</script>d": "a cd",
    "<ul><li>a<li>b <b>c</b><ol start=3><li>x<li>y</ol><li>d</ul>e": "- a\n- b c\n  3. x\n  4. y\n- d\n\ne",
    "<table><tr><th>Name<th>No<tr><td>apple<td>7<tr><td>fig</td><td>12</td></tr></table>after": "Name   No\napple  7\nfig    12\n\nafter",
    "<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>": "in  ner  out",
    "<div>a</div><div>b</div>": "a\nb", "<div hidden>x</div>y<p style='display: none'>z</p>": "y", "<pre>a\n  b</pre>": "a\n  b",
    "<dl><dt>t<dd>d<dt>u</dl>": "t\nd\nu", "1 < 2 &lt; 3": "1 < 2 < 3", "</p></div>x</td></table>": "x", "<a title=\"a>b\" x='>'>k</a>": "k", "<p": "", "a<b c=\"": "a", "": "",
    "<textarea>a <b>c</textarea>": "a <b>c", "<div><table><tr><td>a</div>b</table>c</div>d": "ab\n\nc\nd", "<select><option>a<option>b</select>": "a\nb",
    "<h1>T</h1>text<hr>more": "T\n\ntext\n\nmore", "x<title>İ</title>y": "xy",
    "x<title>İ</TITLE>y": "xy", "İ<SCRIPT>a</SCRIPT>b<style>c</STYLE >d<textarea>e</TextArea>f": "İbdef",
    "<div style='visibility:hidden'>a<p style='visibility: visible'>b</p>c</div>d": "b\n\nd", "<div style='display:none'>a<p style='visibility:visible'>b</div>d": "d",
    "<details>a<summary>b <i>c</i></summary><p>d<summary>e</summary></details>f": "b c\nf", "<details open><summary>b</summary>d</details>f": "b\nd\nf",
    "<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>": "ab    c\nd  e  f", "<table><tr><td rowspan=2>ab<td>c<tr><td>d<tr><td>e<td>f</table>": "ab  c\n    d\ne   f",
    "<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    f"<table><tr><td>{'x' * 50}<td>b<td>c<tr><td>dd<td>e<td>f</table>": f"{'x' * 50}\n    b  c\ndd  e  f",
    "<table><tr><td colspan=2>a long title<td>c<tr><td>d<td>e<td>f</table>": "a long title  c\nd  e          f",
}


@pytest.mark.parametrize("source", CASES)
def test_layout(source):
    assert page_text(source) == CASES[source]


def test_deep_lists_and_wide_tables():
    deep = page_text("<ol><li>x<li></li>" * 60 + "<li>y<li><li>z")
    assert deep.count(". x") == 60 and deep.count(". y") == 1 and deep.count(". z") == 1
    cells = "".join(f"<td>{i:030d}" for i in range(100))
    assert page_text(f"<table><tr>{cells}<tr>{cells}</table>").split() == [f"{i:030d}" for i in range(100)] * 2


def test_any_tag_soup_keeps_its_visible_words():
    """Random, mostly broken markup, made up for the test."""
    rnd = random.Random(3)
    tags = "p div li ul ol table tr td th tbody b a br hr dl dt dd caption h1 pre option select span body html".split()
    for _ in range(3000):
        words, source = [], ""
        for i in range(rnd.randint(0, 25)):
            source += f"<{rnd.choice(['', '/'])}{rnd.choice(tags)}>"
            if rnd.random() < 0.5:
                words.append(f"w{i}")
                source += words[-1] + " "
        got = page_text(source)
        assert all(got.count(w) >= 1 for w in words), source


def test_time_follows_length():
    for piece in ("<div>", "<li>", "<table><tr><td>x", "<a x='", "<!--", "</p>", "<b></div>", "<p>x", "< ", "<ul><li>x", "<script>", '<a b="c', "<table><tr><td>x<td>y",
                  "<td colspan=1000 rowspan=9>x", "<table><tr><td rowspan=65534>x<td>y</table>", "<details><summary>x", "<ol><li>x"):
        began = time.time()
        page_text(piece * 20_000)
        assert time.time() - began < 5, piece


def test_odd_pages(spark):
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (None, None, "x"), (2, "", None)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((str(r.page_id), r.text) for r in got if r.text is not None) == [("1", "a"), ("1", "a"), ("2", "")]
    assert len(got) == 4
