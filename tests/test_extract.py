"""Body extraction rules on small invented pages."""

from __future__ import annotations

import pyarrow as pa

from cinewire.operators.extract import FALLBACK, body_text, body_text_udf, extract_body

P21 = "x" * 21
P20 = "y" * 20


def test_part_length_threshold():
    html = f"<p>{P20}</p><p>{P21}</p>"
    assert extract_body(html) == (FALLBACK, P21)


def test_container_needs_more_than_200_chars():
    short = "a" * 200
    long = "b" * 201
    assert extract_body(f'<div class="post-content"><p>{short}</p></div>') == (FALLBACK, short)
    assert extract_body(f'<div class="post-content"><p>{long}</p></div>') == (".post-content", long)


def test_cascade_skips_short_container_and_uses_next():
    body = "c" * 250
    html = (f'<div class="post-content"><p>{P21}</p></div>'
            f'<article><div class="content"><h2>{body}</h2></div></article>')
    assert extract_body(html) == ("article .content", body)


def test_only_first_match_of_a_selector_counts():
    body = "d" * 250
    html = (f'<div class="article-content"><p>{P21}</p></div>'
            f'<div class="article-content"><p>{body}</p></div>')
    rule, text = extract_body(html)
    assert rule == FALLBACK and text == f"{P21} {body}"


def test_descendant_selector_needs_ancestor():
    body = "e" * 250
    html = f'<div class="content"><p>{body}</p></div><main><section><article><p>{body}</p></article></section></main>'
    assert extract_body(html)[0] == "main article"


def test_text_nodes_strip_and_join_without_separator():
    html = "<p>  alpha beta gamma <b>delta</b> epsilon zeta  </p>"
    assert extract_body(html) == (FALLBACK, "alpha beta gammadeltaepsilon zeta")


def test_scripts_comments_entities():
    html = ("<p>Fish &amp; chips are tasty today<script>var s = '</p>' + 'x';</script>"
            "<!-- a comment that is long enough --></p>")
    assert extract_body(html) == (FALLBACK, "Fish & chips are tasty today")


def test_a_new_paragraph_ends_an_unclosed_one():
    assert extract_body(f"<p><b>{P21}<p>{P21}</p>") == ("fallback", f"{P21} {P21}")
    lines = [f"paragraph number {k:05d} of many" for k in range(10_000)]
    assert extract_body("<p>" + "<p>".join(lines))[1] == " ".join(lines)


def test_empty_and_null_pages():
    assert extract_body("") == ("", "")
    assert extract_body(None) == ("", "")


def test_udf_matches_python(spark):
    pages = [(f"<p>{P21}</p>",), (None,), (f'<div class="post-content"><p>{"z" * 201}</p></div>',)]
    df = spark.createDataFrame(pages, "html string")
    got = [tuple(r[0]) for r in df.select(body_text("html")).collect()]
    assert got == [extract_body(h) for (h,) in pages]


def test_texts_are_handed_back_before_all_pages_are_parsed():
    pages = [f"<p>{P21} {k}</p>" for k in range(1000)] + [None]
    first, *others = body_text_udf().func(iter([pa.array(pages, pa.string())]))
    assert len(first) < 200
    got = [(r["rule"], r["text"]) for part in (first, *others) for r in part.to_pylist()]
    assert got == [extract_body(html) for html in pages]
