"""Main text of small pages, web archives read back, and merged runs."""

from __future__ import annotations

import hashlib
import random
from base64 import b32encode

from quarry.llm import html_text, web_archive

ARTICLE = "<p>The first paragraph has a good number of words in it.</p><p>So has the second &amp; last one.</p>"
TEXT = "The first paragraph has a good number of words in it. So has the second & last one."


def test_article_is_found_among_other_parts():
    menu = "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>"
    for page in (
        f"<nav>{menu}</nav><article>{ARTICLE}</article><footer>Imprint and more words here</footer>",
        f"<div id=menu>{menu}</div><div class='post body'>{ARTICLE}</div><div class=sidebar>{menu}</div>",
        f"<main>{ARTICLE}</main><section class=comments><p>{'I do not agree at all. ' * 9}</p></section>",
        f"<form>Search <input></form><article>{ARTICLE.replace('</p>', '')}</article><script>let x = '<p>';</script>",
        f"<div class=cookie-notice>We use cookies.</div><div><div>{ARTICLE}</div></div>",
    ):
        assert html_text.main_text(page) == TEXT


def test_unlabelled_parts_of_pages_without_links_are_left_out():
    advert = "<div>Our new shoes are in the shops now.</div>"
    paragraphs = [f"Paragraph {i} tells {'a little more of ' * (4 + i % 3)}the story." for i in range(8)]
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    for page in (f"{advert}<article>{body}</article>", f"<div>{body}</div>{advert}", f"<div><div>{body}</div>{advert}</div>"):
        assert html_text.main_text(page) == " ".join(paragraphs)
    # A headline and a shorter section beside the densest one belong to the article.
    parts = f"<h1>News</h1><section>{body}</section><section><p>{paragraphs[0]}</p><p>Then it</p><p>{paragraphs[1]}</p>"
    assert html_text.main_text(parts + paragraphs[2] + "</section>" + advert) == " ".join(
        ["News", *paragraphs, paragraphs[0], "Then it", *paragraphs[1:3]])


def test_bare_text_beside_blocks_is_kept():
    lines = [f"Line {i} of the story goes on {'and on ' * (8 + i % 4)}until it ends." for i in range(30)]
    items = [f"Point {i} is a short one in a short list." for i in range(4)]
    points = f"<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul>"
    bare = "<br>".join(lines).replace("Line 7 of", "<a href=/7>Line 7</a> <i>of</i>")
    for page in (f"<div>{bare}{points}</div>", f"<font>{bare}{points}</font>", f"{bare}<div>{points}</div>"):
        assert html_text.main_text(page) == " ".join(lines + items)
    assert html_text.main_text(f"<div>{' '.join(lines)}{points}</div>") == " ".join(lines + items)


def test_marked_wrappers_of_the_article_are_kept():
    advert = "<div class='ad-slot top'>New shoes</div>"
    for names in ("content-sidebar-wrap", "layout has-sidebar", "page no-sidebar", "post comments-open", "widget"):
        for inner in (f"<article>{ARTICLE}</article>", f"<main>{ARTICLE}</main>", ARTICLE):
            assert html_text.main_text(f"{advert}<div class='{names}'>{inner}</div>") == TEXT
            assert html_text.main_text(f"<main><div class='{names}'>{inner}</div>{advert}</main>") == TEXT
    assert html_text.main_text(f"<form id=page>{advert}{ARTICLE}<input></form>") == TEXT
    assert html_text.main_text(f"<div>{ARTICLE}</div><div id=comments><p>{'I do not agree. ' * 30}</p></div>") == TEXT
    # Teasers and comments in article elements do not make their part the article.
    other = "<article><p>I do not agree.</p></article>"
    for names in ("related-posts", "comments-area", "site-footer"):
        assert html_text.main_text(f"<article>{ARTICLE}</article><div class={names}>{other * 9}</div>") == TEXT


def test_text_of_odd_pages():
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<br><div></div>") == ""
    assert html_text.main_text("no tags at&nbsp;all") == "no tags at all"
    assert html_text.main_text("<p>one<b>two</b> three</i></p></div><p>four") == "onetwo three four"
    assert html_text.main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def pages(spark):
    rows = [(1, "http://a.org/x", "<p>same</p>"), (2, "http://a.org/y", "<p>same</p>"), (3, None, None),
            (4, "http://b.a.org/\nz", ""), (5, "http://a.org/x", "é \r\n\r\nWARC/1.1\r\n\r\n"), (5, "u", "twice"),
            (None, "http://[bad", "<p>same</p>"), (6, "HTTP://WWW.A.ORG/x?q=1", "y" * 300_000)]
    return spark.createDataFrame([(*r, "k") for r in rows], "page_id bigint, url string, html string, digest string")


def test_extraction_keeps_every_row(spark):
    rows = html_text.extract_main_text(pages(spark)).collect()
    assert len(rows) == 8 and all(r.n_chars == len(r.text) for r in rows)
    assert html_text.extract_main_text(pages(spark).limit(0)).count() == 0


def archived(spark, tmp_path, name: str, **options):
    path = f"{tmp_path}/{name}"
    web_archive.write_archives(pages(spark), path, "2024-01-01T00:00:00Z", **options)
    return web_archive.merge_captures(web_archive.read_archives(spark, path)).collect()


def test_archives_round_trip(spark, tmp_path):
    rows = archived(spark, tmp_path, "all")
    want = {(p.page_id, b32encode(hashlib.sha1((p.html or "").encode()).digest()).decode(),
             len((p.html or "").encode())) for p in pages(spark).collect()}
    assert {(r.page_id, r.payload_digest, r.payload_bytes) for r in rows} == want and len(rows) == 8
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in rows}
    assert kinds[1] == ("revisit", 2) and kinds[None] == ("revisit", 2) and kinds[2] == ("response", None)
    assert kinds[3] == ("revisit", 4) and kinds[4] == ("response", None)
    keys = [(r.url_key, r.captured_at, r.page_id or 0) for r in rows]
    assert keys == sorted(keys)


def test_small_payloads_are_stored_again(spark, tmp_path):
    rows = archived(spark, tmp_path, "large", least_bytes=12)
    assert {r.record_type for r in rows} == {"response"}


def test_merged_runs_are_sorted():
    rng = random.Random(3)
    for k in (0, 1, 2, 5, 8):
        runs = [sorted((rng.choice("abc"), str(rng.randrange(3)), rng.randrange(9)) for _ in range(rng.randrange(12)))
                for _ in range(k)]
        assert list(web_archive.merge_runs(runs)) == sorted(sum(runs, []))
