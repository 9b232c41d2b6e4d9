"""WARC archives and page texts; the small pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
from pathlib import Path

import pytest
from conftest import data_dir

from freightdesk.llm import extraction, warc

PAGES = "page_id long, url string, html string, text string"


@pytest.mark.parametrize("least", [0, 1200])
def test_archived_pages_read_back(spark, scratch, least):
    pages = spark.read.parquet(f"{data_dir('odd')}/pages.parquet")
    payloads = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    largest = {}
    for page, payload in payloads.items():
        largest[payload] = max(page, largest.get(payload, page))
    manifest = warc.write_archive(pages, f"file://{scratch}/warc", least)
    found = warc.look_up(pages, manifest, f"file://{scratch}/warc").collect()
    assert len(found) == len(payloads)
    for r in found:
        payload = payloads[r.page_id]
        revisit = len(payload) >= least and largest[payload] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", largest[payload]) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload is None if revisit else r.payload == payload


def test_captures_of_one_url_are_all_found(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 3)
    rows = [(i, "http://a.example.com/x y", f"<p>{i}\r\n\r\n</p>", "x") for i in range(40)]
    rows += [(50, None, None, "x"), (51, "no host", "é" * 2_000_000, "x"), (52, "http://b.example.com/", "", "x"), (None, "http://c.example.com/", "z", "x")]
    pages = spark.createDataFrame(rows, PAGES)
    folder = f"{scratch}/warc"
    manifest = warc.write_archive(pages, folder)
    ask = lambda *urls: {r.page_id for r in warc.look_up(spark.createDataFrame([(u,) for u in urls], "url string"), manifest, folder).collect()}
    assert ask("http://a.example.com/x y") == set(range(40))
    assert ask(None, None) == {50} and ask("no host") == {51} and ask("http://missing.example.com/") == set()
    assert ask("http://c.example.com/") == {None}
    stored = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder).glob("*.warc.gz"))
    assert stored.count(b"WARC/1.1\r\n") == len(rows)
    empty = warc.write_archive(pages.limit(0), folder)
    assert empty.count() == 0 and warc.look_up(pages, empty, folder).count() == 0


def plain_text(page):
    """What stands between the tags of these pages' one article."""
    if page is None:
        return ""
    article = re.sub(r"<br>|</?b>", lambda m: " " if m[0] == "<br>" else "", page.split("<article>")[1].split("</article>")[0])
    blocks = (re.sub(r"\s+", " ", html.unescape(b)).strip() for b in re.split(r"</?(?:p|h1)>", article))
    return "\n\n".join(b for b in blocks if b)


def test_page_texts_match_their_articles(spark):
    pages = spark.read.parquet(f"{data_dir('odd')}/pages.parquet")
    found = {r.page_id: r.text for r in extraction.extract(pages).collect()}
    assert found == {r.page_id: plain_text(r.html) for r in pages.collect()}


def test_site_template_is_removed(spark):
    page = ("<body><div><span>Our shop</span></div><section><p>Text {0} of a page &amp; more words than all else.</p>"
            "<div>Call now</div></section><div><a>Home</a></div>")
    rows = [(i, f"http://shop.example.com/{i}", page.format(i), "x") for i in range(8)]
    rows += [(90, "http://other.example.com/", page.format(90), "x"), (91, None, page.format(91), "x"), (92, "http://shop.example.com/", None, "x")]
    found = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == "Text 3 of a page & more words than all else."
    assert found[90] == "Our shop\n\nText 90 of a page & more words than all else.\n\nCall now\n\nHome"
    assert found[91].startswith("Our shop") and found[92] == ""
    assert extraction.extract(spark.createDataFrame([], PAGES)).count() == 0


def test_copied_articles_stay(spark):
    page = "<article><h1>Same</h1><p>Same text</p></article><footer>f</footer>"
    found = extraction.extract(spark.createDataFrame([(i, f"http://a.example.com/{i}", page, "x") for i in range(9)], PAGES))
    assert {r.text for r in found.collect()} == {"Same\n\nSame text"}


@pytest.mark.parametrize(("page", "text"), [
    ("<p>a<p>b<br>c", "a\n\nb c"), ("<ul><li>a<li>b</ul>", "a\n\nb"), ("x < y &lt;b&gt; &copy", "x < y <b> ©"),
    ("<script>if (a<b) '</p>'</script><p>t</p><style>p{}", "t"), ("<!-- <p>no</p> --><p>yes", "yes"),
    ("<article>a<aside>no</aside><div class='x comments'>no</div><form>no</form></article><p>no</p>", "a"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n\n2\n\n3"), ("</div></p>a<a href='>'>b</a>", "ab"), ("", ""), ("<", "<")])
def test_markup(page, text):
    assert extraction.Page(page).text() == text


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='layout no-sidebar'><article class='post has-sidebar comments-open'><p>a</article></div>", "a"),
    ("<main><h2 id='search'>a</h2><section id='related-work'>b</section><section id='comments'>c</section></main>", "a\n\nb\n\nc"),
    ("<div class='sidebar'><article class='notice'>a b c</article></div><p>d", "a b c"),
    ("<form id='search'><h1>a</h1><p>b c d</p><div class='comments'>no</div></form>", "a\n\nb c d"),
    ("<p>a b c d</p><aside><article>no</article></aside><div class='site-footer'>no</div>", "a b c d"),
    ("<h1>a</h1><p>b</p><div class='comments'><h2>no</h2>no no no no no</div>", "a\n\nb"),
    ("<article><h1 class='header'>a</h1><table><tr class='header'><th>b</th></tr><tr><td>c</td></tr></table></article>", "a\n\nb\n\nc"),
    ("<article><p>a <span class='search'>b</span> c</p><div id='menu'><h2>d</h2>e</div><div class='notice'>f</div></article>", "a b c\n\nd\n\ne\n\nf"),
    ("<article><p>a b c</p><div class='menu'><a>no</a> <a>no</a></div><div class='ad'>no</div></article>", "a b c"),
    ("<article><p>a b c</p><article class='comment'><p>no</p></article><article><p>no</p></article></article>", "a b c"),
    ("<article><p>a b c</p><div class='user-comments'><p>no, and no again</p></div></article>", "a b c"),
    ("<article><h1>a</h1><article><p>b c</p></article><article><p>d e</p></article></article>", "a\n\nb c\n\nd e")])
def test_names_do_not_delete_the_article(page, text):
    assert extraction.Page(page).text() == text


def test_template_of_large_hosts_and_lists_of_copied_articles(spark):
    page = "<article><h1>T{0}</h1><p>Text {0} is longer than all that follows it.</p>{1}</article>"
    rows = [(i, f"http://big.example.com/{i}", page.format(i, "<div>Notice</div>" if i < 110 else ""), "x") for i in range(1200)]
    rows += [(2000 + i, f"http://a.example.com/{i}", f"<nav>{i}</nav>" + page.format(max(i, 9), "<ul><li>Item</ul>" if i < 9 else ""), "x") for i in range(30)]
    found = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert not any("Notice" in text for text in found.values())
    assert all(found[2000 + i].endswith("Item") for i in range(9))
