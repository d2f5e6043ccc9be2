"""Main text of pages that the tests make up, in several layouts."""

from __future__ import annotations

import time

import pytest

from rollcall.llm.main_text import extract_main_text, main_text

FIRST = "The council met on Tuesday and it was agreed that the bridge will be closed for most of the winter."
SECOND = "It is not the first time that the bridge has been closed, and the people of the town are used to it."
ARTICLE = f"<h1>Bridge &amp; river</h1><p>{FIRST}</p><p>Enough.</p><p>{SECOND}</p>"
WANTED = f"Bridge & river\n\n{FIRST}\n\nEnough.\n\n{SECOND}"
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News of the day</a></li></ul>"
AD = "<div class='ad'>The best of all the offers that you have been waiting for are in the shop and on the way to you.</div>"


@pytest.mark.parametrize("page", [
    f"<html><body><nav>{MENU}</nav>{AD}<article>{ARTICLE}</article><footer>All of the rights are with us</footer></body></html>",
    f"<body><header><h2>The Paper</h2>{MENU}</header><main>{ARTICLE}{AD}</main><aside>{FIRST}</aside></body>",
    f"<div id='top-nav'>{MENU}</div><div class='story'>{ARTICLE}</div><div class='site-footer'>{SECOND}</div>",
    f"{MENU}<div>{ARTICLE}</div>",
    f"<article>{ARTICLE}<section id='comments'><p>{FIRST}</p></section><form><p>{SECOND}</p><input></form></article>",
    f"<article><article class='comment'>{SECOND}</article>{ARTICLE}</article>",
    f"<ARTICLE>{ARTICLE.replace('</p>', '')}</ARTICLE><SCRIPT>if (a < b) '<p>no</p>'</SCRIPT><style>p {{}}</style><!-- <p>no</p> -->",
    f"<div class=cookie-notice><p>{FIRST}</div><article>{ARTICLE}",
    f"<div class='story'>{ARTICLE}</div><article><a href='/next'>The next story of the day</a></article>",
    f"<svg viewBox='0 0 9 9' /><math/><article>{ARTICLE}</article><svg><text>{FIRST}</text></svg>",
])
def test_layouts(page):
    assert main_text(page) == WANTED


def test_white_space_and_references():
    assert main_text(f"<article><p> {FIRST}\n\n <b>a</b>b<br>c&#233;&nbsp;d </p></article>") == f"{FIRST} ab cé d"


@pytest.mark.parametrize("page", [None, "", "  ", "<", "<p", "<!-- open", "<script>open", "<a href='x'>", "</p></div>", "&", "<nav>the menu</nav>"])
def test_pages_without_text(page):
    assert main_text(page) in ("", "<", "<p", "&", "<a href='x'>")


def test_rows_keep_their_keys(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>", "x"), (1, "u", None, "y"), (None, None, "", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r.page_id or 0, r.n_chars, r.text) for r in extract_main_text(pages).collect())
    assert found == [(0, 0, ""), (1, 0, ""), (1, len(WANTED), WANTED)]
    assert extract_main_text(pages.limit(0)).collect() == []


STORY = ("The old mill on the river has been closed for as long as anybody in the village can remember, but it is not empty. "
         "In the summer the swallows come back to it, and with them the children who are not afraid of the dark.")
RUSSIAN = "Старая мельница на реке закрыта так давно, что никто в деревне уже не помнит её открытой, но она совсем не пуста, и летом туда возвращаются ласточки."
CHINESE = "河边的老磨坊已经关闭了很久，村里没有人记得它开门的样子，但它并不是空的。夏天燕子会回来，不怕黑的孩子们也会跟着它们一起回到这里，在石头之间玩耍直到天黑，然后才慢慢走回家去吃晚饭。"
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"


@pytest.mark.parametrize("page, text", [
    (f"<form id=aspnetForm><div>{MENU}<p>{STORY}</p></div></form>", STORY),
    *[(f"<div class='{name}'>{MENU}<p>{STORY}</p></div>", STORY) for name in ("no-sidebar", "has-sidebar", "paywall-content", "widget-free")],
    (f"<div>{RUSSIAN}</div>", RUSSIAN),
    (f"<div>{CHINESE}</div>{MENU}", CHINESE),
    (f"<div title=don't><p>{STORY}</p></div>", STORY),
    (f"<div title='a > b' lang=en><p>{STORY}</p></div>", STORY),
    (f"<p>{STORY}</p><form><p>{STORY[:110]}</p></form>", STORY),
])
def test_articles_in_unusual_places(page, text):
    assert main_text(f"<html><body>{page}</body></html>") == text


@pytest.mark.parametrize("piece", ["<a ", "<a b='", "<div>", "<b><div></b>", "</b>", "<p class=", "<!-", "<", "<a b=\"'", "<form><p>a", "</"])
def test_a_megabyte_of_broken_markup_takes_seconds(piece):
    started = time.process_time()
    main_text(f"<p>{STORY}</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 30
