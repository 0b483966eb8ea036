"""Page layouts written by hand for this test, with the article's text between « and »."""

import re

import pytest

from wattlens.llm.page_text import default_model, main_text

NAV = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/c">Contact</a></li></ul></nav>'
FOOT = "<footer><p>© 2024 The Daily. All rights reserved.</p></footer>"
ONE = "<p>«The river rose by two metres overnight and reached the old bridge.»</p>"
TWO = "<p>«Nobody was hurt, but forty houses had to be left before dawn.»</p>"

LAYOUTS = {
    "columns in a wrapper": f"<div id='wrapper'>{NAV}<div class='row'><div class='col-8'>{ONE}{TWO}</div>"
                            "<div class='col-4 sidebar'><h4>Most read</h4><ul><li><a href=a>Ten recipes</a></li></ul></div></div></div>",
    "plain section after a picture": '<section class="hero"><img src="x.jpg"></section>'
                                     f"<section><h2>«Flood in the valley»</h2>{ONE}{TWO}</section>{FOOT}",
    "comments in the article": f"<article><h1>«Flood»</h1>{ONE}{TWO}<section id='comments'><h3>2 comments</h3><ol><li><p>I saw it "
                               "from my window, it was frightening.</p></li><li><p>Stay safe everyone!</p></li></ol></section></article>",
    "nested replies": f"{NAV}<main>{ONE}{TWO}<div class='comments-area'><div class='comment'><div class='comment-body'><p>Great report."
                      "</p></div><div class='comment'><div class='comment-body'><p>I disagree with you.</p></div></div></div></div></main>",
    "bare paragraphs": f"<body><h1>«Flood»</h1>{ONE}{TWO}</body>",
    "unnamed blocks": f"<div><div>{NAV}</div><div><div><h1>«Flood»</h1>{ONE}</div><div>{TWO}</div></div><div>{FOOT}</div></div>",
    "page of tables": "<table><tr><td><a href=a>Home</a><br><a href=b>Archive</a></td><td><h2>«Flood»</h2>"
                      f"{ONE}{TWO}</td></tr></table>",
    "deep wrappers": f"<div id=page><div class=container><div class=inner>{NAV}<div class=row><div class=col><div>{ONE}{TWO}</div></div>"
                     f"</div></div></div>{FOOT}</div>",
    "sidebar first": "<div class=layout><aside><h3>Weather</h3><p>Rain until Friday.</p></aside>"
                     f"<div class=main-column><h1>«Flood»</h1>{ONE}{TWO}</div></div>",
    "article header": f"{NAV}<article><header><h1>«Flood in the valley»</h1></header>{ONE}<figure><img src=x><figcaption>«The bridge at dawn»"
                      f"</figcaption></figure>{TWO}<footer><a href=t>Floods</a> <a href=u>Weather</a></footer></article>",
    "sections of an article": f"<main><section><h2>«What happened»</h2>{ONE}</section><section><h2>«The damage»</h2>{TWO}</section></main>{FOOT}",
    "notice on top": "<div class='cookie-banner'><p>We use cookies to make this site better for you.</p><button>Accept</button></div>"
                     f"<div class=site><div class=entry-content>{ONE}{TWO}</div></div>",
    "newsletter in between": f"<div class=page><div class=story>{ONE}<div class=newsletter-signup><h4>Stay informed</h4><p>Our best stories "
                             f"in your inbox every day.</p><form><input name=m><button>Sign up</button></form></div>{TWO}</div></div>",
    "advert in between": f"<div id=main>{ONE}<div class='ad-slot'><p>Buy two lamps and get one free today.</p></div>{TWO}</div>",
    "lists and quotes": f"<div class=wrap>{NAV}<div class=text><h1>«How to dry a cellar»</h1><ol><li>«Open every window and door.»</li>"
                        "<li>«Pump the water out slowly.»</li></ol><blockquote><p>«Do not hurry it.»</p></blockquote></div></div>",
    "related links below": f"<div class=container><section>{ONE}{TWO}</section><section class=related><h3>Related</h3><ul><li><a href=a>"
                           "The dam of 1950</a></li><li><a href=b>Rain records</a></li></ul></section></div>",
    "blog with widgets": f"<div id=container><div id=header><h1>My notes</h1></div><div id=content><div class=post><h2>«Flood»</h2>{ONE}{TWO}"
                         "</div></div><div id=sidebar><div class=widget><h3>Archive</h3><ul><li><a href=a>May</a></li></ul></div></div></div>",
    "table in the article": f"<div class=wrapper><main>{ONE}<table><tr><th>«Town»</th><th>«Level»</th></tr><tr><td>«Upper»</td><td>«2.1 m»</td>"
                            f"</tr></table>{TWO}</main></div>",
    "links in the text": "<div class=outer><div class=inner><p>«The» <a href=a>«river authority»</a> «warned of the flood in its» "
                         f"<a href=b>«report of March»</a>«.»</p>{TWO}</div></div>",
    "roles instead of elements": f"<div role=navigation><a href=a>Home</a> <a href=b>News</a></div><div role=main>{ONE}{TWO}</div>"
                                 "<div role=contentinfo>Imprint and terms of use</div>",
    "comments after the article": f"<div class=wrapper><div class=col><article>{ONE}{TWO}</article><div id=disqus_thread><h3>Discussion</h3>"
                                  "<ul><li><article><p>We were there last summer and loved it.</p></article></li></ul></div></div></div>",
    "line breaks only": f"<div class=box>{NAV}</div><div class=box>«The river rose overnight.»<br><br>«Nobody was hurt.»</div>{FOOT}",
    "no article": f"{NAV}<form><p>Search this site</p><input name=q></form>{FOOT}",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_article_of_a_layout(name):
    page = LAYOUTS[name]
    want = " ".join(" ".join(re.findall("«([^»]*)»", page)).split()).replace(" .", ".")
    assert main_text(re.sub("[«»]", "", page), default_model()) == want
