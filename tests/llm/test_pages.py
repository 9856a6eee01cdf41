"""Articles of pages whose layout the model has not seen, message passing by hand, broken markup and odd rows."""

import html
import itertools
import os
import re

import numpy as np
import pytest

from tierline.llm import jobs
from tierline.llm.pages import Forest, Page, fit, labelled_pages, with_article


@pytest.fixture(scope="module")
def model():
    return fit(labelled_pages())


def test_pages_left_out_of_training():
    pages = labelled_pages()
    hits = missed = extra = 0
    for i, held_out in enumerate(pages):
        page = Page(held_out)
        wanted = {text for element, text in page.runs if page.labels[element]}
        found = set(filter(None, fit(pages[:i] + pages[i + 1 :]).texts([page])[0].split("\n")))
        hits, missed, extra = hits + len(wanted & found), missed + len(wanted - found), extra + len(found - wanted)
    assert hits / (hits + missed) > 0.9 and hits / (hits + extra) > 0.85


def test_probabilities_equal_a_sum_over_all_states():
    page = Page("<div>a<p>b<p>c<ul><li>d</ul></div><div>e</div>")
    random = np.random.default_rng(5)
    own, pair = random.normal(size=(len(page.parents), 2)), random.normal(size=(3, 2, 2))
    total, yes, pairs = 0, np.zeros(len(own)), np.zeros((3, 2, 2))
    for states in itertools.product((0, 1), repeat=len(own)):
        edges = [(page.kinds[i], states[p], states[i]) for i, p in enumerate(page.parents) if p >= 0]
        weight = np.exp(sum(own[i, s] for i, s in enumerate(states)) + sum(pair[e] for e in edges))
        total, yes = total + weight, yes + weight * np.array(states)
        for e in edges:
            pairs[e] += weight
    found, found_pairs = Forest([Page("<p>other"), page]).marginals(np.vstack([np.zeros((len(Page("<p>other").parents), 2)), own]), pair)
    assert np.allclose(found[-len(own) :, 1], yes / total)
    assert np.isclose(found_pairs.sum(), (pairs / total).sum() + 1)


# Made-up pages; the article is what the second text holds.
PAGES = {
    "surroundings inside the article": (
        "<body><header>Site<nav><a href=x>Menu</a></nav></header><article><h1>Rain</h1><p>Rain fell for days.<aside>Buy boots here, cheap!</aside>"
        "<p>Then&nbsp;it\n stopped &amp; dried.<form><p>Your mail<input><button>Send</button></form></article>"
        "<section class='comments'><p>We had rain as well, for a week and more.</p></section><footer>Imprint</footer>",
        "Rain\nRain fell for days.\nThen it stopped & dried.",
    ),
    "stray and missing tags": (
        "</div></p><nav><li><a href=a>One<li><a href=b>Two</nav><div class=article-body><h1>Wind</b></h1>It blew <b>all <i>night</b>.</span><br/>Loudly.<script>if (a</p>b) x('<p>')</script>"
        "<p>Roofs flew off, and trees fell on the road to the coast, which stays closed.</div><div class=footer>All rights reserved",
        "Wind\nIt blew all night. Loudly.\nRoofs flew off, and trees fell on the road to the coast, which stays closed.",
    ),
    "menus only": ("<nav><a href=/a>Home</a></nav><footer>&copy; 2020</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
    "very long and deep": ("<article><h1>Long</h1>" + "<div>" * 3000 + "<p>" + "word " * 200_000 + "</article>", "Long\n" + ("word " * 200_000).strip()),
}


def test_whole_texts_of_made_up_pages(spark, model):
    rows = [(i, page, "clash", name) for i, (name, (page, _)) in enumerate(PAGES.items())] * 2
    found = with_article(spark.createDataFrame(rows, "id int, html string, text string, signs string"), model).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.text == PAGES[row.signs][1], row.signs
    assert with_article(spark.createDataFrame([], "html string"), model).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_every_stored_page(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    texts = {r.page_id: (r.text, r.n_chars) for r in jobs.page_articles(spark, folder).collect()}
    for page in jobs.table(spark, folder, "pages").collect():
        inside = re.search("<article>(.*)</article>", page.html or "", re.S)
        blocks = re.split("</?(?:p|h1)>", inside[1]) if inside else []
        blocks = [" ".join(html.unescape(re.sub("<[^>]+>", " ", b)).split()) for b in blocks]
        text = "\n".join(filter(None, blocks))
        assert texts[page.page_id] == (text, len(text))
