"""Article texts of pages with common but awkward layouts, and of broken pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from sourcemill.llm.main_text import article_text, trained_tree
from sourcemill.llm.toxicity import ClauseScorer

ONE = "The river rose for three days before the old bridge gave way, and the town on the far bank was cut off from the road."
TWO = "Boats carried flour, lamp oil and letters across until the army laid pontoons, which stayed in use for the whole winter."
TEXT = f"{ONE} {TWO}"
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
MENU = "<nav><a href=/>Home</a> <a href=/news>News</a></nav>"


@pytest.mark.parametrize(
    ("page", "wanted"),
    {
        "one form around the page": (f"<form id=aspnetForm>{MENU}<div>{BODY}</div></form>", TEXT),
        "a wrapper that names its sidebar": (f"<div class='layout sidebar-right'>{BODY}<div class=sidebar>Latest posts</div></div>", TEXT),
        "a wrapper with two columns": (f"<div class='side-by-side'>{BODY}</div>", TEXT),
        "an anchor that is never closed": (f"<a name=top>{BODY}", TEXT),
        "a link that is never closed": (f"<article><p><a href=/x>{ONE}<p>{TWO}</article>", TEXT),
        "a section on related work": (f"<article><p>{ONE}</p><section class=related-work><p>{TWO}</p></section></article>", TEXT),
        "a list of linked sources": (f"<article>{BODY}<ul><li><a href=/1>First source</a><li><a href=/2>Second source</a></ul></article>", f"{TEXT} First source Second source"),
        "an advert in a paragraph": (f"<article><p>{ONE}</p><p class=advert>Buy two, get one free today<p>{TWO}</p></article>", TEXT),
        "a hidden paragraph": (f"<article><p hidden>Not shown to anyone</p>{BODY}</article>", TEXT),
        "comments in a list": (f"<article>{BODY}<ol class=commentlist><li class=comment>What a read!<li class=comment>{ONE}</ol></article>", TEXT),
        "comments that are articles": (f"<main>{BODY}</main><div id=comments><article class=comment-body>{ONE}{ONE}{ONE}</article></div>", TEXT),
        "a search form": (f"<form class=search><p>Search the archive by year</p></form><article>{BODY}</article>", TEXT),
        "a quote that is never closed": (f"<article><p title=\"x>{ONE}</p><p title='y'>{TWO}</p></article>", TEXT),
    }.values(),
)
def test_article_of(page, wanted):
    assert article_text(page, trained_tree()) == wanted


@pytest.mark.parametrize("part", ["<p <a ", "<a \"<a '", "<! ", "<script ", "<div class=x>t ", "<div>a</x></x>", "<!-- ", '<a b="x', "</div "])
def test_time_grows_with_the_length_of_broken_markup(part):
    started = time.monotonic()
    article_text(part * (1_000_000 // len(part)), trained_tree())
    assert time.monotonic() - started < 10


def test_toxicity_time_grows_with_the_length_of_a_text():
    started = time.monotonic()
    scorer = ClauseScorer({"idiot$": 4.0})
    assert scorer.features("you idiot, " * 5 + "and so on " * 300_000 + ". an idiot." * 50_000)[2] == 1.0
    assert time.monotonic() - started < 10
