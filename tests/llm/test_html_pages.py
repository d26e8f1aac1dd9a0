"""Main text of made-up pages: nothing of the article is lost, and time grows with the page's length alone."""

import random
import time

import pytest

from tunestack.llm import html_extract

PROSE = "The river rose, slowly at first, and the market closed before noon."
BODY = f"<p>{PROSE}</p>" * 3
TEXT = [PROSE] * 3


@pytest.mark.parametrize("extra", ['<h2 id="market-share">Kept</h2>', '<h2 id="related-work">Kept</h2>', '<h2 id="comments">Kept</h2>', '<p class="ad-hoc">Kept</p>',
                                   '<p class="menu-prices">Kept</p>', '<div class="share-price-table"><p>Kept</p></div>'])
def test_names_that_only_hold_a_marked_word_stay(extra):
    assert html_extract.main_text(f"<article>{BODY}{extra}</article>").split("\n") == [*TEXT, "Kept"]


@pytest.mark.parametrize("name", ["ad", "site-footer", "cookie-banner", "navMenu", "post-comments", "related-articles", "share-buttons", "x sidebar-left", "AdBox"])
@pytest.mark.parametrize("attribute", ["class", "id"])
def test_names_made_of_marked_words_go(attribute, name):
    assert html_extract.main_text(f"<article>{BODY}<div {attribute}='{name}'><p>Gone</p></div></article>").split("\n") == TEXT


@pytest.mark.parametrize("opening", ['<div class="title">High water</div>', '<div class="lead">High water</div>', "<h1>High water</h1>", "<div><h1>High water</h1></div>"])
def test_headlines_and_opening_lines_in_elements_of_their_own_stay(opening):
    links = "<div><a href='/'>Home</a> <a href='/news'>News</a></div>"
    assert html_extract.main_text(f"<body>{links}{opening}<div class=text>{BODY}</div></body>").split("\n") == ["High water", *TEXT]


def test_made_pages_give_back_their_articles():
    pick, words = random.Random(4), "river, stone under &amp; bright evening quiet market seven letters".split()
    around = ["<nav><ul><li><a href='/'>Home</a><li><a href='/x'>Other</a></ul></nav>", "<div class='ad'>Buy a boat, today, now!</div>", "<aside><p>Also read this.</p></aside>",
              "<footer><p>Printed, by hand.</p></footer>", "<form><input><button>Go</button></form>", "<!-- <p>none</p> -->", "<script>a = '<p>no</p>'</script>",
              "<div id='comments'><p>Thanks, so true.</p></div>"]
    for _ in range(60):
        blocks = [" ".join(pick.choices(words, k=pick.randint(1, 80))) for _ in range(pick.randint(1, 12))]
        inside = "".join(f"<{t}>{b}</{t}>" if pick.random() < 0.7 or t != "p" else f"<p><i>{b}</i>" for b in blocks for t in [pick.choice(["p", "h2", "blockquote", "p"])])
        mixed = pick.sample(around, 4)
        page = f"<html><body>{''.join(mixed[:2])}<article>{inside}</article>{''.join(mixed[2:])}</body></html>"
        assert html_extract.main_text(page) == "\n".join(b.replace("&amp;", "&") for b in blocks)


@pytest.mark.parametrize("part", ["<b>", "<div>x", "<b><p>x", "<ul><li>a", "<table><tr><td>a", "</i>", "<div class='ad'>y", "<p>x</p>"])
def test_time_grows_with_the_length_of_badly_nested_pages(part):
    def seconds(letters):
        start = time.process_time()
        html_extract.main_text(part * (letters // len(part)) + "end")
        return time.process_time() - start

    seconds(10_000)
    # Sixteen times the page: a search through all open elements would take 256 times as long.
    assert seconds(800_000) < 60 * max(seconds(50_000), 0.005)


def test_deeply_nested_text_is_whole():
    assert html_extract.main_text("<div>x" * 5000).split("\n") == ["x"] * 5000
