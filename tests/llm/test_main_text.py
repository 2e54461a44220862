"""Main text of pages that once lost part of it, made up for these tests."""

import random
import time

import pytest

from tickscope.llm.main_text import best_stretch, fitted_model

GALLERY = '<div class="gallery">' + '<a href="/x"><img src="y"></a>' * 30 + "</div>"
TEXT = "<p>Pour hot water over the leaves and wait for three minutes.</p>"


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_short_blocks_beyond_a_gallery_belong_to_the_article(wrapper):
    page = f"<body><nav><a>Home</a></nav><{wrapper}><h1>Tea</h1>{GALLERY}{TEXT}{GALLERY}<p>Enjoy.</p></{wrapper}><footer>Imprint</footer></body>"
    assert fitted_model().main_text(page) == "Tea\n\nPour hot water over the leaves and wait for three minutes.\n\nEnjoy."


def test_apostrophe_in_an_unquoted_value_opens_no_quote():
    page = "<article><p title=don't>First, some words.</p><p>Second, it's here.</p><p data-x = 'a>b' title=\"c>d\">Third.</p></article>"
    assert fitted_model().main_text(page) == "First, some words.\n\nSecond, it's here.\n\nThird."


@pytest.mark.parametrize("broken", ["<div ", "<p class='", '<a b="c', "<!", "<!--", "<script ", "<b><p>", "</i>", '<div class="ab{}">', "<li><b>", "<svg "])
def test_broken_pages_of_a_megabyte_are_read_in_a_moment(broken):
    page = f"<article>{TEXT}</article>" + "".join(broken.format("qx" * (i % 50)) for i in range(1_000_000 // len(broken)))
    model, start = fitted_model(), time.process_time()
    assert model.main_text(page) == TEXT[3:-4]
    assert time.process_time() - start < 10


def test_best_stretch_equals_trying_all():
    rng = random.Random(8)
    for _ in range(300):
        n = rng.randint(0, 9)
        gains, costs = [rng.choice([0, 0, 1, 2, 5]) for _ in range(n)], [rng.randint(0, 4) for _ in range(n)]
        sums = {(a, b): sum(gains[a:b]) - sum(costs[a + 1 : b]) for a in range(n) for b in range(a + 1, n + 1)}
        best, start, end = best_stretch(gains, costs)
        assert best == max([0, *sums.values()]) and (start == end == 0 if not best else sums[start, end] == best)
