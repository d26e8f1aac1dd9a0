"""Titles found for misspelt texts equal a comparison of every text with every title."""

import random

import pytest

from tunestack.plans.title_search import find_titles


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(pick: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        i = pick.randint(0, len(text))
        text = text[:i] + pick.choice(["", "ø", "a"]) + text[i + pick.randint(0, 1):]
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_equals_comparing_all(spark, max_edits):
    """Made-up titles of few letters, so that many are near each other, with some very short and some very long."""
    pick = random.Random(max_edits)
    titles = ["".join(pick.choices("abø", k=pick.choice([0, 1, 2, 3, 5, 8, 12]))) for _ in range(120)] + ["".join(pick.choices("abcdefg ø", k=700)).strip()]
    texts = {misspelt(pick, t, pick.randint(0, 4)) for t in titles + titles[-1:] * 8}
    plain = {" ".join(t.split()) for t in titles}
    want = {(t, *min((distance(t, p), p) for p in plain)[::-1]) for t in texts}
    found = find_titles(spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "search_text string"),
                        spark.createDataFrame([(t,) for t in [*titles, *titles, None]], "title string"), max_edits).collect()
    assert sorted(map(tuple, found)) == sorted(w for w in want if w[2] <= max_edits)


def test_case_spaces_and_repeats_of_the_catalog_do_not_matter(spark):
    texts = spark.createDataFrame([("blu moon",), ("nothing like it",)], "search_text string")
    for titles in (["blue moon", "moon"], ["  Blue   MOON ", "BLUE moon", "moon", "Moon"]):
        found = find_titles(texts, spark.createDataFrame([(t,) for t in titles], "title string"))
        assert [tuple(r) for r in found.collect()] == [("blu moon", "blue moon", 1)]
    assert find_titles(texts, spark.createDataFrame([], "title string")).count() == 0
