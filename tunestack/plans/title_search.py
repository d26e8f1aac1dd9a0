"""Catalog titles for misspelt search texts, by edit distance, without comparing every text with every title.

A title is cut into one part more than the edits allowed. Edits can spoil
all parts but one, so a text that is near enough holds at least one part
unchanged, close to its place in the title. Parts are the keys on which texts and
titles meet; the distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.plans.rematch import plain_text


def _part(text: str, length: Column, part: int, parts: int, shift: int = 0) -> tuple[Column, Column]:
    """Key of one part of a title of ``length`` characters, as found in ``text`` at ``shift`` from its place, and whether it lies inside the text."""
    start, stop = (F.floor(length * p / parts).cast("int") for p in (part, part + 1))
    found = F.substring(F.col(text), start + shift + 1, stop - start)
    return F.xxhash64(length, F.lit(part), found), (length >= 0) & (start + shift >= 0) & (stop + shift <= F.length(text))


def find_titles(searches: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """The nearest catalog title of each distinct ``search_text`` that has one within ``max_edits``.

    An edit inserts, deletes or replaces one character. Titles are compared
    and returned in lower case with single spaces, search texts as given. Ties
    go to the title that sorts first. ``edits`` is the distance.
    """
    parts = max_edits + 1
    titles = catalog.select(plain_text("title").alias("title")).dropna().distinct()
    titles = titles.select("title", F.explode(F.array(*[_part("title", F.length("title"), p, parts)[0] for p in range(parts)])).alias("key"))
    # With p edits at most before a part and the rest behind it, only these places are possible.
    places = [(longer, p, shift) for longer in range(-max_edits, parts) for p in range(parts) for shift in range(-p, p + 1)
              if abs(shift - longer) <= max_edits - p]
    keys = [_part("search_text", F.length("search_text") - longer, p, parts, shift) for longer, p, shift in places]
    texts = searches.select("search_text").dropna().distinct()
    texts = texts.select("search_text", F.explode(F.array_distinct(F.array_compact(F.array(*[F.when(inside, key) for key, inside in keys])))).alias("key"))
    near = texts.join(titles, "key").withColumn("edits", F.levenshtein("search_text", "title", max_edits)).where(F.col("edits") >= 0)
    best = near.groupBy("search_text").agg(F.min(F.struct("edits", "title")).alias("best"))
    return best.select("search_text", "best.title", "best.edits")
