"""Main text of web pages by scoring the page's tree.

Each paragraph gives points for its length and its commas to the elements
around it, half as many with each step outwards. An element's score is cut by
the share of its text that is links. The best element is the article, together with
the text beside it that is not mostly links. Menus, headers, footers, sidebars, notices,
adverts, forms and comments are known by element, role or class name and
neither score nor show, unless they wrap the article itself.

The work grows with the page's length alone, however deep elements are nested:
open elements are found by their tag, and sums and decisions pass from each
element to the next in one sweep over all.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|object|select|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)", re.I | re.S)
#: A whole attribute, so that its value is not read as further ones.
ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++))?")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements that end when one of the named elements begins beside them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": {"body"}}
#: An element of the first kind is ended only inside the nearest of these.
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
#: For each element that begins, the open ones that it ends.
ENDS = defaultdict(frozenset, {tag: frozenset(open_ for open_, by in ENDED_BY.items() if tag in by) | ({"p"} if tag in BLOCKS else set())
                               for tag in BLOCKS | {"td", "th"}})
LEFT_OUT = frozenset("nav footer aside form button dialog menu head".split())
LEFT_OUT_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar form".split())
#: Parts of class names and ids that mark what is not the article.
LEFT_OUT_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr
    notice sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus reply replies respond share sharing social
    newsletter subscribe popup modal overlay widget pagination pager related recommended banner masthead toolbar login signup""".split())
#: Parts that may stand beside them and only say where or what kind of element it is; with any other part, a name tells its subject.
NEUTRAL_NAMES = frozenset("""area articles article bar block body bottom box button buttons column container content desktop first form global group
    header holder inner item items last left link links list main mobile module outer page panel posts post primary right row secondary section
    site slot small story stories text top unit user wrap wrapper""".split())
COMMENT_NAMES = frozenset("comment comments disqus reply replies respond".split())
#: Elements that wrap an article only if it is marked as one.
NO_WRAPPERS = frozenset("nav footer button dialog menu".split())
ARTICLE = frozenset("article main".split())
PARAGRAPHS = frozenset("p pre blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are text by themselves, without a paragraph inside.
TEXTS = PARAGRAPHS | HEADINGS | frozenset("ul ol dl table figure".split())
HIDDEN, COMMENTS, ASIDE = "hidden", "comments", "aside"


class Node:
    """An element. Of those from this one outwards, ``doubt`` is the nearest marked as no part of the article and ``block`` the nearest block."""

    __slots__ = ("tag", "parent", "depth", "block", "mark", "doubt", "wraps", "hidden", "points", "score", "chars", "linked", "link", "article",
                 "paragraph", "shown")

    def __init__(self, tag: str, parent: Node | None, mark: str = ""):
        self.tag, self.parent, self.mark = tag, parent, mark
        self.depth = parent.depth + 1 if parent else 0
        self.block = self if tag in BLOCKS else parent.block
        self.doubt = self if mark else parent and parent.doubt
        self.wraps = False  # for marked elements: whether an article element is inside
        self.hidden = mark == HIDDEN or parent is not None and parent.hidden
        self.points = self.score = self.chars = self.linked = 0.0
        self.paragraph = self.shown = False
        self.link = parent is not None and parent.link
        self.article = tag in ARTICLE or parent is not None and parent.article
        outer = parent and parent.doubt
        while tag in ARTICLE and outer is not None and not outer.wraps:
            outer.wraps, outer = True, outer.parent and outer.parent.doubt

    def left_out(self) -> bool:
        """Whether this element shows nothing; known once wrappers have lost their mark."""
        return self.doubt is not None and self.doubt.mark != ""


def _mark(tag: str, attributes: str, parent: Node) -> str:
    """What marks an element as no part of the article; empty if nothing does."""
    mark = ASIDE if tag in LEFT_OUT or tag == "header" and not parent.article else ""
    if not attributes or tag in ARTICLE or tag in ("html", "body"):
        return mark
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if (name == "hidden" or name == "aria-hidden" and value.lower() == "true"
                or name == "style" and "display:none" in value.replace(" ", "").lower()):
            return HIDDEN
        if name == "role" and value.lower() in LEFT_OUT_ROLES:
            mark = mark or ASIDE
        elif name == "class" or name == "id" and tag not in HEADINGS:  # ids of headings are made from their words
            for own in value.split():
                parts = {part.lower() for part in NAME_PART.findall(own)}
                if parts & COMMENT_NAMES and parts <= LEFT_OUT_NAMES | NEUTRAL_NAMES:
                    mark = COMMENTS
                elif parts & LEFT_OUT_NAMES and parts <= LEFT_OUT_NAMES | NEUTRAL_NAMES:
                    mark = mark or ASIDE
    return mark


def _keep_wrappers(marked: list[Node], said: list[tuple[Node, str]]) -> None:
    """Take the mark from elements that hold more article text than is shown without them; on pages without articles, more text.

    Links do not count, nor do articles that are comments. Comments are often
    longer than what they are about, and so is an advert in a short article: an
    element named after comments, or one inside an article and without another
    in it, must hold nearly everything. An element keeps its mark if one around
    it does. ``marked``: the marked elements, outer ones first.
    """
    text, article, inside = Counter(), Counter(), defaultdict(list)
    for node, part in said:
        if not node.link:
            text[node.doubt] += len(part.strip())
            article[node.doubt] += len(part.strip()) * node.article
    own_text, own_article = text.copy(), article.copy()
    for element in reversed(marked):
        outer = element.parent.doubt
        inside[outer].append(element)
        text[outer] += text[element]
        article[outer] += article[element] * (element.mark != COMMENTS)
    shown_text, shown_article, has_article, level = own_text[None], own_article[None], article[None] > 0, inside[None]

    def wraps(element: Node) -> bool:
        if element.mark == COMMENTS:
            return text[element] > 19 * (text[None] - text[element])
        if has_article:
            return article[element] > shown_article * (1 if element.wraps else 19)
        return text[element] > shown_text and element.tag not in NO_WRAPPERS

    while level:
        kept = [element for element in level if wraps(element)]
        for element in kept:
            element.mark = ""
            shown_text += own_text[element]
            shown_article += own_article[element]
            has_article = has_article or article[element] > 0
        level = [e for element in kept for e in inside[element]]


def _plain(parts: list[str]) -> str:
    return " ".join(unescape("".join(parts)).split())


class _Open:
    """The open elements, outermost first, and for each tag the depths at which it is open."""

    def __init__(self):
        self.nodes = [Node("html", None)]
        self.all = list(self.nodes)
        self.depths: dict[str, list[int]] = defaultdict(list)

    def deepest(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element with one of the tags; 0 if none is open."""
        return max((self.depths[t][-1] for t in tags if self.depths[t]), default=0)

    def add(self, node: Node) -> None:
        self.depths[node.tag].append(node.depth)
        self.nodes.append(node)
        self.all.append(node)

    def close(self, depth: int) -> None:
        """End the element at this depth and all inside it."""
        while len(self.nodes) > depth:
            self.depths[self.nodes.pop().tag].pop()

    def make_room(self, tag: str) -> None:
        """End what cannot hold an element with this tag, such as a list item in which the next one begins."""
        ended = ENDS[tag]
        while ended:
            depth = self.deepest(ended)
            # Nothing is ended outside the nearest list or table or, for other elements, the nearest block.
            limit = self.deepest(SCOPES[tag]) if tag in SCOPES else 0 if tag == "body" else self.nodes[-1].block.depth
            if not depth or depth < limit:
                return
            closed = self.nodes[depth].tag
            self.close(depth)
            if closed not in ("td", "th"):
                return


def parse(html: str) -> tuple[list[tuple[Node, str, int]], list[Node]]:
    """The page's blocks of text in order, each with the element that holds it and its linked characters; and all elements, outer ones first.

    Unclosed and stray tags are tolerated.
    """
    open_, marked, said, ends, at = _Open(), [], [], [], 0

    def say(text: str) -> None:
        if not open_.nodes[-1].hidden:
            said.append((open_.nodes[-1], text))

    def end_block() -> None:
        if len(said) > (ends[-1][0] if ends else 0):
            ends.append((len(said), open_.nodes[-1].block))

    for token in TOKEN.finditer(html):
        if token.start() > at:
            say(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            end_block()
        elif tag in ("br", "td", "th"):
            say(" ")
        if token[2]:
            if depth := open_.deepest((tag,)):
                if tag not in BLOCKS and open_.nodes[-1].block.depth >= depth:
                    end_block()
                open_.close(depth)
            continue
        if tag in VOID or tag == "html":
            continue
        open_.make_room(tag)
        node = Node(tag, open_.nodes[-1], _mark(tag, token[4], open_.nodes[-1]))
        open_.add(node)
        if node.mark:
            marked.append(node)
        if tag == "a" and any(name.lower() == "href" for name, _ in ATTRIBUTE.findall(token[4])):  # others only name a place
            node.link = True
    say(html[at:])
    end_block()
    _keep_wrappers(marked, said)
    blocks, start = [], 0
    for end, holder in ends:
        parts = [(node, text) for node, text in said[start:end] if not node.left_out()]
        if text := _plain([text for _, text in parts]):
            blocks.append((holder, text, len(_plain([text for node, text in parts if node.link]))))
        start = end
    return blocks, open_.all


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    blocks, nodes = parse(html or "")
    if not blocks:
        return ""
    for holder, text, linked in blocks:
        holder.points += 1 + text.count(",") + min(len(text) / 100, 3)
        holder.chars += len(text)
        holder.linked += linked
        holder.paragraph |= holder.tag in PARAGRAPHS
    for node in reversed(nodes[1:]):
        outer = node.parent
        outer.score += node.points + node.score / 2
        outer.chars += node.chars
        outer.linked += node.linked
        outer.paragraph |= node.paragraph

    def worth(node: Node) -> float:
        return node.score * (1 - min(1, node.linked / max(node.chars, 1)))

    best = max((n for n in nodes if n.chars), key=lambda n: (worth(n), n.score, -n.depth))
    outer = best
    while outer is not None:  # an article element around the best one holds its other parts
        best, outer = (outer if outer.tag in ARTICLE else best), outer.parent
    while best.tag not in ARTICLE and best.parent is not None and best.parent.chars == best.chars:
        best = best.parent  # elements around the same text: what is beside it is beside the outermost
    least, ahead = max(3, worth(best) / 5), True
    for node in nodes:
        if node is best:
            node.shown, ahead = True, False
        elif node.parent is not None and node.parent.shown:
            node.shown = True
        elif node.parent is best.parent and node.chars:
            # Beside the best: what scores well too and, unless the page marks its article, all that is text rather than links.
            # Behind the best, elements without a paragraph are seldom part of the article; ahead of it, they are headlines and opening lines.
            node.shown = worth(node) >= least or best.tag not in ARTICLE and node.linked * 2 < node.chars and (
                ahead or node.tag in TEXTS or node.paragraph)

    def shown(holder: Node, text: str, linked: int) -> bool:
        return holder.shown or holder is best.parent and best.tag not in ARTICLE and linked * 2 < len(text)

    return "\n".join(block[1] for block in blocks if shown(*block))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text = batch["html"].map(main_text)
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text, "n_chars": text.map(len)})


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars (code points) of each page. A null page is an empty one; repeated rows stay."""
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].alias("url"), F.coalesce(pages[html_col], F.lit("")).alias("html"))
    return rows.mapInPandas(_extract, "page_id long, url string, text string, n_chars long")
