"""The main text of web pages, found by scoring the tree of their elements.

Each paragraph passes points for its length and commas to the elements around it, fewer to outer ones.
An element's points are discounted by the share of its text that stands in links. The best element is
the article; siblings with a good score of their own belong to it, and so do those of its own kind, as where
each paragraph has a box to itself. Menus, forms, adverts and the like are left
out whatever they score, unless the article stands inside them: a form or a name such as "no-sidebar" can
belong to the frame of a whole page.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from trafficlens.llm.text_columns import with_text_columns

#: A tag's name holds no quotes, so that of all starts of tags no more than three are read across the same place.
_TOKEN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/<>"']*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|(?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^<>]*+)>"""
    r"""|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Their content is text up to their own end tag.
RAW = set("script style textarea title noscript iframe xmp noembed noframes".split())
PARAGRAPHS = set("p pre blockquote li dd dt td th h1 h2 h3 h4 h5 h6 figcaption summary".split())
ARTICLES = {"article", "main"}
#: A start tag of the key ends an open element of these tags.
ENDS_OPEN = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What these enclose, an open element beyond them is not ended by.
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "select"}

LEFT_OUT_TAGS = RAW | set("head nav footer aside button select svg canvas object template dialog menu audio video".split())
LEFT_OUT_ROLES = set("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar toolbar".split())
#: Words in the class or id of elements that are not part of an article.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr menu "
    "nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related replies respond share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Names of boxes whose text can outweigh a short article.
WORDY_NAMES = set("comment comments consent cookie cookies disqus gdpr replies respond".split())
#: Left out of a page, though an article may open with one.
HEADERS = {"header", "masthead"}


@dataclass
class Tree:
    """Elements in page order, each with its parent's position, and the blocks of text they hold."""

    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [0])
    classes: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links
    doubtful: dict[int, tuple[int, set[str]]] = field(default_factory=dict)  # by element: place in the page, names that speak against it


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}


def _left_out(tag: str, values: dict[str, str], in_article: bool) -> bool:
    """Whether an element is no part of an article, whatever it holds."""
    if tag in LEFT_OUT_TAGS or (tag in HEADERS and not in_article):
        return True
    if tag in ARTICLES or tag in ("html", "body"):
        return False
    if "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "").lower():
        return True
    return values.get("role", "").lower() in LEFT_OUT_ROLES


def _doubts(tag: str, values: dict[str, str], in_article: bool) -> set[str]:
    """What speaks against an element that may still be the frame of the article."""
    if tag in ("html", "body"):
        return set()
    names = {x.lower() for x in _NAME_PARTS.findall(f"{values.get('class', '')} {values.get('id', '')}")}
    return names & (LEFT_OUT_NAMES if in_article else LEFT_OUT_NAMES | HEADERS) | {tag} & {"form"}


def parse(page: str, frames: set[int] | None = None) -> Tree:
    """The block elements of a page with their text, without what never belongs to an article.

    Doubtful elements are left out unless their places are among `frames`; without `frames` all are kept and listed.
    """
    tree = Tree()
    opened = [("#page", 0, False, False)]  # tag, element, left out, in an article
    places: dict[str, list[int]] = {}  # where the open elements of each tag stand in `opened`
    pieces: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tree.blocks.append((opened[-1][1], text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(to: int) -> None:
        if any(tag not in INLINE for tag, *_ in opened[to:]):
            end_block()
        for tag, *_ in opened[to:]:
            places[tag].pop()
        del opened[to:]

    def last(tags: set[str] | frozenset[str]) -> int:
        return max((places[t][-1] for t in tags if places.get(t)), default=0)

    def close_open(tags: set[str]) -> None:
        if (place := last(tags)) and place >= last(SCOPES):
            close(place)

    def add(text: str) -> None:
        nonlocal linked
        if text and not opened[-1][2]:
            pieces.append(text)
            if places.get("a"):
                linked += len(text)

    while found := _TOKEN.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if places.get(tag):
                close(places[tag][-1])
            continue
        if tag == "br" or tag == "hr":
            add(" ")
        if tag in VOID:
            if tag == "hr":
                end_block()
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            close_open(ENDS_OPEN.get(tag, set()) | {"p"})
            end_block()
        _, element, out, in_article = opened[-1]
        doubts: set[str] = set()
        values: dict[str, str] = {}
        if not out:
            values = _attributes(found[3])
            out = _left_out(tag, values, in_article)
            doubts = set() if out else _doubts(tag, values, in_article)
            if frames is not None:
                out = out or (bool(doubts) and tag not in ARTICLES and found.start() not in frames)
        if not out and (tag not in INLINE or (doubts and frames is None)):
            tree.tags.append(tag)
            tree.parents.append(element)
            tree.classes.append(" ".join(values.get("class", "").split()))
            element = len(tree.tags) - 1
            if doubts:
                tree.doubtful[element] = found.start(), doubts
        places.setdefault(tag, []).append(len(opened))
        opened.append((tag, element, out, in_article or tag in ARTICLES))
    add(page[at:])
    end_block()
    return tree


def _frames(tree: Tree) -> set[int]:
    """The places of doubtful elements that hold the article.

    They hold a marked article, or most of the page's text outside links. Related pages and readers' comments
    are often marked as articles too, so one counts only if it has no doubtful name and half the length of the
    longest. Most of the text is more than half of it if the page's main heading is inside too or missing, else
    nine tenths. A box with a wordy name must hold the heading or all of the text.
    """
    n = len(tree.tags)
    size, longest, headed = [0] * n, [0] * n, [tag == "h1" for tag in tree.tags]
    for element, text, linked in tree.blocks:
        size[element] += len(text) - linked
    for element in range(n - 1, 0, -1):
        parent = tree.parents[element]
        if tree.tags[element] in ARTICLES and element not in tree.doubtful:
            if 2 * longest[element] < size[element]:  # else the article inside it stands for it
                longest[element] = size[element]
        size[parent] += size[element]
        longest[parent] = max(longest[parent], longest[element])
        headed[parent] |= headed[element]
    found = set()
    for element, (place, names) in tree.doubtful.items():
        marked = longest[element] and 2 * longest[element] >= longest[0]
        wordy = bool(names & WORDY_NAMES)
        if headed[element] or not (wordy or headed[0]):
            most = 2 * size[element] > size[0]
        else:
            most = size[element] >= (1 if wordy else 0.9) * size[0] > 0
        if marked or most:
            found.add(place)
    return found


def _article(tree: Tree) -> set[int]:
    """The elements that make up the article, without those inside them."""
    n = len(tree.tags)
    points, size, links = [0.0] * n, [0] * n, [0] * n
    for element, text, linked in tree.blocks:
        size[element] += len(text)
        links[element] += linked
        worth = 1 + sum(map(text.count, ",،、，")) + min(len(text) / 100, 3)
        around = tree.parents[element] if tree.tags[element] in PARAGRAPHS else element
        for part in (1, 2, 6, 9):
            points[around] += worth / part
            if not around:
                break
            around = tree.parents[around]
    for element in range(n - 1, 0, -1):
        size[tree.parents[element]] += size[element]
        links[tree.parents[element]] += links[element]
    scores = [p * (1 - b / a) if a else 0.0 for p, a, b in zip(points, size, links)]
    best = max(range(n), key=scores.__getitem__)
    marked, around = [], best
    while around:
        if tree.tags[around] in ARTICLES:
            marked.append(around)
        around = tree.parents[around]
    if marked:  # a part of a marked article stands for the innermost one that holds most of the text
        best = next(element for element in marked if 2 * size[element] > size[marked[-1]])
    kept = {best}
    for element in range(1, n):
        if tree.parents[element] == tree.parents[best] and element != best and size[element]:
            own, density = max(scores[element], 0), links[element] / size[element]
            heading = tree.tags[element] in ("h1", "h2", "p") and density < 0.25
            alike = tree.tags[best] not in ARTICLES or tree.tags[element] in ARTICLES  # beside a marked article, boxes are about other things
            if heading or (alike and own >= max(3, 0.2 * scores[best])):
                kept.add(element)
    return kept if tree.tags[best] in ARTICLES else _with_between(tree, kept | _alike(tree, best, size, links), size, links)


def _with_between(tree: Tree, kept: set[int], size: list[int], links: list[int]) -> set[int]:
    """The kept elements, and those with few links that stand between two of them, such as lists and headings."""
    ends: dict[int, tuple[int, int]] = {}
    for element in kept - {0}:
        first, last = ends.get(tree.parents[element], (element, element))
        ends[tree.parents[element]] = min(first, element), max(last, element)
    between = (e for e in range(1, len(tree.tags)) if (span := ends.get(tree.parents[e])) and span[0] < e < span[1])
    return kept | {e for e in between if links[e] < 0.25 * size[e]}


def _alike(tree: Tree, best: int, size: list[int], links: list[int]) -> set[int]:
    """Elements with the tag and class of `best` beside it, or of a box around it alone beside that box, without lists of links."""
    beside: dict[tuple[int, str, str], list[int]] = {}
    for element in range(1, len(tree.tags)):
        if size[element] and links[element] < 0.25 * size[element]:
            beside.setdefault((tree.parents[element], tree.tags[element], tree.classes[element]), []).append(element)
    while best:
        parent = tree.parents[best]
        found = beside.get((parent, tree.tags[best], tree.classes[best]), [])
        if len(found) > 1 or size[parent] > size[best]:
            return set(found)
        best = parent
    return set()


def main_text(page: str | None) -> str:
    """The article of a page: its blocks of text in page order, one to a line; empty if there is none."""
    tree = parse(page or "")
    if tree.doubtful:
        tree = parse(page, _frames(tree))
    if not tree.blocks:
        return ""
    kept = _article(tree)
    inside = [0 in kept]
    for element in range(1, len(tree.tags)):
        inside.append(element in kept or inside[tree.parents[element]])
    return "\n".join(text for element, text, _ in tree.blocks if inside[element])


def extract_main_text(pages: DataFrame, keep: list[str] | None = None, column: str = "html") -> DataFrame:
    """The columns `keep` (default: all but the html) and text, the main text of each whole page.

    White space inside a block is one space. A null or empty page, and one without text, gives an empty
    text. A kept column named text is replaced.
    """
    keep = [c for c in pages.columns if c != column] if keep is None else keep
    return with_text_columns(pages, keep, "text string", lambda: lambda texts: [pa.array([main_text(x) for x in texts.to_pylist()], pa.string())], column)
