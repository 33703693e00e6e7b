"""The main text of web pages, found by how much prose each tag path holds."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.batches import add_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text, and page furniture, which may wrap the article.
UNSEEN = frozenset("head script style noscript template iframe object svg canvas button select".split())
DROPPED = UNSEEN | frozenset("nav footer aside form dialog menu".split())
#: An open paragraph or item ends where one of its kind, or for paragraphs any block, starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body div section article main table ul ol dl blockquote".split())
ARTICLES = frozenset({"article", "main"})
#: Words of class, id and role attributes that mark page furniture.
FURNITURE = frozenset(
    "ad ads adverts advert advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices sidebar comment comments disqus replies"
    " nav navbar navigation menu breadcrumb breadcrumbs footer masthead contentinfo complementary search social share sharing related newsletter subscribe"
    " popup modal dialog alert".split()
)
#: Words that may stand beside them. Any other word names a subject, as in `related-work`.
LAYOUT = frozenset(
    "area article articles bar blog block body bottom box button buttons container content form group header holder inner item items left link links list main"
    " module outer page panel post posts primary reader right secondary section site thread top user widget wrap wrapper".split()
)
HEADERS = frozenset("site-header page-header".split())
WORDS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(\bhidden\b)""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: Furniture stays if it holds more than this part of the page's prose; less is enough around the only articles.
WRAPPER_SHARE, ARTICLE_WRAPPER_SHARE = 0.5, 0.2
#: Text whose path has less than this part of the best path's prose is an outlier.
OUTLIER = 0.01


@dataclass
class Element:
    """An element of a page. `path` numbers its tag path: like elements in like places share it."""

    tag: str
    path: int
    parent: Element | None
    at: int = 0
    depth: int = 0
    unseen: bool = False
    furniture: bool = False
    linked: bool = False
    #: The nearest furniture and article around it, or itself.
    wrapper: Element | None = None
    article: Element | None = None
    dropped: bool = False


@dataclass
class Block:
    """Text between two block boundaries, with the element that it starts in."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def names_furniture(value: str) -> bool:
    """Whether a class, id or role attribute has a name made of furniture and layout words only."""
    for name in value.split():
        words = {word.lower() for word in WORDS.findall(name)}
        if name.lower() in HEADERS or (words & FURNITURE and words <= FURNITURE | LAYOUT):
            return True
    return False


def role_of(tag: str, attributes: str, in_article: bool) -> str:
    """`unseen`, `furniture` or nothing."""
    if tag in UNSEEN:
        return "unseen"
    role = "furniture" if tag in DROPPED or (tag == "header" and not in_article) else ""
    if not attributes or tag in ("html", "body", "article", "main"):
        return role
    for name, a, b, c, hidden in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), a or b or c
        if hidden or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return "unseen"
        if name in ("class", "id", "role") and names_furniture(value):
            role = "furniture"
    return role


@dataclass
class Piece:
    """Text between two tags; pieces with the same number belong to one block."""

    element: Element
    text: str
    number: int
    linked: bool


def read_pieces(page: str) -> tuple[list[Piece], list[Element]]:
    """Text that can be seen, in page order, and all elements, outer first. Unclosed tags are closed as browsers do."""
    root = Element("", 0, None)
    stack, elements, pieces, number, at = [root], [root], [], 0, 0
    paths: dict[tuple[int, str], int] = {}
    opened: Counter[str] = Counter()

    def add(raw: str) -> None:
        if raw and not stack[-1].unseen:
            pieces.append(Piece(stack[-1], html.unescape(raw), number, stack[-1].linked))

    def close(tags: set[str] | frozenset[str], scopes: frozenset[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                opened.subtract(e.tag for e in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in scopes:
                return

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            number += 1
        if token["end"]:
            close({tag}, frozenset() if tag in SCOPES or tag in DROPPED else SCOPES)
            continue
        if tag in SIBLINGS:
            close(SIBLINGS[tag], SCOPES)
        elif tag not in INLINE:
            close({"p"}, SCOPES)
        if tag not in VOID:
            parent, attributes = stack[-1], token["attributes"]
            role = role_of(tag, attributes, bool(opened["article"] or opened["main"]))
            path = paths.setdefault((parent.path, tag), len(paths) + 1)
            element = Element(tag, path, parent, len(elements), parent.depth + 1, parent.unseen or role == "unseen", role == "furniture", parent.linked or tag == "a", parent.wrapper, parent.article)
            if element.furniture:
                element.wrapper = element
            # Reader comments and teasers are often marked up as articles, too.
            if tag == "main" or (tag == "article" and not any(names_furniture(a or b or c) for _, a, b, c, _ in ATTRIBUTE.findall(attributes))):
                element.article = element
            stack.append(element)
            elements.append(element)
            opened[tag] += 1
    add(page[at:])
    return pieces, elements


def as_blocks(pieces: list[Piece]) -> list[Block]:
    blocks, number = [], None
    for piece in pieces:
        if piece.number != number:
            if not piece.text.strip():
                continue
            number = piece.number
            blocks.append(Block(piece.element))
        blocks[-1].parts.append(piece.text)
        if piece.linked:
            blocks[-1].linked += len(piece.text.strip())
    return blocks


def path_prose(blocks: list[Block], texts: list[str]) -> dict[int, float]:
    """Per tag path: mean text length times mean punctuation."""
    totals = defaultdict(lambda: [0, 0, 0])
    for block, text in zip(blocks, texts, strict=True):
        own = totals[block.element.path]
        own[0] += 1
        own[1] += len(text)
        own[2] += len(PUNCTUATION.findall(text))
    return {path: length * marks / n**2 for path, (n, length, marks) in totals.items()}


@dataclass
class Held:
    """What a piece of furniture holds: blocks by tag path, and the prose of paths that are partly and fully inside."""

    paths: Counter[int] = field(default_factory=Counter)
    inside: float = 0
    complete: float = 0
    articles: set[str] = field(default_factory=set)


def find_wrappers(pieces: list[Piece], furniture: list[Element]) -> set[int]:
    """Furniture, by place, that holds the page's article or most of its prose.

    Each tag path counts once, so that many comments don't outweigh an article.
    """
    blocks = as_blocks(pieces)
    prose = path_prose(blocks, [b.text() for b in blocks])
    whole, everywhere = sum(prose.values()), Counter(b.element.path for b in blocks)
    held: dict[int, Held] = defaultdict(Held)

    def put(into: Held, path: int, n: int) -> None:
        into.inside += prose[path] * (not into.paths[path])
        into.paths[path] += n
        into.complete += prose[path] * (into.paths[path] == everywhere[path])

    free = False
    for block in blocks:
        article, e = block.element.article, block.element.wrapper
        if article is not None:
            free |= article.wrapper is None
            if article.wrapper is not None:
                held[article.wrapper.at].articles.add(article.tag)
        if e is not None:
            put(held[e.at], block.element.path, 1)
    found = set()
    for e in reversed(furniture):  # inner furniture first, then added to what is around it
        own = held.pop(e.at, None)
        if own is None:
            continue
        share = own.inside / (own.inside + whole - own.complete) if own.inside else 0
        if "main" in own.articles or (share > (ARTICLE_WRAPPER_SHARE if own.articles and not free else WRAPPER_SHARE) and (own.articles or not free)):
            found.add(e.at)
        outer = e.parent.wrapper
        if outer is not None:
            small, large = sorted((own, held[outer.at]), key=lambda h: len(h.paths))
            for path, n in small.paths.items():
                put(large, path, n)
            large.articles |= small.articles
            held[outer.at] = large
    return found


def read_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Blocks of text outside page furniture, in page order, and all elements. Furniture around the article counts as none."""
    pieces, elements = read_pieces(page)
    furniture = [e for e in elements if e.furniture]
    wrappers = find_wrappers(pieces, furniture) if furniture else set()
    for e in furniture:
        outer = e.parent.wrapper
        e.dropped = e.at not in wrappers or (outer is not None and outer.dropped)
    return [b for b in as_blocks([p for p in pieces if p.element.wrapper is None or not p.element.wrapper.dropped]) if b.text()], elements


def prose_scores(paths: list[int], texts: list[str]) -> np.ndarray:
    """Per block: mean text length times mean punctuation of its tag path, smoothed along the page."""
    totals = defaultdict(lambda: np.zeros(3))
    for path, text in zip(paths, texts, strict=True):
        totals[path] += (1, len(text), len(PUNCTUATION.findall(text)))
    lengths, marks = np.array([totals[p][1:] / totals[p][0] for p in paths]).T
    smooth = lambda x: np.convolve(np.pad(x, 1, "edge"), [0.25, 0.5, 0.25], "valid")
    return smooth(lengths) * (1 + smooth(marks))


def content_roots(blocks: list[Block], elements: list[Element], texts: list[str], chosen: np.ndarray) -> list[Element]:
    """The articles on the tag path that holds most of the chosen text, or else the innermost container of all prose but outliers."""
    prose = path_prose(blocks, texts)
    least = OUTLIER * max(prose.values())
    held, content = [0] * len(elements), [0] * len(elements)
    for block, text, yes in zip(blocks, texts, chosen, strict=True):
        held[block.element.at] += len(text) * bool(yes)
        content[block.element.at] += prose[block.element.path] >= least
    for e in reversed(elements[1:]):
        held[e.parent.at] += held[e.at]
        content[e.parent.at] += content[e.at]
    by_path: dict[int, list[Element]] = defaultdict(list)
    for e in elements:
        if e.article is e and (e.wrapper is None or not e.wrapper.dropped):
            by_path[e.path].append(e)
    # An article may go on in a second element beside the first.
    articles = [found for found in by_path.values() if sum(held[e.at] for e in found) >= 0.75 * held[0]]
    if articles:
        return min(articles, key=lambda found: found[0].depth)
    return [max((e for e in elements if (e.tag in SCOPES or e.tag in ("td", "")) and content[e.at] == content[0]), key=lambda e: e.depth)]


def main_text(page: str | None) -> str:
    """Blocks of the article, joined by an empty line; empty if the page has no text."""
    blocks, elements = read_blocks(page or "")
    if not blocks:
        return ""
    texts = [b.text() for b in blocks]
    scores = prose_scores([b.element.path for b in blocks], texts)
    chosen = scores >= min(scores.std(), scores.max())
    roots = content_roots(blocks, elements, texts, chosen)
    inside = [False] * len(elements)
    for e in roots:
        inside[e.at] = True
    for e in elements[1:]:
        inside[e.at] |= inside[e.parent.at]
    # Links may be a menu where no element marks the article; inside one they are references.
    marked = roots[0].article is roots[0]
    menu = lambda b, t, c: not marked and not c and b.element.tag != "p" and not is_heading(b.element) and b.linked >= 0.9 * len(t)
    return "\n\n".join(t for b, t, c in zip(blocks, texts, chosen, strict=True) if inside[b.element.at] and not menu(b, t, c))


def is_heading(e: Element | None) -> bool:
    while e is not None and e.tag in INLINE:
        e = e.parent
    return e is not None and e.tag in HEADINGS


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Every page with `text`, its article, and `n_chars`, the text's code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out; a null or empty page gives an empty text. Memory and time grow with a page's length,
    however deep its elements lie in each other. Input columns named `text` or `n_chars`
    are replaced. Pages are independent of each other, so nothing is shuffled.
    """
    at = pages.columns.index(html_column)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [main_text(page) for page in batch.column(at).to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_columns(pages, html_column, "text string, n_chars long", make)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
