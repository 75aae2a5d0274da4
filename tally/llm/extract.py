"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at block-level tags.  Each block is described by its word
count and link density, by those of its neighbours, and by the kind of container around it.
A small decision tree, trained on the labelled table below, tells article text from menus,
notices and the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tally.llm.common import map_arrow, table

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody "
    "td tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SKIPPED_TAGS = frozenset("script style noscript template iframe object svg math head title textarea select button canvas audio video".split())
#: What a head may hold; anything else ends it, as its end tag may be left out.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
ARTICLE_TAGS = frozenset(("article", "main"))
MARGIN_TAGS = frozenset("nav header footer aside form menu dialog".split())
#: Words in class, id or role that name parts around an article.
MARGIN_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|cookies?|disqus|footer|gdpr|header|masthead|"
    r"menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|respond|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-]|\d)", re.I)
#: Of these, parts that follow a story and may hold short article elements of their own.
FOLLOWING_WORDS = re.compile(
    r"(?:^|[\s_-])(?:comments?|disqus|promo\w*|related|repl(?:y|ies)|respond|widget)(?=$|[\s_-]|\d)|(?:^|\s)sidebar(?=$|\s)", re.I)
ARTICLE_WORDS = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|body|text)(?=$|[\s_-]|\d)", re.I)

#: Inside an article these are text, unless they are named as a part of the margin and nothing else.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 header blockquote figure figcaption li td th pre dd dt".split())
ONLY_MARGIN = re.compile(r"\s*(?:ads?|advert\w*|comments?|newsletter|promo|related|share|sharing|signup|social|sponsored|subscribe)\s*", re.I)

# Neither a "<" in the text nor an open quote makes the search go over the same text again.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HREF = re.compile(r"(?:^|\s)href\s*=", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

#: Labelled blocks: words, link density, words and link density of the block before and of the
#: one after, container (1 inside an article element, 0 none, -1 inside a margin element), main text.
LABELLED_BLOCKS = (
    (8, 0.0, 2, 1.0, 60, 0.0, 1, 1), (60, 0.0, 8, 0.0, 75, 0.0, 1, 1), (75, 0.1, 60, 0.0, 40, 0.0, 1, 1),
    (3, 0.0, 40, 0.0, 55, 0.0, 1, 1), (1, 0.0, 55, 0.0, 12, 0.0, 1, 1), (12, 0.0, 1, 0.0, 0, 0.0, 1, 1),
    (5, 1.0, 30, 0.0, 45, 0.0, 1, 1), (14, 0.6, 45, 0.0, 5, 0.0, 1, 1), (2, 0.0, 0, 0.0, 0, 0.0, 1, 1),
    (30, 0.3, 3, 0.0, 3, 1.0, 1, 1), (140, 0.0, 9, 0.0, 1, 1.0, 1, 1), (6, 0.0, 6, 0.0, 6, 0.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (2, 1.0, 1, 1.0, 1, 1.0, -1, 0), (9, 0.0, 2, 1.0, 8, 0.0, -1, 0),
    (25, 0.0, 4, 1.0, 12, 0.0, -1, 0), (60, 0.1, 30, 0.0, 2, 1.0, -1, 0), (14, 0.2, 80, 0.0, 0, 0.0, -1, 0),
    (110, 0.0, 5, 0.0, 70, 0.0, -1, 0), (4, 0.5, 90, 0.0, 6, 0.4, -1, 0), (40, 0.0, 40, 0.0, 40, 0.0, -1, 0),
    (55, 0.0, 7, 0.0, 62, 0.0, 0, 1), (62, 0.05, 55, 0.0, 48, 0.0, 0, 1), (7, 0.0, 2, 1.0, 55, 0.0, 0, 1),
    (18, 0.0, 62, 0.0, 35, 0.0, 0, 1), (35, 0.1, 18, 0.0, 3, 1.0, 0, 1), (5, 0.0, 48, 0.0, 51, 0.0, 0, 1),
    (24, 0.0, 0, 0.0, 0, 0.0, 0, 1), (90, 0.2, 1, 1.0, 4, 1.0, 0, 1), (16, 0.0, 30, 0.0, 2, 0.9, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 8, 0.0, 0, 0), (22, 0.9, 5, 1.0, 12, 0.8, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0), (6, 0.0, 2, 1.0, 3, 1.0, 0, 0), (40, 0.8, 3, 1.0, 3, 1.0, 0, 0),
    (3, 0.0, 2, 0.0, 4, 0.0, 0, 0), (8, 0.5, 1, 1.0, 2, 1.0, 0, 0), (2, 0.0, 0, 0.0, 1, 1.0, 0, 0),
    (1, 1.0, 50, 0.0, 0, 0.0, 0, 0), (2, 1.0, 62, 0.0, 3, 1.0, 0, 0), (3, 1.0, 35, 0.1, 1, 1.0, 0, 0),
    (6, 0.9, 80, 0.0, 2, 1.0, 0, 0), (5, 1.0, 90, 0.0, 40, 0.0, 0, 0), (12, 0.8, 45, 0.0, 8, 1.0, 0, 0),
)


def train_tree(rows, depth: int = 5):
    """A decision tree: nested ``(feature, limit, below, above)`` with 0 or 1 at the leaves.

    Splits lower the Gini impurity most; ties go to the first feature and lowest limit.
    """
    labels = [r[-1] for r in rows]
    majority = int(2 * sum(labels) >= len(labels))
    if depth == 0 or len(set(labels)) < 2:
        return majority

    def impurity(part):
        return 2 * sum(part) * (len(part) - sum(part)) / len(part)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [[r[-1] for r in rows if (r[feature] > limit) == side] for side in (False, True)]
            gain = impurity(labels) - sum(map(impurity, sides))
            if best is None or gain > best[0] + 1e-12:
                best = gain, feature, limit
    if best is None or best[0] <= 1e-12:
        return majority
    _, feature, limit = best
    return feature, limit, *(train_tree([r for r in rows if (r[feature] > limit) == side], depth - 1) for side in (False, True))


@lru_cache(maxsize=1)
def block_tree():
    return train_tree(LABELLED_BLOCKS)


def is_main_text(features, tree) -> bool:
    while isinstance(tree, tuple):
        feature, limit, below, above = tree
        tree = above if features[feature] > limit else below
    return bool(tree)


def text_blocks_of(html: str) -> list[tuple[str, int, float, int]]:
    """Blocks in page order: text, words, link density, container (1 article, 0 none, -1 margin)."""
    blocks: list[tuple[str, int, float, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    # Tag, container, hidden.  Container -1 is a margin by its names only, which may also be those
    # of a wrapper ("has-sidebar"), so an article element inside opens it again; -2 stays a margin.
    stack: list[tuple[str, int, bool]] = []
    opened: Counter[str] = Counter()
    linked_from = None  # how deep the open link stands; it ends with the element around it
    at = 0
    told = False  # whether a block of an article has been seen

    def leave(depth: int) -> None:
        nonlocal linked_from
        opened.subtract(entry[0] for entry in stack[depth:])
        del stack[depth:]
        if linked_from is not None and depth < linked_from:
            linked_from = None

    def text(piece: str) -> None:
        if stack and stack[-1][0] == "head" and piece.strip():
            leave(len(stack) - 1)
        if piece and not (stack and stack[-1][2]):
            parts.append(piece)
            if linked_from is not None:
                linked.append(piece)

    def close() -> None:
        nonlocal told
        joined = " ".join(unescape("".join(parts)).split())
        if joined:
            words = len(joined.split(" "))
            inside = len(unescape(" ".join(linked)).split())
            blocks.append((joined, words, min(1.0, inside / words), max(-1, stack[-1][1]) if stack else 0))
            told = told or blocks[-1][3] == 1
        parts.clear(), linked.clear()

    while at < len(html):
        match = _TOKEN.search(html, at)
        if not match:
            text(html[at:])
            break
        text(html[at:match.start()])
        at = match.end()
        closing, name, attributes = match.group(1), match.group(2), match.group(3)
        if name is None:
            continue
        name = name.lower()
        if not closing and name == "body" and opened["head"]:
            leave(next(k for k, entry in enumerate(stack) if entry[0] == "head"))
        elif not closing and stack and stack[-1][0] == "head" and name not in HEAD_TAGS:
            leave(len(stack) - 1)
        if name == "br":
            text(" ")
            continue
        if name in BLOCK_TAGS:
            close()
        if name == "a":
            linked_from = len(stack) if not closing and _HREF.search(attributes) else None
        if closing:
            if opened[name]:
                leave(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name))
            continue
        if name in VOID_TAGS or attributes.endswith("/") and name in SKIPPED_TAGS:
            continue
        if name in ("script", "style", "textarea", "title"):
            # Raw text up to the end tag, whatever it looks like.
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        container, hidden = stack[-1][1:] if stack else (0, False)
        if name in BLOCK_TAGS or name in SKIPPED_TAGS:
            while name in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") and stack and stack[-1][0] == "p":
                leave(len(stack) - 1)  # a paragraph ends where the next block begins
            named = " ".join(x for m in _NAMES.findall(attributes) for x in m if x) if attributes else ""
            if container > -2 and name not in ("html", "body"):
                if name in ARTICLE_TAGS:
                    container = 1
                elif name in MARGIN_TAGS and not (name == "header" and container == 1):
                    container = -2
                elif container == 1 and name in TEXT_TAGS and not ONLY_MARGIN.fullmatch(named):
                    pass
                elif MARGIN_WORDS.search(named):
                    container = -2 if told and FOLLOWING_WORDS.search(named) else -1
                elif container >= 0 and ARTICLE_WORDS.search(named):
                    container = 1
            hidden = hidden or name in SKIPPED_TAGS or bool(attributes and _HIDDEN.search(attributes))
            stack.append((name, container, hidden))
            opened[name] += 1
    close()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = text_blocks_of(html or "")
    edge = ("", 0, 0.0, 0)
    kept = []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        if is_main_text((*block[1:3], *before[1:3], *after[1:3], block[3]), block_tree()):
            kept.append(block[0])
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (page_id, url, html).

    A null or empty page has the empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return map_arrow(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string")


def page_texts(spark, tables_dir):
    """Main text of every page and its length in code points."""
    return extract_pages(table(spark, tables_dir, "pages", "page_id", "url", "html")).selectExpr("*", "bigint(length(text)) AS n_chars")
