"""The main text of web pages by composite text density.

Navigation, adverts and the like go first, by element and by name; a name
does not count where the article itself or most of the text is inside. Each node
that remains has a density: its characters for each tag, lowered where links
hold much of them. The node whose children have the largest sum of densities
is the core of the article. From there the way leads up: to the end of an
article element, and on for as long as there is text beside it and not only
links. All that lies below belongs to the article, but for lists of links
beside the way.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A quote opens a value only after an equals sign.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup; it ends only at their own end tag.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var br img wbr".split()
)
#: Elements that hold no part of an article, and words in the class, id or
#: role of others that say the same. Names, and forms, can also be those of a
#: frame around the whole page.
DROPPED = RAW | frozenset("head nav footer aside button select dialog menu svg object canvas audio video".split())
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo related search share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Readers' comments, where a class says so; as an id these are chapters, too.
COMMENT_CLASSES = frozenset("commentlist reactions replies respond responses".split())
#: What else such a name may consist of. Another word makes it a name for
#: something to read about: the search-box goes, but search-engines stay.
PLAIN_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons cell col column container content desktop entry fixed form "
    "global group holder icons inner item items js label left legal link links list main media message mobile module more news "
    "outer overlay page panel part post posts primary reading right row secondary section sign signup site slot small sticky "
    "stories story text thread toggle tools top trail unit up user widget widgets wrap wrapper zone".split()
)
#: Parts with these names can hold more text than the article. Only a frame
#: around the page has its title inside, too.
WORDY_NAMES = frozenset(
    "ad ads advert advertisement adverts comment comments consent cookie cookies disqus newsletter notice notices "
    "promo related sponsor sponsored".split()
) | COMMENT_CLASSES
#: With one of these in its name, a header is that of the article.
ARTICLE_NAMES = frozenset("article entry post story".split())
KEPT = frozenset("html body main article".split())
#: An open element that the start of another one closes, up to a border.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
}
#: Elements nested deeper than this are taken as siblings, as browsers do.
MAX_DEPTH = 512
#: A block of so many characters is text of its own, and no label or notice.
SENTENCE = 80
NO_HEADING = 7
#: A closing tag looks no further than these for its start.
BORDERS = frozenset("html body article main td th table".split())


class _Node:
    __slots__ = ("tag", "parent", "dropped", "chars", "tags", "link_chars", "link_tags", "children", "density", "heading", "names")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        #: What speaks against it.
        self.names = names
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.children: list[_Node] = []
        self.density = 0.0
        #: The highest heading in it, 1 to 6.
        self.heading = int(tag[1]) if re.fullmatch("h[1-6]", tag) else NO_HEADING


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def _is_dropped(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    if tag in KEPT:
        return False
    hidden = "hidden" in attributes or "display:none" in re.sub(r"\s", "", attributes.get("style", "").lower())
    return tag in DROPPED or (tag == "header" and not inside) or hidden


def _names_against(tag: str, attributes: dict[str, str], inside: bool) -> frozenset[str]:
    """The words that say that an element is no part of an article."""
    against = {"form"} if tag == "form" else set()
    for attribute in ("class", "id", "role"):
        if attribute == "id" and re.fullmatch("h[1-6]", tag):
            continue  # made from the heading's text
        listed = DROPPED_NAMES | COMMENT_CLASSES if attribute == "class" else DROPPED_NAMES
        for name in attributes.get(attribute, "").split():
            words = {w for w in re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w.isalpha() and len(w) > 1}
            found = words & listed
            if words <= found | PLAIN_WORDS:
                against |= found - {"header"} if inside or words & ARTICLE_NAMES else found
    return frozenset(against)


def _parse(page: str) -> tuple[list[_Node], list[tuple[_Node, str]]]:
    """The block elements, parents first, and the blocks of text in page order."""
    root = _Node("html", None, False)
    nodes, open_, links = [root], [root], 0
    articles = 0
    blocks: list[tuple[_Node, str]] = []
    held: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            blocks.append((open_[-1], text))
            open_[-1].chars += len(text)

    def leave(depth: int) -> None:
        nonlocal articles
        while len(open_) > depth:
            articles -= open_.pop().tag in ("article", "main")

    at = 0
    while at < len(page):
        found = TAG.search(page, at)
        node = open_[-1]
        text = page[at : found.start() if found else len(page)]
        if text and not node.dropped:
            text = unescape(text)
            held.append(text)
            if links:
                node.link_chars += len(" ".join(text.split()))
        if not found:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            if not closing:
                node.tags += 1
                node.link_tags += tag == "a"
                if tag == "br":
                    held.append(" ")
            continue
        if tag in RAW:
            if not closing:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        end_block()
        if closing:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].tag == tag:
                    leave(depth)
                    break
                if open_[depth].tag in BORDERS:
                    break
            continue
        if tag in ("html", "body") and any(n.tag == tag for n in open_[1:]):
            continue
        closes, borders = CLOSES.get(tag, (("p",), BORDERS))
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth].tag in closes:
                leave(depth)
                break
            if open_[depth].tag in borders:
                break
        if tag == "body" and len(open_) > 1 and open_[-1].tag == "head":
            leave(len(open_) - 1)
        node = open_[-1]
        inside, given = articles > 0, _attributes(attributes) if attributes else {}
        child = _Node(tag, node, node.dropped or _is_dropped(tag, given, inside), _names_against(tag, given, inside))
        nodes.append(child)
        node.children.append(child)
        if tag not in VOID and len(open_) < MAX_DEPTH:
            open_.append(child)
            articles += tag in ("article", "main")
    end_block()
    return nodes, blocks


def _drop_named(nodes: list[_Node]) -> None:
    """Drop elements by their names, but not those that hold the article."""
    if not any(n.names for n in nodes):
        return
    plain = {id(n): max(n.chars - n.link_chars, 0) for n in nodes}
    titled = {id(n) for n in nodes if n.heading == 1 and n.chars}
    named: set[int] = set()
    free = 0
    for n in nodes:  # parents come first
        if (n.names and n.tag not in KEPT) or id(n.parent) in named:
            named.add(id(n))
        else:
            free += plain[id(n)]
    for n in reversed(nodes):
        if n.parent:
            plain[id(n.parent)] += plain[id(n)]
            if id(n) in titled:
                titled.add(id(n.parent))
    holders: set[int] = set()
    articles = [n for n in nodes if n.tag in ("article", "main") and not n.names and plain[id(n)]]
    article = max(articles, key=lambda n: plain[id(n)], default=None)
    if article and plain[id(article)] > free:
        while article:
            holders.add(id(article))
            article = article.parent
    for n in nodes:
        if n.parent and n.parent.dropped:
            n.dropped = True
        elif n.names and n.tag not in KEPT:
            most = 2 * plain[id(n)] > plain[id(nodes[0])]
            if n.names & WORDY_NAMES:
                holds = id(n) in titled and (most or id(n) in holders)
            else:
                holds = id(n) in holders or (most and (not articles or id(n) in titled))
            n.dropped = n.dropped or not holds


def _set_densities(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        if node.parent and not node.dropped:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
            if node.chars:
                node.parent.heading = min(node.parent.heading, node.heading)
    body = nodes[0]
    body_links = body.link_chars / max(body.chars, 1)
    for n in nodes:
        if n.dropped or not n.chars:
            continue
        plain = max(n.chars - n.link_chars, 1)
        base = math.log(n.chars / plain * n.link_chars + body_links * n.chars + math.e)
        share = n.chars / max(n.link_chars, 1) * n.tags / max(n.link_tags, 1)
        # The base is at least 1; 1 itself is no base.
        n.density = n.chars / n.tags * max(math.log(max(share, 1.0)) / math.log(max(base, 1.0) + 1.0), 0.0)


def _goes_on(node: _Node) -> bool:
    """Whether a part beside the article's core shows that the article is larger."""
    if node.heading == 1:
        return True
    is_text = node.heading < NO_HEADING or node.tag in ("p", "blockquote", "pre") or node.chars >= SENTENCE
    return is_text and 2 * node.link_chars < node.chars


def _is_link_list(node: _Node) -> bool:
    """Many links and little else; a title or a line with the author's link is none."""
    return node.heading > 1 and node.link_tags > 2 and 2 * node.link_chars >= node.chars


def _way_up(core: _Node) -> list[_Node]:
    """The nodes from the core up to the one that holds the whole article."""
    way = [core]
    while way[-1].parent:
        way.append(way[-1].parent)
    last = next((i for i, n in enumerate(way) if n.tag == "article"), 0)
    for i in range(last + 1, len(way)):
        beside = [c for c in way[i].children if c is not way[i - 1] and c.chars and not c.dropped]
        own = way[i].chars - way[i - 1].chars - sum(c.chars for c in beside)
        if own >= SENTENCE or any(map(_goes_on, beside)):
            last = i
        elif beside:
            break
    return way[: last + 1]


def main_text(page: str | None) -> str:
    """The article's blocks of text, one on each line."""
    nodes, blocks = _parse(page or "")
    if not blocks:
        return ""
    _drop_named(nodes)
    blocks = [(n, text) for n, text in blocks if not n.dropped]
    _set_densities(nodes)
    core = max(nodes, key=lambda n: sum(c.density for c in n.children))
    way = {id(n) for n in _way_up(core)}
    chosen: dict[int, bool] = {}
    for n in nodes:  # parents come first
        above = n.parent is not None and chosen[id(n.parent)]
        beside = above and id(n.parent) in way and n.parent is not core
        chosen[id(n)] = id(n) in way or (above and not (beside and _is_link_list(n)))
    found = [text for n, text in blocks if chosen[id(n)]]
    return "\n".join(found or [text for _, text in blocks])


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py()) for page in pages), pa.string())


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each whole page; pages without any (NULL and
    empty ones, too) get an empty text. A column named ``into`` is replaced."""
    return pages.withColumn(into, _main_text(F.col(f"`{html}`")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
