"""The main text of web pages.

A page is cut into blocks of text.  A first pass judges each block by itself: by its length, its
density of links and of stop words, and by the elements around it.  A second pass gives blocks
too short to judge the label of the nearest decided neighbours.  An element that is marked as
the article speaks for the blocks in it, but neither lets in lists of links nor shuts out prose
that stands elsewhere.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or
    she that the their there they this to was we were which will with you
    aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer es
    für hat ich im ist mit nach nicht noch nur oder sich sie sind so über um und von vor war wie
    wird zu zum zur
    au aux avec ce ces cette dans de du elle en est et être il ils je la le les leur lui mais ne
    nous par pas pour plus qu que qui sa se ses son sur un une vous
    al como con del el ella ellos entre era esta este fue ha han hay las lo los más me muy no nos
    o para pero por porque se ser si sin sobre su sus también una uno y ya""".split()
)

#: Elements whose text is never read.
_SILENT = frozenset("script style noscript template svg math iframe object canvas audio video head select textarea button".split())
#: Elements that hold what surrounds an article.
_AROUND = frozenset("nav header footer aside form menu dialog".split())
#: Elements that hold an article.
_MAIN = frozenset(("article", "main"))
#: Elements that begin and end a block of text.
_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that have no end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in `class`, `id` or `role` of an element that holds no article text.
_AROUND_NAMES = re.compile(
    r"""(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertorial|banner|breadcrumbs?|comments?|commentlist|complementary|consent
    |contentinfo|cookies?|cookiebar|disqus|footer|gdpr|legal|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice
    |pager|pagination|popup|promo|promoted|recommended|related|replies|respond|search|share|sharing|sidebar|signup|site-header
    |social|sponsored?|sponsor|subscribe|tags|toolbar|widget)(?=$|[\s_-])""",
    re.VERBOSE | re.IGNORECASE,
)
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|article-?body|main|post-?(?:body|content)|entry-?content|story)(?=$|[\s_-])", re.IGNORECASE)
_NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_TOKENS = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[a-zA-Z/][^<>]*\Z""", re.DOTALL)
#: What swallows the rest of a page after its last complete tag.
_UNCLOSED = re.compile(r"(?:<!--.*|<[a-zA-Z/][^<>]*)\Z", re.DOTALL)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)

#: A block of at least so many words is judged by itself.
LONG_WORDS = 12
#: Shares of words in links above which a block is a menu, and of stop words from which it is prose.
LINK_DENSITY, STOP_DENSITY = 0.4, 0.15
#: The same share of links for prose and short lines of an article, which may be rich in links.
ARTICLE_LINK_DENSITY = 0.8


def _place(name: str, attributes: str, outer: str | None) -> str | None:
    """What an element holds: "silent", "around", "main" or, if it does not tell, as outside."""
    if outer == "silent" or name in _SILENT or (attributes and _HIDDEN.search(attributes)):
        return "silent"
    if outer == "around" or (name in _AROUND and not (name == "header" and outer == "main")):
        return "around"
    named = " ".join(filter(None, (x for found in _NAMING.findall(attributes) for x in found))) if attributes else ""
    if name not in ("html", "body") and named:
        if _AROUND_NAMES.search(named):
            return "around"
        if _MAIN_NAMES.search(named):
            return "main"
    return "main" if name in _MAIN else outer


def blocks(page: str) -> list[tuple[str, str | None, int]]:
    """(text, place, words in links) of each block of a page, in order, blank ones left out.

    Headings of an article often link to it, so their links do not count.
    """
    found: list[tuple[str, str | None, int]] = []
    stack: list[tuple[str, str | None]] = []
    opened: Counter[str] = Counter()  # elements of each name in the stack
    last = page.rfind(">") + 1  # no tag ends after this
    place: str | None = None
    parts: list[str] = []
    linked = links = at = 0
    heading = False

    def close() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((text, place, linked))
        parts, linked = [], 0

    while at < len(page):
        match = _TOKENS.search(page, at, last)
        text = page[at : match.start()] if match else _UNCLOSED.sub("", page[at:])
        if text and place != "silent":
            text = html.unescape(text)
            parts.append(text)
            if links and not (heading and place == "main"):
                linked += len(text.split())
        if not match:
            break
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                break
            continue
        if name in _BLOCKS:
            close()
            heading = name in _HEADINGS and not match[1]
        elif name == "br":
            parts.append(" ")
        if match[1]:
            if name == "a":
                links = max(0, links - 1)
            if opened[name]:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name)
                outer = stack[depth - 1][1] if depth else None
                if outer != place and name not in _BLOCKS:
                    close()
                opened.subtract(inner for inner, _ in stack[depth:])
                del stack[depth:]
                place = outer
        elif name not in _VOID and not match[3].endswith("/"):
            if name in ("script", "style", "textarea", "title"):  # their text holds no tags
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                inner, at = page[at : end.start() if end else len(page)], end.end() if end else len(page)
                continue
            if name == "a":
                links += 1
            inside = _place(name, match[3], place)
            if inside != place and name not in _BLOCKS:
                close()
            stack.append((name, inside))
            opened[name] += 1
            place = inside
    close()
    return found


def _judged(text: str, place: str | None, linked: int) -> bool | None:
    """Whether a block is article text, as far as it tells by itself; None for short ones."""
    if place == "around":
        return False
    words = text.lower().split()
    long = len(words) >= LONG_WORDS
    prose = long and sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) >= STOP_DENSITY * len(words)
    if linked:
        limit = ARTICLE_LINK_DENSITY if place == "main" and (prose or not long) else LINK_DENSITY
        signs = sum(len(word) == 1 and not word.isalnum() for word in words)  # such as bars between links
        if linked > limit * (len(words) - signs * (place == "main")):
            return False
    # Tables, code and other languages have few stop words; there the article's element decides.
    return (prose or place == "main") if long else None


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty for a null or a page without one."""
    found = blocks(page or "")
    labels = [_judged(*block) for block in found]
    marked = any(place == "main" for _, place, _ in found)
    kept: dict[int, str] = {}
    # Short lines within a marked article and those outside it have neighbours of their own.
    for inside in (True, False):
        own = [i for i, (_, place, _) in enumerate(found) if (place == "main") == inside]
        decided = [i for i in own if labels[i] is not None]
        after = 0
        for i in own:
            while after < len(decided) and decided[after] < i:
                after += 1
            label = labels[i]
            if label is None:
                near = [decided[n] for n in (after - 1, after) if 0 <= n < len(decided)]
                least = min((abs(n - i) for n in near), default=0)
                # At equal distance the better label wins: short lines belong to the text beside them.
                label = any(labels[n] for n in near if abs(n - i) == least) if near else inside or not marked
            if label:
                kept[i] = found[i][0]
    return "\n".join(kept[i] for i in sorted(kept))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`pages` with `text`, the main text of each page, in place of any column of that name.

    Character references are decoded, white space within a block becomes one blank, and
    blocks are joined by line breaks.  A null, empty or textless page gives an empty text.
    """

    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return pages.withColumn("text", F.arrow_udf(extracted, "string")(F.col(html_col)))
