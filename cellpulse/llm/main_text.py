"""The main text of web pages, found by composite text density.

A page becomes a tree of its elements, without those that never hold an
article, such as menus, forms and comments.  Each element's density is its
characters per tag, lowered by the share of links.  The element whose children's
densities add up highest holds the article; the least density between it and
the body is the threshold for further parts outside it.  An element marked as
the article is taken whole, and headings above the text belong to it.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is no markup, tags and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|template|svg|xmp|noembed|noframes)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+[^>]*+>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: What can hold an article; anything else is a part of one.
CONTAINERS = frozenset("html body article main section div center form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An opening tag ends an open element of these names, unless one of the fences stands between.
IMPLIED_ENDS = {
    **dict.fromkeys(BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "optgroup"}, ({"p"}, {"td", "th", "button", "caption"})),
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, {"td", "th", "table"}),
}

#: Elements that are never part of an article.
NEVER_TEXT = frozenset("head nav footer aside menu button select option datalist input object audio video canvas map dialog".split())
#: Words in a class or id, and roles, that name such parts.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adsense adslot banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc toolbar topbar masthead header footer sidebar aside widget "
    "cookie cookies consent gdpr notice notification alert popup modal overlay disclaimer paywall newsletter subscribe subscription signup login search "
    "share sharing social related recommended recommendations".split()
)
#: Words that name readers' comments, which may look just like articles.
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond reply replies responses discussion".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
#: A name that starts like this describes the layout around the element, not the element: "has-sidebar".
LAYOUT_WORDS = frozenset("has with no without is".split())


def side_part(attributes: str) -> int:
    """1 where an element's attributes tell that it is hidden or a part beside the article, 2 for comments, else 0."""
    found = 0
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return 1
        if name == "role" and value.strip() in SIDE_ROLES:
            found = 1
        if name in ("class", "id"):
            for words in (re.findall("[a-z]+", part) for part in value.split()):
                if words and words[0] not in LAYOUT_WORDS:
                    if not COMMENT_WORDS.isdisjoint(words):
                        return 2
                    found = found or int(not SIDE_WORDS.isdisjoint(words))
    return found


class PageTree:
    """Elements in page order with parents before children; ``texts`` are (element, number of its block, decoded text)."""

    def __init__(self, html: str):
        self.names, self.parents, self.side = ["html"], [0], [0]
        self.texts: list[tuple[int, int, str]] = []
        path, open_names, at, block = [0], Counter(["html"]), 0, 0

        def close(count: int) -> None:
            for node in path[-count:]:
                open_names[self.names[node]] -= 1
            del path[-count:]

        for tag in MARKUP.finditer(html):
            if tag.start() > at:
                self.texts.append((path[-1], block, unescape(html[at : tag.start()])))
            at, name = tag.end(), (tag["name"] or "").lower()
            block += name in BLOCKS
            if not name:
                continue
            if tag["end"]:
                if open_names[name] and name != "html":
                    close(next(i for i, node in enumerate(reversed(path), 1) if self.names[node] == name))
                continue
            ended, fences = IMPLIED_ENDS.get(name, ((), ()))
            if any(open_names[other] for other in ended):
                for i, node in enumerate(reversed(path), 1):
                    if self.names[node] in fences:
                        break
                    if self.names[node] in ended:
                        close(i)
                        break
            if name == "br":
                self.texts.append((path[-1], block, " "))
            elif name not in VOID:
                self.names.append(name)
                self.parents.append(path[-1])
                self.side.append(0 if name in ("html", "body") else side_part(tag["attributes"]))
                path.append(len(self.names) - 1)
                open_names[name] += 1
        if at < len(html):
            self.texts.append((path[-1], block, unescape(html[at:])))
        self._leave_out_side_parts()

    def around(self, node: int) -> set[int]:
        """``node`` and all that it lies in, the page itself left out."""
        found = set()
        while node:
            found.add(node)
            node = self.parents[node]
        return found

    def _leave_out_side_parts(self) -> None:
        """Sets ``kept`` and ``in_article``.

        What lies around the page's first article stays whatever it is called,
        so does a form around the first heading, and an article's own header.
        """
        size, beside, first = len(self.names), [False] * len(self.names), {}
        self.in_article, self.kept = [False] * size, [True] * size
        for node in range(1, size):
            name, parent = self.names[node], self.parents[node]
            beside[node] = beside[parent] or name in NEVER_TEXT or self.side[node] == 2
            self.in_article[node] = self.in_article[parent] or name in ("article", "main")
            if not beside[node] and not self.side[node]:
                first.setdefault(name, node)
        needed = self.around(first.get("article", first.get("main", 0)))
        headed = self.around(first.get("h1", 0)) | needed
        for node in range(1, size):
            name = self.names[node]
            if name == "header":
                side = not self.in_article[node]
            elif name == "form":
                side = node not in headed
            else:
                side = name in NEVER_TEXT or self.side[node] and node not in needed
            self.kept[node] = self.kept[self.parents[node]] and not side


def densities(tree: PageTree) -> tuple[list[float], list[float]]:
    """(density, sum of the parts' densities) of every element; text right inside an element counts as a part.

    Outside articles, what consists of links for the most part is a menu and leaves ``tree.kept``.
    """
    size = len(tree.names)
    chars, tags, link_chars, link_tags = [0] * size, [0] * size, [0] * size, [0] * size
    own = [[] for _ in range(size)]
    for node, _, text in tree.texts:
        length = len("".join(text.split())) if tree.kept[node] else 0
        if length:
            own[node].append(length)
            chars[node] += length
    for node in range(size - 1, 0, -1):
        parent = tree.parents[node]
        if tree.kept[node]:
            if tree.names[node] == "a":
                link_chars[node], link_tags[node] = chars[node], link_tags[node] + 1
            chars[parent] += chars[node]
            tags[parent] += tags[node] + 1
            link_chars[parent] += link_chars[node]
            link_tags[parent] += link_tags[node]
    for node in range(1, size):
        menu = link_tags[node] >= 3 and 10 * link_chars[node] >= 8 * chars[node] and not tree.in_article[node] and tree.names[node] != "body"
        tree.kept[node] = tree.kept[node] and tree.kept[tree.parents[node]] and not menu
    link_share = link_chars[0] / max(1, chars[0])

    def density(c: int, t: int, lc: int, lt: int) -> float:
        if not c or lc == c:
            return 0.0
        t, lc, lt = max(1, t), max(1, lc), max(1, lt)
        return c / t * log(max(1, c * t / (lc * lt))) / log(log(c * lc / max(1, c - lc) + link_share * c + e))

    single = [density(*counts) for counts in zip(chars, tags, link_chars, link_tags, strict=True)]
    sums = [sum(density(length, 1, 0, 0) for length in lengths) for lengths in own]
    for node in range(1, size):
        if tree.kept[node]:
            sums[tree.parents[node]] += single[node]
    return single, sums


def main_text(html: str | None) -> str:
    """The article's blocks, one to a line."""
    tree = PageTree(html or "")
    single, sums = densities(tree)
    sums = [total if name in CONTAINERS else -1.0 for name, total in zip(tree.names, sums, strict=True)]
    best = list(range(len(sums)))  # of each subtree, the container with the greatest sum; the outermost of equals
    for node in range(len(sums) - 1, 0, -1):
        parent = tree.parents[node]
        if tree.kept[node] and sums[best[node]] > sums[best[parent]]:
            best[parent] = best[node]
    path = tree.around(best[0]) or {0}
    threshold = min(single[node] for node in path)
    article = max((node for node in path if tree.names[node] == "article"), default=max((node for node in path if tree.names[node] == "main"), default=best[0]))

    chosen = [False] * len(sums)
    chosen[article] = True
    for node, parent in enumerate(tree.parents):
        title = tree.names[node] in HEADINGS and (parent in path or not parent)
        chosen[node] = tree.kept[node] and (chosen[node] or chosen[parent] or title)
        if tree.kept[node] and not chosen[node] and single[node] and single[node] >= threshold:
            chosen[best[node]] = True

    blocks: dict[int, list[str]] = {}
    for node, block, text in tree.texts:
        if chosen[node]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    ``text`` has the page's article without menus, headers, footers, sidebars,
    notices, adverts, forms and reader comments: a line per block, white space
    within it as one space.  It is empty where the html is null, empty or
    without text.  ``n_chars`` counts its code points.
    """

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text, na_action=None).astype(object)

    return pages.select("page_id", "url", texts("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
