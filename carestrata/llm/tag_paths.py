"""Main text of HTML pages by tag-path ratios.

The text blocks of a page are grouped by their path of block-level tags from the root. Paths that
carry articles have much text and punctuation for each of their blocks; menus, notices and link
lists have little. The two ratios are smoothed over neighbouring paths in page order and fused with
the path's own amount of text into one score. The best path marks the content; other paths are kept if their own score passes the
threshold or if they lie in the same container as the best one, as headings do.

An element whose class, id or role names page furniture is left out, unless its text scores so much
better than all the rest that it must be a wrapper of the content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.tables import read_table

# Elements whose content is no text of the page.
RAW = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "object"}
# Elements that do not end a text block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "label", "data"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
# Containers of page furniture.
FURNITURE = {"nav", "footer", "aside", "form", "head", "menu", "dialog", "button", "select"}
# The first group names places of a layout, as wrappers often do; the other text that is no content.
FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:(banner|breadcrumbs?|footer|header|masthead|menu|nav\w*|pagination|share|sidebar|social|"
    r"toolbar|widget)|ads?|advert\w*|comments?|cookies?|consent|discussion|disqus|legal|modal|newsletter|notice|popup|"
    r"promo\w*|related|replies|respond|sponsor\w*|subscribe)(?:$|[\s_-])", re.I)
# Inside an article most of these words can name its own parts, such as a legal notice or related work.
# Only names that are nothing else mark furniture there.
ARTICLE_FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:(share|social|toolbar|widget|sidebar|pagination|breadcrumbs?)|ads?|advert\w*|comments?|cookies?|disqus|"
    r"newsletter|popup|promo\w*|replies|sponsor\w*|subscribe|related[\s_-](?:articles?|links?|posts?|stories))(?:$|[\s_-])", re.I)
# What the score of text in such elements counts against the text outside them.
LAYOUT_SHARE, OTHER_SHARE = 0.2, 0.03
# Containers whose parts belong together.
SECTIONS = {"section", "div", "td", "body"}
ARTICLES = {"article", "main"}
# Elements that hold the content whatever their class says.
ROOTS = {"html", "body"} | ARTICLES
# An opening tag of the key ends an open element of the values.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Comments, declarations, a tag that the page's end cuts off, and whole tags.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</?[a-zA-Z][^<>]*\Z|"
                   r"<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


@dataclass
class PagePaths:
    """The distinct tag paths of a page as a tree: path ``i`` extends path ``parents[i]`` by one tag.

    ``containers[i]`` is the nearest path at or above ``i`` whose parts belong together: an article
    if there is one, else a section. ``marked[i]`` are the paths at or above ``i``, from the root on,
    whose elements are named as furniture, each with its share. Path 0 is the page itself.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    containers: list[int] = field(default_factory=lambda: [0])
    marked: list[tuple[tuple[int, float], ...]] = field(default_factory=lambda: [()])
    known: dict[tuple[int, str, str], int] = field(default_factory=dict)

    def extend(self, path: int, name: str, in_article: bool, word: re.Match | None) -> int:
        # Elements of one class share a path; numbers in it tell only one element from the next.
        label = re.sub(r"\d+", "", word.string[word.string.rfind(" ", 0, word.end() - 1) + 1:].split(" ")[0]) if word else ""
        new = self.known.setdefault((path, name, label), len(self.parents))
        if new == len(self.parents):
            self.parents.append(path)
            self.marked.append(self.marked[path] + (((new, LAYOUT_SHARE if word[1] else OTHER_SHARE),) if word else ()))
            starts = name in ARTICLES or not in_article and name in SECTIONS
            self.containers.append(new if starts else self.containers[path])
        return new


@dataclass
class OpenTag:
    name: str
    path: int
    furniture: bool
    in_article: bool


def text_blocks(page: str, paths: PagePaths) -> Iterator[tuple[int, str]]:
    """The page's text blocks outside furniture elements, in order: number of the tag path, and text."""
    stack = [OpenTag("", 0, False, False)]
    still_open = Counter()
    parts: list[str] = []
    at = 0

    def flush():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not stack[-1].furniture:
            yield stack[-1].path, text

    while at < len(page):
        tag = TOKEN.search(page, at)
        if tag is None:
            parts.append(page[at:])
            break
        parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name in INLINE:
            continue
        yield from flush()
        if name in VOID:
            continue
        if tag[1]:
            closed = not still_open[name]
            while not closed:
                last = stack.pop().name
                still_open[last] -= 1
                closed = last == name
            continue
        while stack[-1].name in ENDS.get(name, {"p"}):
            still_open[stack.pop().name] -= 1
        marks = " ".join(x.strip("\"'") for x in ATTRIBUTE.findall(tag[3]))
        above = stack[-1]
        furniture = above.furniture or name in FURNITURE or name == "header" and not above.in_article
        words = ARTICLE_FURNITURE_WORDS if above.in_article else FURNITURE_WORDS
        word = None if name in ROOTS else words.search(marks)
        stack.append(OpenTag(name, paths.extend(above.path, name, above.in_article, word), furniture,
                             above.in_article or name in ARTICLES))
        still_open[name] += 1
    yield from flush()


def path_scores(blocks: list[tuple[int, str]]) -> dict[int, float]:
    """The fused score of every path that has text."""
    sums: dict[int, list[int]] = {}
    for path, text in blocks:
        s = sums.setdefault(path, [0, 0, 0])
        s[0] += 1
        s[1] += len(text)
        s[2] += len(PUNCTUATION.findall(text))
    ratios = [(chars / n, (1 + marks) / n) for n, chars, marks in sums.values()]

    def smooth(k: int, i: int) -> float:
        near = [(ratios[j][k], 2 if i == j else 1) for j in (i - 1, i, i + 1) if 0 <= j < len(ratios)]
        return sum(x * w for x, w in near) / sum(w for _, w in near)

    return {p: (smooth(0, i) * smooth(1, i) * ratios[i][0] * sums[p][1]) ** 0.5 for i, p in enumerate(sums)}


def content_scores(blocks: list[tuple[int, str]], tree: PagePaths) -> dict[int, float]:
    """The scores of the paths outside elements named as furniture, and inside those that wrap the content."""
    opened: set[int] = set()
    every = None
    while True:
        closed = {p: [m for m in tree.marked[p] if m[0] not in opened] for p, _ in blocks}
        scores = path_scores([b for b in blocks if not closed[b[0]]])
        hidden = [p for p in closed if closed[p]]
        if not hidden:
            return scores
        every = every or path_scores(blocks)
        value, outermost = max((every[p] * closed[p][0][1], closed[p][0][0]) for p in hidden)
        if value <= max(scores.values(), default=0):
            return scores
        opened.add(outermost)


def main_text(page: str | None, threshold: float = 0.5) -> str:
    """The page's main text: the kept blocks in page order, joined by one space.

    ``threshold`` is the share of the best path's fused score that another path needs.
    """
    tree = PagePaths()
    blocks = list(text_blocks(page or "", tree))
    if not blocks:
        return ""
    fused = content_scores(blocks, tree)
    best = max(fused, key=fused.__getitem__)
    container = tree.containers[best]
    inside = []
    for path, parent in enumerate(tree.parents):
        inside.append(path == container or path > 0 and inside[parent])
    return " ".join(text for path, text in blocks
                    if path in fused and (inside[path] or fused[path] >= threshold * fused[best]))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html", threshold: float = 0.5) -> DataFrame:
    """Main text of every page, from its whole HTML.

    Returns id, url, text (empty if the page has none, is empty or null) and n_chars, the text's
    code points. Character references are decoded. Repeated rows are all kept; other columns of
    ``pages`` are not carried.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(x, threshold) for x in batch["html"]]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    kind = pages.schema[id_col].dataType.simpleString()
    out = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html")).mapInPandas(
        extract, f"id {kind}, url string, text string, n_chars long")
    return out.withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
