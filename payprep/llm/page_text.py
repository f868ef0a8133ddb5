"""Main text of web pages, chosen by the ratios of their tag paths.

A page is cut into blocks of text, each with its path of block-level tags
from the root. For every path the text length and the punctuation of its
blocks are added up and divided by the number of blocks: long sentences mark
content, short links mark menus. Both ratios are fused into one score, which
is smoothed over neighbouring blocks, so that a heading shares in the text
below it. Paths whose mean score reaches a share of the page's best are
content, and so is all text in an article or main element, however short its
lines. Elements that are furniture by their tag, role or class never are; those
of running text only if that is their whole name.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from payprep.llm.arrays import add_columns

#: Outside landmarks, a path is content from this share of the best path's score.
CONTENT_SHARE = 0.05
#: Blocks of a page's article or main element count so many times.
LANDMARK_WEIGHT = 20.0

#: Elements that run on inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
FURNITURE = frozenset("nav header footer aside form script style noscript template title head button select option textarea iframe object svg canvas dialog menu".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title iframe noscript template".split())
LANDMARKS = frozenset("article main".split())
#: Elements whose class tells about the page's layout, not about themselves.
WHOLE_PAGE = LANDMARKS | {"html", "body"}
#: Elements of running text; a name like "market-share" says what they are about.
PROSE = frozenset("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th tr ul".split())
_NAMES = "ads?|advert\\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|search|share|sidebar|social|sponsor\\w*|subscribe|widget"
#: Names in class, id or role that mark furniture: as a part of a name, and as a whole one.
FURNITURE_NAME = re.compile(rf"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:{_NAMES})(?![a-z])", re.IGNORECASE)
FURNITURE_WHOLE_NAME = re.compile(rf"(?:class|id|role)\s*=\s*[\"']?(?:[^\"'>]*\s)?(?:{_NAMES})(?=[\s\"'>]|\Z)", re.IGNORECASE)
#: A comment, a declaration, or a tag with its name and attributes; an unclosed one runs to the end.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.DOTALL)
PUNCTUATION = re.compile(r"[.,;:!?¡¿…、。，！？；：]")


def _is_furniture(tag: str, attributes: str) -> bool:
    """Whether an element's own names mark it as furniture."""
    name = FURNITURE_WHOLE_NAME if tag in PROSE or tag in INLINE else FURNITURE_NAME
    return tag not in WHOLE_PAGE and name.search(attributes) is not None


def _text_blocks(page: str) -> list[tuple[str, bool, str]]:
    """The page's text blocks in order: path, whether it is in a landmark, text. Furniture is left out."""
    blocks: list[tuple[str, bool, str]] = []
    stack: list[tuple[str, str, bool, bool]] = []  # tag, path, furniture, landmark
    path, furniture, landmark = "", False, False
    held: list[str] = []
    at = 0

    def close() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                blocks.append((path, landmark, text))
            held.clear()

    while at < len(page):
        found = MARKUP.search(page, at)
        if not furniture:
            held.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        end, tag = found[1], (found[2] or "").lower()
        if not tag or (tag in INLINE and (end or not _is_furniture(tag, found[3]))):
            continue
        close()
        if end:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if tag in ("p", "li") and stack and stack[-1][0] == tag:  # their end tag may be left out
                stack.pop()
            parent = stack[-1] if stack else ("", "", False, False)
            dropped = parent[2] or tag in FURNITURE or _is_furniture(tag, found[3])
            stack.append((tag, f"{parent[1]}/{tag}", dropped, parent[3] or tag in LANDMARKS))
            if tag in RAW:
                stop = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = stop.end() if stop else len(page)
                stack.pop()
        _, path, furniture, landmark = stack[-1] if stack else ("", "", False, False)
    close()
    return blocks


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by a space; empty if there is none."""
    blocks = _text_blocks(page) if page else []
    sums: dict[str, list[float]] = {}
    for path, landmark, text in blocks:
        total = sums.setdefault(path, [0, 0, 0, LANDMARK_WEIGHT if landmark else 1.0])
        total[0] += 1
        total[1] += len(text)
        total[2] += len(PUNCTUATION.findall(text))
    fused = {path: weight * (length / n) * (1 + marks / n) for path, (n, length, marks, weight) in sums.items()}
    scores = [0.0, *(fused[path] for path, _, _ in blocks), 0.0]
    smooth: dict[str, float] = dict.fromkeys(sums, 0.0)
    for i, (path, _, _) in enumerate(blocks):
        smooth[path] += (scores[i] / 4 + scores[i + 1] / 2 + scores[i + 2] / 4) / sums[path][0]
    least = CONTENT_SHARE * max(smooth.values(), default=0.0)
    return " ".join(text for path, landmark, text in blocks if landmark or smooth[path] >= least)


def extract_main_text(pages: DataFrame, page: str = "html", to: str = "text") -> DataFrame:
    """Add column ``to``: the main text of each page; empty for null, empty or text-free pages.

    Character references are decoded and white space within a block is one
    space. Broken markup is read as far as it goes. Each row stands alone,
    so repeated pages give repeated texts. Other columns stay, but for one
    named ``to``, which is replaced.
    """
    return add_columns(pages, page, [StructField(to, StringType())], lambda column: [pa.array(map(main_text, column.to_pylist()), pa.string())])
