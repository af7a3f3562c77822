"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of a page becomes a line. Summed over a sliding window of lines, text is
dense in the article and thin around it: the article begins where the sums surge and ends where they dive. Short
lines between the first surge and the last dive belong to it, and so do those that share its container, such as its
heading. Menus, notices and the like are left out before, and text of links doesn't count.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadpulse.llm.texts import from_texts

WINDOW_LINES = 3
# Characters in a window from which on text is dense.
DENSE = 80

# Attributes as browsers read them: a quote counts only where a value begins.
ATTRIBUTES = r"""(?:[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+|[\s/=])*+"""
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(script|style|noscript|iframe|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)", re.S | re.I)
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
CONTAINERS = set("article center div main section table td".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ASIDE = set("head nav footer aside form menu dialog button object select svg template".split())
NEVER_ASIDE = set("html body main article h1 h2 h3 h4 h5 h6".split())
ASIDE_ATTRIBUTES = re.compile(
    r"""\brole\s*=\s*["']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert)|\baria-hidden\s*=\s*["']?true
    |\sstyle\s*=\s*["'][^"']*display\s*:\s*none|\shidden(?:[\s=]|$)""".replace("\n    ", ""), re.I)
NAMES = re.compile(r"""\s(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ASIDE_NAME = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar
    |navigation|newsletter|notices?|pagination|popup|promo|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe
    |widget)(?![a-z])""".replace("\n    ", ""), re.I)
# Such names tell what stands beside or inside an element, not what it is: has-sidebar, no-ads.
STATE_NAME = re.compile(r"(?:has|have|with|without|no|not|hide|show)[-_]", re.I)


class Line(NamedTuple):
    text: str
    free: int  # characters outside links
    box: int  # number of the container that holds the line
    heading: bool


class Box(NamedTuple):
    """A container of lines ``start`` to ``end``; ``article`` is the number of the article element around or at it, or -1."""
    parent: int
    name: str
    start: int
    end: int
    article: int


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds a menu, a notice, comments or the like, by its tag, role, class or id."""
    if name in NEVER_ASIDE or name in VOID:
        return False
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if not attributes or attributes.isspace():
        return False
    names = (part for found in NAMES.findall(attributes) for value in found for part in value.split())
    return any(ASIDE_NAME.search(part) and not STATE_NAME.match(part) for part in names) or bool(ASIDE_ATTRIBUTES.search(attributes))


def page_lines(html: str) -> tuple[list[Line], list[Box]]:
    """The blocks of a page outside menus and the like, in order, and the containers that hold them."""
    lines: list[Line] = []
    boxes = [Box(-1, "", 0, 0, -1)]
    parts: list[str] = []
    opened = dict.fromkeys(CONTAINERS, 0)
    linked = box = depth = at = 0
    in_link = heading = False
    hidden: str | None = None

    def add(text: str) -> None:
        nonlocal linked
        if text and hidden is None:
            parts.append(unescape(text))
            linked += len(text) if in_link else 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append(Line(text, max(0, len(text) - linked), box, heading))
        parts.clear()
        linked = 0

    def leave() -> None:
        nonlocal box
        opened[boxes[box].name] -= 1
        boxes[box] = boxes[box]._replace(end=len(lines))
        box = boxes[box].parent

    for tag in MARKUP.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name, ends = (tag[3] or "").lower(), bool(tag[2])
        if not name:
            continue
        if hidden is not None:
            # A form around the whole page, or a wrapper with a misleading name, isn't an aside.
            wraps = not ends and (name == "main" or (name == "article" and hidden == "form"))
            if hidden == name and not tag[4].endswith("/"):
                depth += -1 if ends else 1
            if depth == 0 or wraps or name == "body" or (hidden in ("p", "li") and name in BLOCKS and not ends):
                hidden = None
            if hidden is not None or name == "body" or ends:
                continue
        if name in BLOCKS:
            end_line()
            heading = name == "h1" and not ends
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not ends
        if not ends and is_aside(name, tag[4], boxes[box].article >= 0):
            if not (name == "svg" and tag[4].endswith("/")):
                end_line()
                hidden, depth = name, 1
        elif name in CONTAINERS and not ends:
            number = len(boxes)
            boxes.append(Box(box, name, len(lines), 0, number if name in ("article", "main") else boxes[box].article))
            opened[name] += 1
            box = number
        elif name in CONTAINERS and opened[name]:
            while boxes[box].name != name:
                leave()
            leave()
            in_link = False
    add(html[at:])
    end_line()
    while box:
        leave()
    boxes[0] = boxes[0]._replace(end=len(lines))
    return lines, boxes


def dense_lines(lines: list[Line]) -> list[int]:
    """Lines in a window of their container that holds much text; the fullest windows if none does."""
    windows = [[j for j in range(i, min(i + WINDOW_LINES, len(lines))) if lines[j].box == lines[i].box] for i in range(len(lines))]
    sums = [sum(lines[j].free for j in window) for window in windows]
    least = max(1, min(DENSE, max(sums, default=0)))
    return sorted({j for window, total in zip(windows, sums) if total >= least for j in window if lines[j].free})


def main_text(html: str) -> str:
    """The lines from the first surge to the last dive and around them in their container, joined by newlines.

    If most dense text stands in article elements, dense text before and after them doesn't count.
    """
    lines, boxes = page_lines(html)
    dense = dense_lines(lines)
    if not dense:
        return "\n".join(line.text for line in lines if boxes[line.box].article >= 0)
    inside = [i for i in dense if boxes[lines[i].box].article >= 0]
    marked = 2 * sum(lines[i].free for i in inside) >= sum(lines[i].free for i in dense)
    first, last = (inside[0], inside[-1]) if marked else (dense[0], dense[-1])
    heading = max((i for i in range(first + 1) if lines[i].heading and (boxes[lines[i].box].article >= 0) == marked), default=first)
    if marked:
        low, end = min(heading, boxes[boxes[lines[first].box].article].start), boxes[boxes[lines[last].box].article].end
        return "\n".join(line.text for line in lines[low:end])
    box = below = lines[first].box
    while boxes[box].start > heading or boxes[box].end <= last:
        below, box = box, boxes[box].parent
    low, end = boxes[box].start, boxes[box].end
    if not box:
        # The page itself isn't a container of its article: only lines next to it belong to it, up to one of links.
        low, end = min(heading, boxes[below].start if below else first), last + 1
        while low and lines[low - 1].free:
            low -= 1
        while end < len(lines) and lines[end].free:
            end += 1
    return "\n".join(line.text for line in lines[low:end])


def extract_main_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the main text of each page's ``html`` as ``text``, with its length ``n_chars``.

    The text has one line for each block, with character references decoded and white space made single spaces. It is empty
    for a null or empty page and for one that has only menus and links. Columns named like new ones are replaced.
    """
    def compute(texts: list[bytes | None]) -> dict:
        found = [main_text((text or b"").decode("utf-8", "replace")) for text in texts]
        return {"text": found, "n_chars": [len(x) for x in found]}

    return from_texts(pages, compute, "text string, n_chars long", keep, text="html")
