"""Main text of web pages by tag-path ratios.

All text below one path of tags, such as ``body > article > p``, plays the same
part in a page.  For each path the text length and the punctuation are summed
and set against the number of text blocks and the length of linked text.  The
two ratios are smoothed over neighbouring paths, fused and compared with a
threshold.  The article is the ``<article>`` that holds nearly all text on the
selected paths, or else the innermost element around all of it and all headings.
Its blocks make up the main text, without the parts that tags and class names
mark as boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

# One comment, declaration or tag.  Quantifiers are possessive: no backtracking.
MARKUP = re.compile(
    r"<!--(?:[^-]|-(?!->))*+(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)")
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|style)\b\s*+(?:=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noframes iframe xmp noembed".split())
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp
s samp small span strike strong sub sup time tt u var wbr""".split())
# An opening tag that ends an open element of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
HOLDERS = set("ul ol dl table div article section main body td th blockquote".split())

SECTIONS = set("body article main section div td center".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

NEVER = set("""head script style template noscript nav footer aside form button select textarea input iframe object
svg canvas video audio dialog menu title noframes xmp noembed""".split())
# Of these, the ones whose text a browser does show.
SHOWN = set("nav footer aside form button".split())
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banners?|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alerts?|popups?|modal|"
    r"overlay|sidebars?|menus?|nav\w*|breadcrumbs?|headers?|masthead|footers?|copyright|comments?|disqus|repl(?:y|ies)|"
    r"respond|share|sharing|social|related|recommend\w*|newsletter|subscri\w*|signup|login|search|pagination|pager|"
    r"widgets?|toolbar|skip|tags|hidden)(?:$|[\s_-])", re.I)
CONTENT_MARKS = re.compile(r"(?:^|[\s_-])(?:article|content|story|post|entry|main|text)(?:$|[\s_-])", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。，、！？；：]")


@dataclass
class Element:
    tag: str
    path: int  # the same number for all elements below one line of tags and class names
    number: int  # in the order of opening tags
    parent: Element | None
    boilerplate: bool
    linked: bool
    unseen: bool


@dataclass
class Block:
    text: str
    element: Element
    linked: int


def _boilerplate(tag: str, rest: str, within: Counter[str]) -> tuple[bool, str]:
    """Whether the tag marks boilerplate, and its class names."""
    if tag in NEVER or tag == "header" and not within["article"] and not within["main"]:
        return True, ""
    names = ""
    for key, *values in ATTRIBUTE.findall(rest):
        value = "".join(values)
        key = key.lower()
        if key == "hidden" or key == "style" and HIDDEN.search(value):
            return True, ""
        if key in ("class", "id", "role"):
            names = f"{names} {value}"
    if tag in ("html", "body", "article", "main"):
        return False, names
    return bool(MARKED.search(names)) and not CONTENT_MARKS.search(names), names


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, white space collapsed; broken markup is read as browsers do."""
    stack = [Element("", 0, 0, None, False, False, False)]
    within: Counter[str] = Counter()  # tags of the elements on the stack
    paths: dict[tuple[int, str], int] = {}
    parts: list[str] = []
    linked, numbers, at = 0, 0, 0
    owner = stack[0]

    def done() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            yield Block(text, owner, linked)
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw)
        parts.append(text)
        if stack[-1].linked:
            linked += len(text.strip())

    while True:
        found = MARKUP.search(page, at)
        if not found:
            add(page[at:])
            break
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        tag = (found["name"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append("\n")
            continue
        if tag not in INLINE:
            yield from done()
        if found["end"]:
            if within[tag]:
                closed = None
                while closed != tag:
                    closed = stack.pop().tag
                    within[closed] -= 1
        elif tag not in VOID:
            if tag not in INLINE:
                close = SIBLINGS.get(tag, set()) | {"p"}
                for k in range(len(stack) - 1, 0, -1) if any(within[t] for t in close) else ():
                    if stack[k].tag in close:
                        within.subtract(x.tag for x in stack[k:])
                        del stack[k:]
                        break
                    if stack[k].tag in HOLDERS and stack[k].tag not in close:
                        break
            if tag in RAW:
                end = re.compile(f"</{tag}[^>]*+(?:>|\\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            top = stack[-1]
            marked, names = _boilerplate(tag, found["rest"], within)
            numbers += 1
            step = ".".join([tag, *names.split()[:2]])
            path = top.path if tag in INLINE else paths.setdefault((top.path, step), len(paths) + 1)
            stack.append(Element(tag, path, numbers, top, top.boilerplate or marked, top.linked or tag == "a",
                                 top.unseen or tag in NEVER - SHOWN))
            within[tag] += 1
        if tag not in INLINE:
            owner = stack[-1]
    yield from done()


def content_paths(found: list[Block], threshold: float = 0.5) -> set[int]:
    """Paths whose fused ratio reaches ``threshold`` times the mean over all text."""
    stats: dict[int, list[float]] = {}
    for b in found:
        s = stats.setdefault(b.element.path, [0, 0, 0, 0])
        for k, x in enumerate((len(b.text), len(PUNCTUATION.findall(b.text)), 1, b.linked)):
            s[k] += x
    order = list(stats)
    text = [(s[0] - min(s[0], s[3])) / s[2] for s in stats.values()]
    marks = [s[1] / s[2] for s in stats.values()]

    def smooth(v: list[float]) -> list[float]:
        return [(v[max(0, i - 1)] + 6 * x + v[min(len(v) - 1, i + 1)]) / 8 for i, x in enumerate(v)]

    fused = [t * (1 + m) for t, m in zip(smooth(text), smooth(marks))]
    total = sum(s[0] for s in stats.values())
    mean = sum(f * s[0] for f, s in zip(fused, stats.values())) / total if total else 0
    return {p for p, f in zip(order, fused) if f >= threshold * mean}


def main_text(page: str | None) -> str:
    """The article of a page: blocks in page order, an empty line between them; empty if there is none."""
    found = [b for b in blocks(page or "") if not b.element.boilerplate]
    if not found:
        return ""
    chosen = content_paths(found)
    around: dict[int, Element] = {}  # all elements that hold a block
    weight: Counter[int] = Counter()  # text on the selected paths in each element
    marks: Counter[int] = Counter()  # blocks on the selected paths and headings in each element
    for b in found:
        x = b.element
        selected = x.path in chosen
        weight[x.number] += selected * len(b.text)
        marks[x.number] += selected or x.tag in HEADINGS
        while x and x.number not in around:
            around[x.number] = x
            x = x.parent
    order = sorted(around)
    for n in reversed(order[1:]):
        outer = around[n].parent.number
        weight[outer] += weight[n]
        marks[outer] += marks[n]

    def within(top: int) -> set[int]:
        inside = {top}
        for n in order:
            if n and around[n].parent.number in inside:
                inside.add(n)
        return inside

    # a page that tags its article says where it ends
    nearly_all = [n for n in order if weight[n] >= 0.9 * weight[0]]
    tagged = [n for n in nearly_all if around[n].tag == "article"]
    if tagged:
        inside = within(tagged[0])
        return "\n\n".join(b.text for b in found if b.element.number in inside)
    # else it reaches as far as selected text and headings do; around its core, other blocks of links are navigation
    core = max(n for n in nearly_all if not n or around[n].tag in SECTIONS)
    inside, central = within(min(core, max(n for n in order if marks[n] == marks[0]))), within(core)
    return "\n\n".join(b.text for b in found if b.element.number in inside and (
        b.element.number in central or b.element.path in chosen or b.element.tag in HEADINGS or b.linked < len(b.text)))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each row of ``pages``.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored and
    repeated rows are kept.  A null or empty page gives an empty text.
    ``n_chars`` counts code points.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(x) for x in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInPandas(
        read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
