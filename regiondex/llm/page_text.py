"""The visible text of web pages, laid out as a browser shows it.

A page becomes a tree, with the end tags that HTML lets authors leave out.
Hidden elements are skipped; the rest is written block by block, with markers
before list items and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What can follow a "<" in a page: a comment, a declaration, or a tag's name.
MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*+))")
#: An attribute and its value, quoted or not, or only what lies between attributes.
ATTRIBUTE = re.compile(r"[\s/]*+(?:([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"?+|'([^']*+)'?+|([^\s>]*+)))?+)?+")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript template iframe".split())
HIDDEN = set("head script style title noscript template iframe datalist object".split())
#: Parts of a drawing that aren't drawn where they stand.
UNDRAWN = set("defs desc metadata symbol".split())
#: Elements with lines of their own that aren't blocks of a page: choices, and texts in drawings.
LINES = set("option optgroup text".split())
BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
             "h4 h5 h6 header hr html legend li main nav ol p pre section summary table ul".split())
#: Blocks with an empty line before and after them.
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: An opening tag ends an open element of these names, unless one of the second lies in between.
IMPLIED = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"})}
SECTIONS = {"thead", "tbody", "tfoot"}
#: Parts of a table and what they can stand in; all that was left open within that ends before them.
PARTS = {**dict.fromkeys(("td", "th"), {"tr", "table"} | SECTIONS), "tr": {"table"} | SECTIONS,
         **dict.fromkeys(("caption", "colgroup", *SECTIONS), {"table"})}
#: Only parts of the table can stand in these.
FRAMES = {"table", "tr"} | SECTIONS


class Element:
    """A tag's name, attributes and children; text children are strings."""

    __slots__ = ("name", "attributes", "children")

    def __init__(self, name: str, attributes: dict[str, str] | None = None) -> None:
        self.name, self.attributes, self.children = name, attributes or {}, []

    def hidden(self) -> bool:
        if self.name in HIDDEN:
            return True
        if not self.attributes:
            return False
        style = self.attributes.get("style", "").lower().replace(" ", "")
        return ("hidden" in self.attributes or "display:none" in style or "visibility:hidden" in style
                or self.name == "input" and self.attributes.get("type", "").lower() == "hidden")


class Tag(NamedTuple):
    """A tag of a page, or what stands between "<" and ">" without being one (no name)."""

    start: int
    end: int
    name: str = ""
    closes: bool = False
    attributes: dict[str, str] | None = None
    empty: bool = False


def next_tag(html: str, at: int) -> Tag | None:
    """The first markup from ``at`` on; every character is read once.

    As in browsers, what isn't closed before the page ends is markup to the end.
    """
    found = MARKUP.search(html, at)
    if not found:
        return None
    if found[1] or found[2]:
        end = html.find("-->" if found[1] else ">", found.end())
        return Tag(found.start(), len(html) if end < 0 else end + (3 if found[1] else 1))
    attributes, place = {}, found.end()
    while place < len(html) and html[place] != ">":
        part = ATTRIBUTE.match(html, place)
        if part[1]:
            attributes.setdefault(part[1].lower(), unescape(part[2] or part[3] or part[4] or ""))
        place = part.end()
    if place >= len(html):
        return Tag(found.start(), len(html))
    return Tag(found.start(), place + 1, found[4].lower(), bool(found[3]), attributes, html[place - 1] == "/")


def parse(html: str) -> Element:
    """The element tree of a page; any text gives one."""
    root = Element("html")
    stack, at = [root], 0
    opened = Counter()  # how many elements of each name are on the stack

    def leave(k: int) -> None:
        opened.subtract(x.name for x in stack[k:])
        del stack[k:]

    def close(names: set[str], within: set[str]) -> None:
        if not any(opened[name] for name in names):
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].name in names:
                leave(k)
                return
            if stack[k].name in within:
                return

    def add(node: Element | str) -> None:
        """To the innermost open element; what can't stand in a table goes before it."""
        if stack[-1].name in FRAMES and (node.strip() if isinstance(node, str) else node.name not in PARTS):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == "table":
                    # An open table is the last child so far.
                    stack[k - 1].children.insert(-1, node)
                    return
        stack[-1].children.append(node)

    while at < len(html):
        tag = next_tag(html, at)
        text = html[at:tag.start if tag else len(html)]
        if text:
            add(unescape(text))
        if not tag:
            break
        at, name = tag.end, tag.name
        if not name:
            continue
        if tag.closes:
            close({name}, {"td", "th", "table"} - {name} if name not in FRAMES else {"table"} - {name})
            continue
        if name in BLOCKS:
            close({"p"}, {"td", "th", "table", "li", "div", "button", "blockquote"})
        if name in IMPLIED:
            close(*IMPLIED[name])
        if name in PARTS:
            if not opened["table"]:
                # Outside of a table, its parts are text like any other.
                continue
            leave(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].name in PARTS[name]) + 1)
            if name in ("td", "th") and stack[-1].name != "tr":
                row = Element("tr")
                add(row)
                stack.append(row)
                opened["tr"] += 1
        elif stack[-1].name in FRAMES:
            if name == "form":
                # A form around cells doesn't contain them.
                continue
            if name == "table":
                close({"table"}, set())
        undrawn = name in UNDRAWN and opened["svg"] > 0
        element = Element(name, {"hidden": ""} if undrawn else tag.attributes)
        add(element)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            raw = html[at:end.start() if end else len(html)]
            element.children.append(unescape(raw) if name == "textarea" else raw)
            at = end.end() if end else len(html)
        elif name not in VOID and not tag.empty:
            stack.append(element)
            opened[name] += 1
    return root


#: Lays out an element: yields the parts whose lines it needs, gets them, and returns its own lines.
Layout = Generator[Element, list[str], list[str]]


class Page:
    """Lines of text, built from pieces of running text and line breaks."""

    def __init__(self) -> None:
        self.lines, self.line, self.blank = [], "", False

    def write(self, text: str) -> None:
        text = re.sub(r"[ \t\r\n\f]+", " ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        if text:
            if not self.line and self.blank and self.lines:
                self.lines.append("")
            self.blank = False if text else self.blank
            self.line += text

    def end(self, blank: bool = False) -> None:
        if self.line.strip():
            self.lines.append(self.line.rstrip())
        self.line, self.blank = "", self.blank or blank

    def add(self, lines: list[str], indent: str = "", marker: str = "") -> None:
        """Finished lines, the first with ``marker``."""
        if lines and self.blank and self.lines:
            self.lines.append("")
        self.blank = self.blank and not lines
        self.lines += [((marker if k == 0 else indent) + x).rstrip() for k, x in enumerate(lines)]


def _table(table: Element) -> Layout:
    rows, outside = [], []
    todo = list(reversed(table.children))
    while todo:
        x = todo.pop()
        if isinstance(x, str) or x.hidden():
            continue
        if x.name == "tr":
            cells = [c for c in x.children if isinstance(c, Element) and c.name in ("td", "th") and not c.hidden()]
            row = []
            for cell in cells:
                row.append(" ".join(filter(None, (yield cell))))
            rows.append(row)
        elif x.name in ("thead", "tbody", "tfoot"):
            todo += reversed(x.children)
        else:
            outside.append(x)
    widths = [max(len(r[k]) for r in rows if k < len(r)) for k in range(max(map(len, rows), default=0))]
    lines = []
    for x in outside:
        lines += yield x
    return lines + ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows if any(row)]


def layout(root: Element) -> list[str]:
    """The lines that an element shows.

    Parts with lines of their own (items, cells) are laid out on a stack, as pages can
    nest them deeper than Python calls functions.
    """
    running, lines = [_lines(root)], None
    while running:
        try:
            part = running[-1].send(lines)
            running.append(_lines(part))
            lines = None
        except StopIteration as done:
            running.pop()
            lines = done.value
    return lines


def _lines(root: Element) -> Layout:
    page = Page()
    # Entries are nodes to show, or functions to call once the nodes before them are shown.
    todo = list(reversed(root.children))
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            page.write(x)
        elif callable(x):
            x()
        elif x.hidden():
            continue
        elif x.name == "br":
            page.line = page.line or " "
            page.lines.append(page.line.rstrip())
            page.line = ""
        elif x.name == "img":
            page.write(x.attributes.get("alt", ""))
        elif x.name == "table":
            page.end(blank=True)
            page.add((yield from _table(x)))
            page.end(blank=True)
        elif x.name == "pre":
            page.end(blank=True)
            page.add(_plain(x).strip("\n").split("\n"))
            page.end(blank=True)
        elif x.name == "textarea":
            page.end()
            page.add(_plain(x).strip("\n").split("\n"))
        elif x.name in LINES:
            page.end()
            page.write(x.attributes.get("label", "") if x.name == "optgroup" else "")
            page.end()
            todo.append(page.end)
            todo += reversed(x.children)
        elif x.name in ("ul", "ol"):
            page.end(blank=True)
            number = 0
            for item in x.children:
                if isinstance(item, Element) and not item.hidden():
                    number += 1
                    marker = f"{number}. " if x.name == "ol" else "- "
                    page.add((yield item), " " * len(marker), marker)
                elif isinstance(item, str) and item.strip():
                    page.add([" ".join(item.split())])
            page.end(blank=True)
        elif x.name in BLOCKS:
            spaced = x.name in SPACED
            page.end(spaced)
            todo.append(lambda spaced=spaced: page.end(spaced))
            todo += reversed(x.children)
        else:
            todo += reversed(x.children)
    page.end()
    return page.lines


def _plain(element: Element) -> str:
    out, todo = [], [element]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            out.append(x)
        elif not x.hidden():
            todo += reversed(x.children)
    return "".join(out)


def page_text(html: str) -> str:
    """All visible text of a page."""
    return "\n".join(layout(parse(html)))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Null and empty pages have empty text; any other text counts as a page.
    Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                text = pa.array([page_text(x.as_py() or "") for x in part.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), text], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, with its length."""
    found = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
