"""Main text of web pages by wrappers that are inferred for each host.

Pages of one host come from a few templates. A wrapper is a regular expression
without alternatives over tags and texts. It is found by aligning the host's
pages one after another: stretches that follow each other in the same form
become a repeated group, what only some pages have becomes optional, and texts
that differ become slots. The wrapper shows which container holds the text that
changes from page to page, and that container's text is the page's main text.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of the article.
ASIDE_TAGS = frozenset(
    "aside button datalist dialog footer form head iframe menu nav noscript object option script select style svg template textarea title".split()
)
#: Words in a class, id or role that mark such an element.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu modal "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that can hold a page's article.
CONTAINERS = frozenset("article body div main section table td".split())
#: Elements that don't interrupt a block of text; a line break reads as a space.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: The longest stretch of tokens that is looked for as a repeated group.
LONGEST_GROUP = 12
#: A container is the article's if it holds this share of the changing text.
MAIN_SHARE = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Piece:
    """A tag or a text of a page. `inside`: the open containers around it,
    None within an element that is never part of the article."""

    form: str
    text: str
    inside: tuple[str, ...] | None


def pieces_of(page: str) -> Iterator[Piece]:
    """The page's tags and texts in order. Elements that were never closed end
    with the element around them."""
    stack: list[tuple[str, str, bool]] = []  # tag, form, whether the article may be inside
    for token in _TOKEN.finditer(page):
        closing, tag, rest = token[2], token[3], token[4]
        if tag:
            tag = tag.lower()
            if closing:
                if any(tag == open_[0] for open_ in stack):
                    while stack.pop()[0] != tag:
                        pass
                yield Piece(f"/{tag}", "", _around(stack))
                continue
            names = sorted({w for value in _NAMES.findall(rest) for w in re.findall(r"[a-z]+", value.lower())}) if "=" in rest else []
            form = ".".join([tag, *names])
            if tag not in VOID and not rest.endswith("/"):
                in_article = any(open_[0] == "article" for open_ in stack)
                aside = tag in ASIDE_TAGS or (tag == "header" and not in_article) or (tag not in ("body", "html", "article", "main") and not ASIDE_WORDS.isdisjoint(names))
                stack.append((tag, form, not aside))
            yield Piece(form, "", _around(stack))
        elif token[0][0] != "<" or token[0] == "<":
            yield Piece("#", token[0], _around(stack))


def _around(stack) -> tuple[str, ...] | None:
    return tuple(form for tag, form, _ in stack if tag in CONTAINERS) if all(kept for *_, kept in stack) else None


def _repeats_joined(nodes: list) -> list:
    """Join equal stretches that follow each other into one repeated group."""
    made: list = []
    forms: list = []
    for node in nodes:
        made.append(node)
        forms.append(node["form"])
        for size in range(1, min(LONGEST_GROUP, len(made) - 1) + 1):
            before = made[-size - 1]
            if before["group"] and before["group"] == forms[-size:]:
                _absorb(before, made[-size:])
                del made[-size:], forms[-size:]
                break
            if forms[-size - 1] == forms[-1] and size > 1 and forms[-2 * size : -size] == forms[-size:]:
                group = forms[-size:]
                joined = {"form": f"({' '.join(group)})+", "group": group, "some": False, "slots": {}}
                _absorb(joined, made[-2 * size :])
                made[-2 * size :], forms[-2 * size :] = [joined], [joined["form"]]
                break
    return made


def _absorb(node: dict, others: list) -> None:
    for other in others:
        for place, (size, text) in other["slots"].items():
            had = node["slots"].get(place)
            # A text that differs anywhere is a slot; one that never does belongs to the template.
            node["slots"][place] = (size, text) if had is None else (had[0] + size, text if text == had[1] else None)


def page_nodes(page: str) -> list[dict]:
    """A wrapper of one page. Each node has its form, the form of a repeated
    group's members, whether only some pages have it (`some`), and for each
    container of its texts their length and, while it is the same, the text."""
    nodes = []
    for piece in pieces_of(page):
        text = " ".join(html.unescape(piece.text).split())
        if piece.form != "#" or text:
            slots = {" ".join(piece.inside): (len(text), text[:80])} if text and piece.inside else {}
            nodes.append({"form": piece.form, "group": None, "some": False, "slots": slots})
    return _repeats_joined(_repeats_joined(nodes))


def merge_wrappers(one: list[dict], other: list[dict]) -> list[dict]:
    """The wrapper of all pages that either describes."""
    merged = []
    forms = [n["form"] for n in one], [n["form"] for n in other]
    same = [("equal", 0, len(one), 0, len(other))]  # most pages of a template
    for what, a, b, c, d in same if forms[0] == forms[1] else SequenceMatcher(None, *forms, autojunk=False).get_opcodes():
        if what == "equal":
            for left, right in zip(one[a:b], other[c:d], strict=True):
                _absorb(left, [right])
                left["some"] |= right["some"]
                merged.append(left)
        else:
            merged += [node | {"some": True} for node in (*one[a:b], *other[c:d])]
    return merged


def main_container(wrapper: list[dict]) -> str:
    """The containers around the article, as a path from the body. An article
    or main element counts if it has changing text; else the innermost
    container that holds nearly all of it; else everything ('')."""
    held: dict[tuple[str, ...], int] = {}
    for node in wrapper:
        for place, (size, text) in node["slots"].items():
            path = tuple(place.split(" "))
            for depth in range(len(path) + 1):
                held[path[:depth]] = held.get(path[:depth], 0) + (size if text is None or node["some"] else 0)
    for wanted in ("article", "main"):
        named = [path for path in held if path and path[-1].split(".")[0] == wanted]
        if named:
            return " ".join(min(named, key=lambda p: (-held[p], len(p), p)))
    total = held.get((), 0)
    whole = [path for path, size in held.items() if size >= MAIN_SHARE * total] if total else [()]
    return " ".join(max(whole, key=lambda p: (len(p), p)))


def main_text(page: str, container: str) -> str:
    """The article's blocks, one to a line. A page without the host's main
    container gives its own article or main element, or else all of its text
    that can be an article's."""
    pieces = list(pieces_of(page))
    path = tuple(container.split(" ")) if container else ()
    for wanted in (lambda p: p[: len(path)] == path if path else _in_article(p), _in_article, lambda p: True):
        blocks, words = [], []
        for piece in pieces:
            if piece.form == "#":
                if piece.inside is not None and wanted(piece.inside):
                    words.append(piece.text)
            elif piece.form.lstrip("/").split(".")[0] not in INLINE:
                blocks.append("".join(words))
                words = []
            elif piece.form.split(".")[0] in ("br", "/br"):
                words.append(" ")
        lines = [" ".join(html.unescape(block).split()) for block in (*blocks, "".join(words))]
        if any(lines):
            return "\n".join(line for line in lines if line)
    return ""


def _in_article(path: tuple[str, ...]) -> bool:
    return any(form.split(".")[0] in ("article", "main") for form in path)


def infer_containers(pages: DataFrame) -> DataFrame:
    """The main container of each host, from all `pages` (host, html).

    Each task folds its pages into one partial wrapper for each host, so a host
    with very many pages sends only one from each task."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                nodes = page_nodes(page)
                wrappers[host] = merge_wrappers(wrappers[host], nodes) if host in wrappers else nodes
        yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array([json.dumps(w) for w in wrappers.values()], pa.string())], ["host", "wrapper"])

    def join(rows: pa.Table) -> pa.Table:
        parts = [json.loads(text) for text in sorted(rows["wrapper"].to_pylist())]
        whole = parts[0]
        for part in parts[1:]:
            whole = merge_wrappers(whole, part)
        return pa.table({"host": [rows["host"][0].as_py()], "container": [main_container(whole)]})

    partial = pages.where("html is not null").select("host", "html").mapInArrow(fold, "host string, wrapper string")
    return partial.groupBy("host").applyInArrow(join, "host string, container string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (url, html, ...) with column text, which replaces one of that
    name: the article of each page, empty if there is none. Pages whose url
    is null or has no host share one wrapper."""
    host = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit(""))
    located = pages.withColumn("_host", host)
    containers = infer_containers(located.select(F.col("_host").alias("host"), "html"))

    @F.arrow_udf("string")
    def text_of(page: pa.Array, container: pa.Array) -> pa.Array:
        return pa.array([main_text(a or "", b or "") for a, b in zip(page.to_pylist(), container.to_pylist(), strict=True)], pa.string())

    joined = located.join(containers.withColumnRenamed("host", "_host").withColumnRenamed("container", "_container"), "_host", "left")
    kept = [c for c in pages.columns if c.lower() != "text"]
    return joined.select(*kept, text_of("html", "_container").alias("text"))
