"""Web pages as trees of blocks, with the evidence that each block gives about its part.

Only block elements are nodes; inline elements belong to the block around them.  The tree
follows the rules that matter for broken pages: a block ends an open paragraph, list items and
table cells end their predecessors, stray end tags are ignored, and what is left open ends with
the page.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html.parser import HTMLParser

BUCKETS = 1 << 14

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose text is never part of the page's text.
UNSEEN = frozenset("""audio button canvas datalist iframe math noscript object option script select style svg
    template textarea title video""".split())
# An element that starts ends these open ones, if no element of the third group lies between.
ENDS = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)),
        "td": ("td th", ("table", "tr")), "th": ("td th", ("table", "tr")), "tr": ("tr", ("table",)),
        "tbody": ("thead tbody tfoot", ("table",)), "tfoot": ("thead tbody tfoot", ("table",))}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"[.!?。！？।؟]")


def evidence(tag: str, names: tuple[str, ...], text: str, linked: int) -> list[int]:
    """Buckets of what is seen of a block: its tag, its names and the kind of its own text."""
    seen = [f"tag {tag}", *[f"name {name}" for name in sorted(set(names))]]
    if text:
        seen += [f"length {len(text).bit_length()}", f"links {4 * min(linked, len(text)) // len(text)}",
                 f"sentences {min(len(_SENTENCE_END.findall(text)), 3)}"]
    else:
        seen.append("no text")
    return [zlib.crc32(s.encode()) % BUCKETS for s in seen]


@dataclass
class Node:
    parent: int
    depth: int
    tag: str
    names: tuple[str, ...] = ()
    unseen: bool = False
    linked: int = 0
    runs: list[int] = field(default_factory=list)


class PageTree(HTMLParser):
    """``nodes`` in page order, parents first, and ``runs``: stretches of text with their node."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, 0, "page")]
        self.runs: list[tuple[int, list[str]]] = []
        self._open = [0]
        self._link: int | None = None
        self._fresh = True
        self.feed(html)
        self.close()
        self.texts = [" ".join("".join(pieces).split()) for _, pieces in self.runs]
        for run, (node, _) in enumerate(self.runs):
            self.nodes[node].runs.append(run)

    def own_text(self, node: Node) -> str:
        return " ".join(t for t in (self.texts[run] for run in node.runs) if t)

    def _leave(self, place: int) -> None:
        """End the open elements from ``place`` on."""
        del self._open[max(place, 1):]
        self._fresh = True
        if self._link is not None and self._link > len(self._open):
            self._link = None

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._open[-1]
        found = dict(attrs)
        names = tuple(w.lower() for key in ("class", "id", "role") for w in _WORD.findall(found.get(key) or ""))
        hidden = ("hidden" in found or found.get("aria-hidden") == "true"
                  or "display:none" in (found.get("style") or "").replace(" ", ""))
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, tag, names,
                               hidden or tag in UNSEEN or self.nodes[parent].unseen))
        self._open.append(len(self.nodes) - 1)
        self._fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._link = len(self._open)
        elif tag in ("br", "hr", "img", "wbr", "input"):
            self._fresh |= tag == "hr"
            if tag != "wbr":
                self._add(" ")
        elif tag in BLOCKS or tag in UNSEEN:
            if tag in BLOCKS and self.nodes[self._open[-1]].tag == "p":
                self._leave(len(self._open) - 1)
            ended, barriers = ENDS.get(tag, ("", ()))
            for place in range(len(self._open) - 1, 0, -1) if ended else ():
                above = self.nodes[self._open[place]].tag
                if above in ended.split():
                    self._leave(place)
                    break
                if above in barriers:
                    break
            self._enter(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = None
        elif tag in BLOCKS or tag in UNSEEN:
            for place in range(len(self._open) - 1, 0, -1):
                if self.nodes[self._open[place]].tag == tag:
                    self._leave(place)
                    break

    def handle_data(self, data: str) -> None:
        self._add(data)

    def _add(self, data: str) -> None:
        at = self._open[-1]
        node = self.nodes[at]
        if node.unseen:
            return
        if self._fresh:
            self.runs.append((at, []))
            self._fresh = False
        self.runs[-1][1].append(data)
        if self._link is not None:
            node.linked += len(data)
