"""What one saved directory page holds, read in a single pass over its markup.

No document tree is built. A reader keeps the list of open elements, and collects text only where something asks for it:
the cells of a row, a label, a card's fields. An end tag closes the nearest open element of its name with all that was
opened inside it, so unclosed and stray tags do no harm.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

NEVER_CLOSED = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset({"script", "style", "template"})


class Pieces(list):
    """Text fragments of an element."""

    def joined(self, separator: str) -> str:
        return separator.join(piece.strip() for piece in self if piece.strip())


@dataclass
class Open:
    """An open element, and what has been found in it so far."""

    tag: str
    attributes: dict[str, str | None]
    found: dict = field(default_factory=dict)

    def has_class(self, name: str) -> bool:
        return name in (self.attributes.get("class") or "").split()


class PageReader(HTMLParser):
    """Calls ``opened`` and ``closed`` for elements; ``collect`` gives an open element the text inside it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path: list[Open] = []

    def opened(self, element: Open) -> None: ...

    def closed(self, element: Open) -> None: ...

    def collect(self, element: Open) -> Pieces:
        return element.found.setdefault("text", Pieces())

    def nearest(self, tag: str, name: str | None = None) -> Open | None:
        """The innermost open element with this tag and class, the newest one not counted."""
        return next((e for e in reversed(self.path[:-1]) if e.tag == tag and (name is None or e.has_class(name))), None)

    def read(self, markup: str):
        self.feed(markup)
        self.close()
        self._close_from(0)
        return self

    def _close_from(self, depth: int) -> None:
        while len(self.path) > depth:
            self.closed(self.path[-1])
            self.path.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.path.append(Open(tag, dict(attrs)))
        self.opened(self.path[-1])
        if tag in NEVER_CLOSED:
            self._close_from(len(self.path) - 1)

    def handle_endtag(self, tag: str) -> None:
        depth = next((i for i in range(len(self.path) - 1, -1, -1) if self.path[i].tag == tag), None)
        if depth is not None:
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not any(e.tag in NO_TEXT for e in self.path):
            for element in self.path:
                if "text" in element.found:
                    element.found["text"].append(data)


class ProfileReader(PageReader):
    """Label and value of each row of a company profile.

    A label is the first strong text in coloured type; its value is the last cell of the row around it, if the row has two.
    """

    def __init__(self) -> None:
        super().__init__()
        self.labels: list[tuple[Pieces, list[Pieces]]] = []

    def opened(self, element: Open) -> None:
        if element.tag == "tr":
            element.found["cells"] = []
        elif element.tag == "td" and len(self.path) > 1 and self.path[-2].tag == "tr":
            self.path[-2].found["cells"].append(self.collect(element))
        elif element.tag == "font" and "color" in element.attributes:
            element.found["label"] = Pieces()
            row = self.nearest("tr")
            self.labels.append((element.found["label"], row.found["cells"] if row else []))
        elif element.tag == "strong":
            waiting = [e for e in self.path if "label" in e.found and "named" not in e.found]
            for font in waiting:
                font.found["named"] = True
            element.found["for"] = [font.found["label"] for font in waiting]
            if waiting:
                self.collect(element)

    def closed(self, element: Open) -> None:
        for label in element.found.get("for", []):
            label.extend(element.found["text"])

    def pairs(self) -> list[tuple[str, str]]:
        """Pairs in page order, without empty ones and the heading "contact"."""
        found = [(label.joined(""), " ".join(cells[-1].joined(" ").split())) for label, cells in self.labels if len(cells) >= 2]
        return [(label, value) for label, value in found if label and value and label.lower() != "contact"]


CONTACT_ICONS = {"bi-telephone-fill": "phone", "bi-geo-alt": "address", "bi-globe": "website"}


class MemberListReader(PageReader):
    """The company cards of a member-list page, and the largest page number that it links."""

    def __init__(self) -> None:
        super().__init__()
        self.total_pages: int | None = None
        self.cards: list[dict[str, str | None]] = []

    def read(self, markup: str) -> MemberListReader:
        self.markup = markup
        self.lines = [0]
        for line in markup.split("\n"):
            self.lines.append(self.lines[-1] + len(line) + 1)
        return super().read(markup)

    def position(self) -> int:
        line, column = self.getpos()
        return self.lines[line - 1] + column

    def opened(self, element: Open) -> None:
        tag = element.tag
        if tag == "div" and element.has_class("vstack"):
            element.found |= {"start": self.position(), "card": dict.fromkeys(("raw_name", "phone", "address", "website", "raw_html"))}
            self.cards.append(element.found["card"])
        elif tag == "i" and (info := self.nearest("div", "contact-info")):
            info.found.setdefault("icon", element)
        elif tag == "a" and (value := self.nearest("span", "contact-info-text")):
            value.found.setdefault("link", element.attributes.get("href"))
        elif tag == "span" or tag == "a" and element.has_class("page-link"):
            self.collect(element)

    def closed(self, element: Open) -> None:
        if "card" in element.found:
            end = self.markup.find(">", self.position()) + 1
            element.found["card"]["raw_html"] = self.markup[element.found["start"] : end or len(self.markup)]
        elif element.tag == "a" and element.has_class("page-link") and self.nearest("ul", "pagination"):
            number = element.found["text"].joined("") if "text" in element.found else ""
            if number.isdecimal():
                self.total_pages = max(int(number), self.total_pages or 0)
        elif element.tag == "span" and (card := self.nearest("div", "vstack")):
            self.close_field(element, card.found["card"])

    def close_field(self, span: Open, card: dict[str, str | None]) -> None:
        text = span.found["text"].joined("")
        if self.nearest("div", "company-name") and card["raw_name"] is None:
            card["raw_name"] = text
        info = self.nearest("div", "contact-info")
        if span.has_class("contact-info-text") and info and "icon" in info.found and self.nearest("div", "contact-section"):
            for name, kind in CONTACT_ICONS.items():
                if info.found["icon"].has_class(name):
                    card[kind] = (span.found.get("link") or "").strip() or text if kind == "website" else text

    def named_cards(self) -> list[dict[str, str | None]]:
        return [card for card in self.cards if card["raw_name"] is not None]
