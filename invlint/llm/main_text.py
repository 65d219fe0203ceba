"""Main text of web pages: the contiguous region of a page that scores best.

A page is a sequence of words and tags. Words score positive and tags negative, by how often a
tag stood outside the main text of labelled pages. One linear scan finds the region with the
largest sum. Elements that are something else by their tag, such as a nav, are left out of it.

Words like "sidebar" in a class or id lower the score of the words inside, as such names also mark
whole pages ("has-sidebar") and topics ("related-work"). How much is learnt from the labelled pages
for each tag and name. Inside an article, a name of such words alone ("comments", "cookie-notice")
marks something else. Where a page has an article, unmarked text outside counts only if it is the
greater part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A head needs no part here, as its end tag may be left out: all text in it lies in the raw tags.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|textarea|select|title|svg)(?=[\s/>])(?![^>]*/>)[^>]*>
        (?:.*?</(?P=raw)\s*>|.*?(?=</head\s*>|<body[\s>])|.*)
    |<[!?][^>]*>
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:"[^"<>]*"|'[^'<>]*'|[^>])*)>""",
    re.S | re.X | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Tags inside a line of text; all others end a block.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Tags without content. The last row has content only as raw tags, which are read at once.
_EMPTY = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "iframe noscript script select style svg template textarea title".split()
)
#: Tags whose end also ends what was left open in them.
_HOLDERS = frozenset("div section ul ol table td p".split())
_MAIN_TAGS = frozenset(("article", "main"))
_OTHER_TAGS = frozenset("nav footer aside form menu dialog button header".split())
_OTHER_ROLES = frozenset("banner menu navigation search".split())
#: Words in a class or id that may mark something other than the main text.
_OTHER_CUES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted promotion related replies search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Score of a tag that labelled pages did not show.
_UNSEEN = -0.3
#: What a name made up of cue words takes from each word inside, if labelled pages did not show it.
_UNSEEN_CUE = -0.9
#: So many words inside and outside the main text are added to what labelled pages show of a name.
_DOUBT = 5


def _kind(tag: str, attributes: str) -> tuple[str, tuple[str, ...]]:
    """'main', 'other' or '' for an opening tag, and its names with cue words as 'tag.name', without numbers."""
    if tag in _MAIN_TAGS:
        return "main", ()
    if tag in _OTHER_TAGS:
        return "other", ()
    if not attributes or tag in ("html", "body"):
        return "", ()
    names = []
    for key, *values in _NAMES.findall(attributes):
        found = "".join(values).lower().split()
        if key.lower() != "role":
            words = map(_WORD.findall, found)
            names += [f"{tag}.{'-'.join(name)}" for name in words if not _OTHER_CUES.isdisjoint(name)]
        elif not _OTHER_ROLES.isdisjoint(found):
            return "other", ()
    return "", tuple(names)


def _cue_share(name: str) -> float:
    """The share of cue words in the name of a 'tag.name'."""
    words = _WORD.findall(name.partition(".")[2])
    return sum(word in _OTHER_CUES for word in words) / len(words)


def pieces(html: str):
    """Yield (tag, text, place, cues): what follows a tag, and 'main', 'other', 'aside' or '' for where.

    'aside' is something else within the main text. ``cues`` are the names with cue words of the
    elements around it, up to the nearest main element. An open tag that is never closed ends with
    the tag around it.
    """
    # Name, kind, names with cue words, and the place and cues inside.
    open_tags: list[tuple[str, str, tuple[str, ...], str, tuple[str, ...]]] = []
    n_open = Counter()
    place, cues, tag, at = "", (), "", 0

    def put(name: str, kind: str, marks: tuple[str, ...]) -> None:
        place, cues = open_tags[-1][3:] if open_tags else ("", ())
        if kind == "main":
            place, cues = "main", ()
        elif kind:
            place = "aside" if place in ("main", "aside") else "other"
        elif place == "main" and any(_cue_share(mark) == 1 for mark in marks):
            place = "aside"
        cues += tuple(mark for mark in marks if mark not in cues)
        open_tags.append((name, kind, marks, place, cues))

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            yield tag, html[at : token.start()], place, cues
            tag = ""
        at = token.end()
        name = (token["tag"] or "").lower()
        if not name:
            continue
        yield name, "", place, cues
        tag = name
        if name in _EMPTY:
            continue
        if not token["end"]:
            kind, marks = _kind(name, token["attributes"])
            if kind == "other" and name == "header" and place == "main":
                kind = ""
            if kind or marks or n_open[name] or name in _HOLDERS:
                put(name, kind, marks)
                n_open[name] += 1
        elif n_open[name]:
            above = []
            while open_tags[-1][0] != name:
                above.append(open_tags.pop())
            open_tags.pop()
            n_open[name] -= 1
            for other, kind, marks, *_ in reversed(above):
                if name in _INLINE:  # Blocks opened since stay open.
                    put(other, kind, marks)
                else:
                    n_open[other] -= 1
        place, cues = open_tags[-1][3:] if open_tags else ("", ())
    if at < len(html):
        yield tag, html[at:], place, cues


def tag_scores(pages: Iterable[str]) -> dict[str, float]:
    """Scores of tags from pages that label their main text with an article or main element.

    A tag costs up to one word and a half, by its share outside the main text. A name with cue words,
    as 'tag.name', takes up to 2 from each word inside, by the share of such words outside.
    """
    within, total = Counter(), Counter()
    for html in pages:
        for tag, text, place, cues in pieces(html or ""):
            if tag and not text:
                total[tag] += 1
                within[tag] += place == "main"
            elif cues:
                n = len(text.split())
                for name in set(cues):
                    total[name] += n
                    within[name] += n * (place == "main")
    return {
        key: -2 * (n - within[key] - _DOUBT * _UNSEEN_CUE * _cue_share(key)) / (n + 2 * _DOUBT) if "." in key else -0.05 - 1.45 * (1 - within[key] / n)
        for key, n in total.items()
    }


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The main text of a page; '' if it has none.

    White space becomes one space, character references are decoded, blocks are joined by a space.
    """
    best = total = 0.0
    first, found, parts = 0, (0, 0), []
    page = list(pieces(html or ""))
    sizes = Counter()
    for _, text, place, cues in page:
        sizes[place if place or not cues else "marked"] += len(text.split())
    outside = 0.0 if sizes["main"] >= max(sizes[""], 1) else 1.0
    for tag, text, place, cues in page:
        if text:
            text = unescape(text)
            worth = {"main": 1.0, "": outside, "aside": 0.0, "other": -1.0}[place]
            if cues and worth > 0:
                worth += min(scores.get(name, _UNSEEN_CUE * _cue_share(name)) for name in cues)
            score = len(text.split()) * worth
            parts.append(text if worth > 0 else " ")
        else:
            score = 0.0 if place == "aside" else -0.05 if place == "main" else scores.get(tag, _UNSEEN)
            parts.append("" if tag in _INLINE else " ")
        total += score
        if total <= 0 and place != "main":
            total, first = 0.0, len(parts)
        elif total > best:
            best, found = total, (first, len(parts))
    return " ".join("".join(parts[found[0] : found[1]]).split())


def extract_main_text(html: Column, scores: dict[str, float]) -> Column:
    """The main text of each whole page; NULL and pages without text give ''."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py(), scores) for page in pages), pa.string())

    return of(html)
