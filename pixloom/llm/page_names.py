"""Infer content hints from an element's tag, classes, id and role. A hint alone never removes an element."""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

# Hint scores on the scale used by ``page_content``: positive suggests article content, negative suggests boilerplate.
STORY = 2
DOUBTFUL = -1
FURNITURE = -5
DECLARED = -6

# HTML tags and ARIA roles that explicitly mark boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Class and id keywords for adverts, other boilerplate, ambiguous terms (boilerplate or topic), containers and articles.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter pager pagination popup replies sidebar signup subscribe
    toolbar topbar""".split()
)
_AMBIGUOUS_WORDS = set(
    "aside banner notice recommended related reply share sharing social".split()
)
_CONTAINER_WORDS = set(
    "articles bar box buttons links list posts stories tools widget".split()
)
_CONTENT_WORDS = set(
    """article body conclusion content continuation continued copy ending entry first intro main one part post second
    story text third three two""".split()
)
# Modifier classes, which describe page state rather than identify the element.
_MODIFIER_PATTERN = re.compile(
    r"^(?:has|is|no|with|without|tag|category)[-_]|[-_](?:enabled|disabled|open|closed|free)$"
)

COMMENTS_HEADING_PATTERN = re.compile(
    r"\W*(?:(?:\d+|no|one|leave an?|add an?|post an?)\W+(?:comments?|reply|replies|responses?|kommentare?)"
    r"|(?:\d+\W+|readers?\W+|user\W+)?(?:comments|kommentare|commentaires|comentarios))[\W\d]*",
    re.IGNORECASE,
)


class ElementDescriptor(NamedTuple):
    """An element's alignment ``label`` (ignoring digits in its class or id), content ``hint`` and ``advert`` flag."""

    label: str
    hint: int
    advert: bool


@functools.lru_cache(maxsize=4096)
def naming(
    tag: str, classes: str = "", identifier: str = "", role: str = ""
) -> ElementDescriptor:
    """Build an element's descriptor from its tag and attributes."""
    names = [
        name
        for name in f"{classes} {identifier}".split()
        if not _MODIFIER_PATTERN.search(name)
    ]
    # Section and heading ids are usually slugs of their text, used as link anchors.
    anchor = (
        identifier if tag in ("section", "h1", "h2", "h3", "h4", "h5", "h6") else None
    )
    hints = [_infer_content_hint(_words(name), name == anchor) for name in names] + [
        DOUBTFUL if tag == "header" else 0
    ]
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        hint = DECLARED
    elif STORY in hints:
        hint = DOUBTFUL if FURNITURE in hints else STORY
    else:
        hint = min(hints)
    is_advert = tag in ("aside", "iframe") or (
        hint < 0 and any(_words(name) & _ADVERT_WORDS for name in names)
    )
    return ElementDescriptor(
        f"{tag}.{re.sub(r'[0-9]+', '', names[0])}" if names else tag, hint, is_advert
    )


def _infer_content_hint(words: set[str], is_anchor: bool) -> int:
    if words & (_BOILERPLATE_WORDS | _AMBIGUOUS_WORDS):
        only_boilerplate = (
            words <= _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS | _CONTAINER_WORDS
        )
        return (
            FURNITURE
            if only_boilerplate or (words & _BOILERPLATE_WORDS and not is_anchor)
            else DOUBTFUL
        )
    if words & {"header", "widget"}:
        return DOUBTFUL
    return STORY if words and words <= _CONTENT_WORDS else 0


def _words(name: str) -> set[str]:
    """Tokenize a class name or id into lowercase words.

    Trailing digits are stripped only from long words, so short generated names are not mistaken for adverts.
    """
    words = (
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", name)
        if not word.isdigit()
    )
    return {word.rstrip("0123456789") if len(word) > 4 else word for word in words}
