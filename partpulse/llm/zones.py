"""Assign each token of a page to a zone, used as a feature for the text extraction weights.

On pages with article or main-content markup, tokens are either inside or outside that content.
Other pages may still have a headline, whose section is the smallest element containing both the
headline and the body text it introduces.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

from partpulse.llm.markup import ARTICLE, HEADING_TAGS, MAIN, PROSE_TAGS, Token

INSIDE = "inside the mark"
OUTSIDE = "outside the mark"
SECTION = "in the section"
BEYOND = "beyond the section"
UNMARKED = "unmarked"

# Tags that can appear within a text run.
TEXT_TAGS = frozenset({"inline", *HEADING_TAGS, *PROSE_TAGS})

# Content markup is trusted if it covers an h1 or more than this fraction of the plain-text words.
_MIN_MARKED_SHARE = 0.25
# A text run counts as body text rather than a lead-in if it has at least _BODY_WORDS words, or
# two paragraphs of at least _PARAGRAPH_WORDS words each.
_BODY_WORDS, _PARAGRAPH_WORDS = 60, 10
# A heading separated from the body by this many links is treated as a site title above a nav menu.
_MENU_LINKS = 3
# Maximum number of words, such as a byline, between a headline and the body it is attached to.
_BYLINE_WORDS = 12


class _TextRun(NamedTuple):
    """Text uninterrupted by container tags. ``start`` is the index of its first text token."""

    start: int
    words: int
    paragraphs: int


def page_zones(tokens: list[Token]) -> list[str]:
    return marked_zones(tokens) or unmarked_zones(tokens)


def marked_zones(tokens: list[Token]) -> list[str] | None:
    """Label tokens ``INSIDE`` or ``OUTSIDE`` the content markup, or return None if none is trusted.

    Navigation menus at the start or end of the marked content are labeled ``OUTSIDE``.
    """
    text_tokens = {
        i: t
        for i, t in enumerate(tokens)
        if _is_plain_text(t) and not t.context.is_furniture
    }
    min_words = _MIN_MARKED_SHARE * sum(token.words for token in text_tokens.values())
    for mark in (ARTICLE, MAIN):
        marked_tokens = [
            token for token in text_tokens.values() if token.context.mark >= mark
        ]
        if sum(t.words for t in marked_tokens) > min_words or any(
            t.context.block == "h1" for t in marked_tokens
        ):
            secondary_articles = (
                _find_secondary_articles(marked_tokens) if mark == ARTICLE else ()
            )
            content_mask = [
                t.context.mark >= mark and t.context.article not in secondary_articles
                for t in tokens
            ]
            content_indices = [idx for idx in text_tokens if content_mask[idx]]
            span = range(content_indices[0], content_indices[-1] + 1)
            return [
                INSIDE if is_content and idx in span else OUTSIDE
                for idx, is_content in enumerate(content_mask)
            ]
    return None


def unmarked_zones(tokens: list[Token]) -> list[str]:
    """Label tokens as in the headline's ``SECTION`` or ``BEYOND`` it; ``UNMARKED`` if no headline.

    Tokens connecting the headline to its body are labeled ``INSIDE``. So are paragraph wrappers on
    pages that wrap each paragraph in its own ``div``.
    """
    headline_match = _find_headline(tokens)
    if headline_match is None:
        return [UNMARKED] * len(tokens)
    headline_idx, (body_idx, _, num_paragraphs) = headline_match
    section_depth = min(token.depth for token in tokens[headline_idx:body_idx])
    start = next(
        (
            i + 1
            for i in reversed(range(headline_idx))
            if tokens[i].depth < section_depth
        ),
        0,
    )
    end = next(
        (i for i in range(body_idx, len(tokens)) if tokens[i].depth < section_depth),
        len(tokens),
    )
    zones = [BEYOND] * len(tokens)
    zones[start:end] = _section_zones(tokens[start:end])
    lead_tokens = tokens[headline_idx:body_idx]
    if (
        sum(
            token.words
            for token in lead_tokens
            if token.context.block not in HEADING_TAGS
        )
        <= _BYLINE_WORDS
    ):
        zones[headline_idx:body_idx] = [INSIDE] * len(lead_tokens)
    wrapper = next(
        (token for token in reversed(lead_tokens) if token.tag in ("div", "/div")),
        lead_tokens[0],
    )
    if wrapper.tag == "div" and num_paragraphs <= 1:
        for idx, token in enumerate(tokens[headline_idx:end], headline_idx):
            tag_depth = token.depth + token.tag.startswith("/")
            if token.tag in ("div", "/div") and tag_depth <= wrapper.depth:
                zones[idx] = INSIDE
    return zones


def _section_zones(tokens: list[Token]) -> Iterator[str]:
    """Yield a section's zones, excluding link lists so they do not penalize its other lists."""
    for is_plain, group in groupby(tokens, _is_plain_text):
        word_counts = [token.words for token in group]
        yield from [UNMARKED if any(word_counts) and not is_plain else SECTION] * len(
            word_counts
        )


def _find_secondary_articles(marked_tokens: list[Token]) -> set[int]:
    """Find comments and teasers: articles whose headings rank below those of another article."""
    articles = {token.context.article for token in marked_tokens}
    with_text = {
        t.context.article for t in marked_tokens if t.context.block not in HEADING_TAGS
    }
    for heading in (("h1", False), ("h1", True), ("h2", False)):
        with_heading = {
            t.context.article
            for t in marked_tokens
            if (t.context.block, t.context.in_link) == heading
        }
        if with_heading & with_text:
            return articles - with_heading
    return set()


def _find_headline(tokens: list[Token]) -> tuple[int, _TextRun] | None:
    """Return the headline's index and body: the ``h1`` with the longest body, or the only ``h2``."""
    candidates: dict[str, list[tuple[int, _TextRun]]] = {"h1": [], "h2": []}
    bodies, search_start = _find_body_runs(tokens), 0
    for body in bodies:
        nearest_by_tag, num_links = {}, 0
        for idx in reversed(range(search_start, body.start)):
            num_links += tokens[idx].tag == "a"
            if num_links >= _MENU_LINKS:
                break
            if tokens[idx].words:
                nearest_by_tag.setdefault(tokens[idx].context.block, idx)
        for heading in candidates.keys() & nearest_by_tag.keys():
            candidates[heading].append((nearest_by_tag[heading], body))
        search_start = body.start
    if not candidates["h1"] and len(candidates["h2"]) != 1:
        return None
    headline_idx, body = max(
        candidates["h1"] or candidates["h2"], key=lambda pair: pair[1].words
    )
    is_valid = (
        candidates["h1"]
        or body is bodies[0]
        or body.words == max(b.words for b in bodies)
    )
    return (headline_idx, body) if is_valid else None


def _find_body_runs(tokens: list[Token]) -> list[_TextRun]:
    runs = list(_iter_text_runs(tokens))
    min_words = min(max((run.words for run in runs), default=0) / 2, _BODY_WORDS)
    return [run for run in runs if run.words >= min_words or run.paragraphs > 1]


def _iter_text_runs(tokens: list[Token]) -> Iterator[_TextRun]:
    def continues_run(idx: int) -> bool:
        tag_name = tokens[idx].tag.lstrip("/")
        return tag_name in ("", "a") or tag_name in TEXT_TAGS

    block_ids = list(accumulate(token.ends_block for token in tokens))
    for _, indices in groupby(range(len(tokens)), continues_run):
        plain_indices = (idx for idx in indices if _is_plain_text(tokens[idx]))
        if text_indices := [
            idx
            for idx in plain_indices
            if tokens[idx].context.block not in HEADING_TAGS
        ]:
            by_block = groupby(text_indices, block_ids.__getitem__)
            word_counts = [
                sum(tokens[idx].words for idx in block) for _, block in by_block
            ]
            yield _TextRun(
                text_indices[0],
                sum(word_counts),
                sum(count >= _PARAGRAPH_WORDS for count in word_counts),
            )


def _is_plain_text(token: Token) -> bool:
    """Return whether the token has words, excluding link text outside paragraphs and headings."""
    return token.words > 0 and (
        not token.context.in_link or token.context.block in TEXT_TAGS
    )
