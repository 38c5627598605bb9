"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words score positive and tags negative, so the best contiguous region has a high text-to-markup
ratio. See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Token weights are learned from labelled pages, per token kind and page zone,
such as an explicitly marked article or the section containing the headline.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from partpulse.llm.batches import to_column_batches, map_slices, with_computed_columns
from partpulse.llm.markup import HEADING_TAGS, PROSE_TAGS, Token, tokenize
from partpulse.llm.sampling import sample
from partpulse.llm.zones import (
    BEYOND,
    INSIDE,
    OUTSIDE,
    SECTION,
    TEXT_TAGS,
    marked_zones,
    page_zones,
    unmarked_zones,
)
from partpulse.sources.scratch import materialize

# Cost of a tag that is never content, where a word that is always content scores 1.
_TAG_COST = 3.25
# Tags used in body text cost less, so that a headline or a short last line is kept.
_TEXT_TAG_COST = 0.1
# Candidate costs for container tags, which are the only separator between an article and comments.
_CONTAINER_COSTS = (_TAG_COST, 5.0, 8.0, 13.0, 21.0, 34.0)
# Reduction in the word misclassification rate required to prefer a higher container cost.
_MIN_GAIN = 0.001
# Tokens with fewer words than this may match the reference text by chance.
_MIN_ANCHOR_WORDS = 3

# Prior probabilities that a token is content, and the prior's weight as a token pseudo-count.
_PRIOR_TOKENS = 20
_ZONE_PRIORS = {INSIDE: 0.999, OUTSIDE: 0.001, BEYOND: 0.1}
_OTHER_TAG_PRIOR = 0.2
_UNMARKED_PRIORS = {
    "link words": 0.1,
    "heading words": 0.9,
    "prose words": 0.95,
    "few loose words": 0.2,
    "some loose words": 0.5,
    "many loose words": 0.9,
    "a": 0.8,
    **dict.fromkeys(TEXT_TAGS, 0.95),
}
# In the headline's section, lists and tables are content too, unless they consist of links.
_SECTION_PRIOR = 0.95
_SECTION_PRIORS = {"link words": 0.1, "a": 0.8, "div": _OTHER_TAG_PRIOR}


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model based on content and total counts per zone and token kind."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)
    container_cost: float = 8.0

    def score(self, zone: str, kind: str) -> float:
        """Return P(content) for a word, or a negative cost scaled by 1 - P(content) for a tag."""
        base_kind = kind.lstrip("/")
        content_count, total_count = self.counts.get((zone, kind), (0, 0))
        content_prob = (content_count + _PRIOR_TOKENS * _get_prior(zone, base_kind)) / (
            total_count + _PRIOR_TOKENS
        )
        if kind.endswith("words"):
            return content_prob
        cost = _TEXT_TAG_COST if base_kind in TEXT_TAGS else _TAG_COST
        return (content_prob - 1) * (
            self.container_cost if base_kind == "div" else cost
        )


def fit_weights(
    pages: DataFrame,
    max_pages: int = 2_000,
    id_column: str = "page_id",
    html_column: str = "html",
    text_column: str | None = None,
) -> TokenWeights:
    """Fit token weights on the labelled pages in a sample of at most ``max_pages`` pages.

    A page is labelled if ``text_column`` holds its main text or, failing that, if the text is in an
    ``article`` or ``main`` element. Tokens are counted first. The container cost is then tuned to
    best recover these texts without relying on semantic markup. If no page is labelled, the prior
    weights are returned.
    """
    reference_text = col(text_column) if text_column else lit(None)
    input_df = pages.select(
        id_column, col(html_column).cast("binary"), reference_text.cast("binary")
    )
    sampled_df = sample(input_df.toDF("id", "html", "text"), max_pages, "id")
    training_df = materialize(sampled_df.repartition("id").drop("id"))
    schema = {"zone": "string", "kind": "string", "content": "bigint", "seen": "bigint"}
    token_counts = (
        map_slices(training_df, schema, _count_tokens)
        .groupBy("zone", "kind")
        .sum()
        .collect()
    )
    weights = TokenWeights(
        {(zone, kind): (content, total) for zone, kind, content, total in token_counts}
    )
    if not token_counts:
        return weights
    schema = {"cost": "double", "wrong": "bigint", "words": "bigint"}
    trials_by_cost = map_slices(
        training_df, schema, partial(_evaluate_container_costs, weights)
    ).groupBy("cost")
    error_rates = dict(trials_by_cost.agg(F.sum("wrong") / F.sum("words")).collect())
    best_costs = (
        cost
        for cost in error_rates
        if error_rates[cost] <= min(error_rates.values()) + _MIN_GAIN
    )
    return replace(weights, container_cost=min(best_costs))


def extract_text(
    pages: DataFrame, weights: TokenWeights, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``.

    The text is empty for null pages and pages without main content. Blocks are joined with a single
    space, and whitespace within them is collapsed. Elements marked as boilerplate (menus, adverts,
    forms, comments, etc.) are dropped even inside the selected region.
    """

    def kernel(html_batch: pa.Array) -> tuple[list[str]]:
        return (list(extract_main_texts(_decode_pages(html_batch), weights)),)

    extracted_df = with_computed_columns(
        pages, {"text": "string"}, kernel, col(html_column).cast("binary")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def extract_main_texts(pages: Iterable[str], weights: TokenWeights) -> Iterator[str]:
    """Yield the text of each page's highest-scoring region, expanded to block boundaries."""
    scorer = cache(weights.score)
    for page in pages:
        tokens = _strip_boilerplate(tokenize(page))
        zones = page_zones(tokens)
        start, end = find_best_region(
            scorer(zone, _classify_token(token)) * (1 if token.tag else token.words)
            for zone, token in zip(zones, tokens)
        )
        while 0 < start < end and not tokens[start - 1].ends_block:
            start -= 1
        while start < end < len(tokens) and not tokens[end].ends_block:
            end += 1
        yield " ".join("".join(token.text for token in tokens[start:end]).split())


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray; empty if no score is positive."""
    best_sum = 0.0
    best_region = (0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_region = (start, position + 1)
    return best_region


def _get_prior(zone: str, kind: str) -> float:
    if zone == SECTION:
        return _SECTION_PRIORS.get(kind, _SECTION_PRIOR)
    return _ZONE_PRIORS.get(zone) or _UNMARKED_PRIORS.get(kind, _OTHER_TAG_PRIOR)


def _count_tokens(parts: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Count each labelled page's tokens by zone and kind, both with and without semantic markup."""
    content_counts = Counter()
    total_counts = Counter()
    for tokens, labels in _iter_labelled_pages(parts):
        marked_examples = zip(marked_zones(tokens) or (), tokens, labels)
        filtered_examples = [
            example
            for example in marked_examples
            if not example[1].context.is_furniture
        ]
        for zone, token, is_content in (
            *filtered_examples,
            *zip(unmarked_zones(tokens), tokens, labels),
        ):
            total_counts[zone, _classify_token(token)] += 1
            content_counts[zone, _classify_token(token)] += is_content
    return to_column_batches(
        (*key, content_counts[key], total_counts[key]) for key in total_counts
    )


def _evaluate_container_costs(
    weights: TokenWeights, parts: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Yield the misclassified and total word counts for each candidate container cost."""
    scorers = [
        cache(replace(weights, container_cost=cost).score) for cost in _CONTAINER_COSTS
    ]
    error_counts, total_words = [0] * len(scorers), 0
    for tokens, labels in _iter_labelled_pages(parts):
        features = [
            (zone, _classify_token(t), t.words or 1)
            for zone, t in zip(unmarked_zones(tokens), tokens)
        ]
        total_words += sum(token.words for token in tokens)
        for trial, scorer in enumerate(scorers):
            region = range(
                *find_best_region(scorer(zone, kind) * n for zone, kind, n in features)
            )
            misclassified = (
                token for i, token in enumerate(tokens) if (i in region) != labels[i]
            )
            error_counts[trial] += sum(token.words for token in misclassified)
    yield list(_CONTAINER_COSTS), error_counts, [total_words] * len(scorers)


def _iter_labelled_pages(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[Token], list[bool]]]:
    """Yield the tokens and per-token content labels of each labelled page."""
    for batch in parts:
        for page, text in zip(
            _decode_pages(batch["html"]), _decode_pages(batch["text"])
        ):
            tokens = [token for token in tokenize(page) if token.tag or token.words]
            labels = (
                _label_from_text(tokens, text) if text else _label_from_markup(tokens)
            )
            if any(labels):
                yield tokens, labels


def _label_from_markup(tokens: list[Token]) -> list[bool]:
    zones = marked_zones(tokens) or ()
    return [
        zone == INSIDE and not t.context.is_furniture for zone, t in zip(zones, tokens)
    ]


def _label_from_text(tokens: list[Token], text: str) -> list[bool]:
    """Label tokens that occur in ``text`` as content, from the first anchor through the last.

    An anchor is a matching token with at least ``_MIN_ANCHOR_WORDS`` words.
    """
    reference_text = "".join(text.split())
    matches = ["".join(token.text.split()) in reference_text for token in tokens]
    anchors = [
        i
        for i, token in enumerate(tokens)
        if matches[i] and token.words >= _MIN_ANCHOR_WORDS
    ]
    span = range(anchors[0], anchors[-1] + 1) if anchors else ()
    return [is_match and i in span for i, is_match in enumerate(matches)]


def _strip_boilerplate(tokens: list[Token]) -> list[Token]:
    """Drop boilerplate tokens, leaving one line break where they separated blocks of text."""
    filtered: list[Token] = []
    for token in tokens:
        if not token.context.is_furniture:
            filtered.append(token)
        elif token.ends_block and filtered and not filtered[-1].ends_block:
            filtered.append(filtered[-1]._replace(tag="br", text=" ", words=0))
    return filtered


def _classify_token(token: Token) -> str:
    if token.tag:
        return token.tag
    if token.context.in_link:
        return "link words"
    if token.context.block in HEADING_TAGS:
        return "heading words"
    if token.context.block in PROSE_TAGS:
        return "prose words"
    return f"{'few' if token.words < 5 else 'some' if token.words < 20 else 'many'} loose words"


def _decode_pages(raw_pages: pa.Array) -> Iterator[str]:
    return (
        (raw_page or b"").decode("utf-8-sig", "replace")
        for raw_page in raw_pages.to_pylist()
    )
