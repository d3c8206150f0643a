"""The main text of web pages, as the maximum-scoring subsequence of their tokens.

Words score above zero and tags below, and one linear scan finds the contiguous region with the
greatest sum (Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation", 2009). The weights come from how often each feature lies in the content of labelled
pages. Pages whose markup declares an article label themselves, and so teach the weights for the
rest.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.llm.html_tokens import (
    ARTICLE,
    DENSE,
    FURNITURE,
    INLINE_TAGS,
    LINKED_WORDS,
    OUTSIDE,
    SPARSE,
    TEXT_BLOCK_TAGS,
    WORDS,
    Page,
)
from slotgrid.llm.words import split_batches

# The chance of lying in the content that is assumed until labelled pages say otherwise, for words,
# linked words, inline tags, tags of text blocks and all other tags.
_PRIORS = {
    ARTICLE: (0.99, 0.9, 0.99, 0.99, 0.95),
    DENSE: (0.95, 0.3, 0.9, 0.9, 0.3),
    SPARSE: (0.2, 0.02, 0.7, 0.5, 0.05),
    OUTSIDE: (0.02, 0.01, 0.5, 0.2, 0.01),
    FURNITURE: (0.001, 0.001, 0.5, 0.5, 0.5),
}
_PRIOR_TOKENS = 50
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class TokenWeights:
    """For each zone and kind of token, how many were ``(in content, seen)`` on labelled pages."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: DataFrame, content: Column | str | None = None) -> Self:
        """Count over all pages with an ``html``; only some hundred sums leave the cluster.

        ``content`` is a page's true main text, one block per line. Where it is null or not given,
        the article that the page declares is the label, and a page without one teaches nothing.
        """
        labelled = pages.select(
            "html", F.lit(None).cast("string") if content is None else content
        )
        counts = labelled.toDF("html", "content").mapInArrow(
            _count_features, "zone string, kind string, in_content long, seen long"
        )
        sums = counts.groupBy("zone", "kind").sum("in_content", "seen").collect()
        return cls(
            {(zone, kind): (in_content, seen) for zone, kind, in_content, seen in sums}
        )

    def weight(self, zone: str, kind: str) -> float:
        """A word scores its chance of being content, and a tag the logarithm of its chance."""
        groups = [
            kind == WORDS,
            kind == LINKED_WORDS,
            kind in INLINE_TAGS,
            kind in TEXT_BLOCK_TAGS,
            True,
        ]
        in_content, seen = self.counts.get((zone, kind), (0, 0))
        assumed = _PRIORS[zone][groups.index(True)] * _PRIOR_TOKENS
        chance = (in_content + assumed) / (seen + _PRIOR_TOKENS)
        chance = min(max(chance, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
        return chance if kind in (WORDS, LINKED_WORDS) else math.log(chance)


def find_max_subarray(scores: Iterable[float]) -> range:
    """The contiguous places with the greatest positive sum; of several, the first and shortest."""
    best, region, start, total = 0.0, range(0), 0, 0.0
    for place, score in enumerate(scores):
        if total <= 0:
            start, total = place, 0.0
        total += score
        if total > best:
            best, region = total, range(start, place + 1)
    return region


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """For each row: ``page_id``, ``url``, the main ``text`` of its whole ``html``, and ``n_chars``.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line feeds. Declared furniture inside the region, such as an advert between two
    paragraphs, is left out. A null or empty html, or one without content, gives the empty text. Of
    two equally good regions the first wins. Null ids and repeated rows stay as they are, other
    columns are ignored, and an empty table gives no rows.
    """

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        weight = cache(weights.weight)
        return pa.array(
            [_extract_page_text(Page(html.as_py() or ""), weight) for html in htmls],
            pa.string(),
        )

    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _count_tokens(page: Page, zones: list[str]) -> list[int]:
    """How often each token counts. Furniture costs its outer tags only, however much is in it."""
    return [
        token.words if token.kind in (WORDS, LINKED_WORDS) else int(zone != FURNITURE)
        for token, zone in zip(page.tokens, zones)
    ]


def _extract_page_text(page: Page, weight) -> str:
    zones = page.zones()
    features = zip(page.tokens, zones, _count_tokens(page, zones))
    region = find_max_subarray(
        amount * weight(zone, token.kind) for token, zone, amount in features
    )
    # A block is never cut: it is taken if the region holds any of its runs.
    blocks = page.blocks([zone != FURNITURE for zone in zones])
    return "\n".join(
        text for text, places in blocks if any(at in region for at in places)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, in_content = Counter(), Counter()
    for batch in split_batches(batches, "html"):
        for html, content in zip(
            batch["html"].to_pylist(), batch["content"].to_pylist()
        ):
            for feature, amount, is_content in _label_tokens(Page(html or ""), content):
                seen[feature] += amount
                if is_content:
                    in_content[feature] += amount
    if seen:
        columns = zip(
            *[(*feature, in_content[feature], count) for feature, count in seen.items()]
        )
        yield pa.record_batch(
            [*map(list, columns)], ["zone", "kind", "in_content", "seen"]
        )


def _label_tokens(
    page: Page, content: str | None
) -> Iterator[tuple[tuple[str, str], int, bool]]:
    """Words are content if the label has them, and tags if they lie within its region."""
    if content is None and not page.declares_article:
        return
    zones = page.zones()
    if content is None:
        labelled = {place for place, zone in enumerate(zones) if zone == ARTICLE}
    else:
        lines = set(content.split("\n"))
        blocks = page.blocks([True] * len(zones))
        labelled = {
            place for text, places in blocks if text in lines for place in places
        }
    region = range(min(labelled, default=0), max(labelled, default=-1) + 1)
    amounts = _count_tokens(page, zones)
    for view in (
        [zones, page.zones(trust_markup=False)] if page.declares_article else [zones]
    ):
        for place, (token, zone, amount) in enumerate(zip(page.tokens, view, amounts)):
            if amount:
                yield (zone, token.kind), amount, place in (
                    labelled if token.words else region
                )
