"""Extract the main text of web pages with a two-pass block classifier (based on Pomikálek, "Removing
boilerplate and duplicate content from web corpora", 2011).

The first pass classifies each block independently by link density, length and stop word density. The
second assigns undecided blocks the label of their nearest decided neighbours. If the markup identifies
the article, only its blocks are considered, and its boundaries count as good neighbours. User comments
resemble article text, so they are detected by their markup or, failing that, by their heading.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.llm.frames import sanitize_text
from premium_ledger.llm.html_blocks import HEADINGS, Block, Zone, parse_blocks
from premium_ledger.llm.languages import FUNCTION_WORDS

LEGAL_NOTICE = re.compile(r"©|all rights reserved|uses? cookies", re.IGNORECASE)
# Fraction of a page's prose that a zone must exceed to count as the article rather than a teaser.
MIN_PROSE_SHARE_BY_ZONE = {Zone.ARTICLE: 0.25, Zone.MAIN: 0.25, Zone.WRAPPED: 0.75}


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block classification settings. Lengths are in characters."""

    stop_words: frozenset[str] = frozenset(chain(*FUNCTION_WORDS.values()))
    min_stop_density: float = 0.12
    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200


def classify_block(block: Block, rules: BlockRules) -> BlockLabel:
    """Classify a block independently of its neighbours (first pass)."""
    if block.zone is Zone.FURNITURE or (
        block.link_density > rules.max_link_density and block.tag != "h1"
    ):
        return BlockLabel.BAD
    is_marked = block.zone is not Zone.UNMARKED
    if (
        not is_marked
        and len(block.text) < 2 * rules.long_length
        and LEGAL_NOTICE.search(block.text)
    ):
        return BlockLabel.BAD
    if len(block.text) < rules.short_length:
        return BlockLabel.SHORT
    words = block.text.lower().split()
    if sum(map(rules.stop_words.__contains__, words)) < rules.min_stop_density * len(
        words
    ):
        return BlockLabel.SHORT if is_marked or block.tag == "p" else BlockLabel.BAD
    return (
        BlockLabel.GOOD if len(block.text) >= rules.long_length else BlockLabel.LIKELY
    )


def _forward_fill_is_good(labels: Sequence[BlockLabel], border: bool) -> list[bool]:
    """Return, for each block, whether the last GOOD or BAD label at or before it is GOOD."""
    is_good_by_label = {BlockLabel.GOOD: True, BlockLabel.BAD: False}
    return list(
        accumulate(
            labels, lambda acc, label: is_good_by_label.get(label, acc), initial=border
        )
    )[1:]


def classify_in_context(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], border: bool
) -> list[bool]:
    """Return whether to keep each block, based on its neighbours (second pass).

    ``border`` is whether the positions beyond both ends count as good. A paragraph that is not bad is kept
    if it has a good sibling. Between a good and a bad neighbour, a subheading takes the label of the
    following one, and any other block is kept if it is an ``h1``, likely prose or in the marked article.
    """
    before = _forward_fill_is_good(labels, border)
    after = _forward_fill_is_good(labels[::-1], border)[::-1]
    good_parents = {
        block.parent for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    }

    def should_keep(
        block: Block, label: BlockLabel, good_before: bool, good_after: bool
    ) -> bool:
        if (
            label is not BlockLabel.BAD
            and block.tag == "p"
            and block.parent in good_parents
        ):
            return True
        if good_before == good_after:
            return good_before
        if block.tag in HEADINGS:
            return good_after or block.tag == "h1"
        return border or label is BlockLabel.LIKELY

    return list(map(should_keep, blocks, labels, before, after))


def _find_article_zone(candidates: Sequence[Block], prose_length: int) -> Zone | None:
    """Return the first zone that has an ``h1`` or a large enough share of ``prose_length``, or None."""
    for zone, min_share in MIN_PROSE_SHARE_BY_ZONE.items():
        zone_blocks = [block for block in candidates if block.zone is zone]
        zone_length = sum(len(block.text) for block in zone_blocks)
        if zone_length > min_share * prose_length or any(
            block.tag == "h1" for block in zone_blocks
        ):
            return zone
    return None


def html_to_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    labelled = [(block, classify_block(block, rules)) for block in parse_blocks(html)]
    prose_length = sum(
        len(block.text) for block, label in labelled if label is BlockLabel.GOOD
    )
    zone = _find_article_zone(
        [block for block, label in labelled if label is not BlockLabel.BAD],
        prose_length,
    )
    if zone is None:
        labelled = [
            (block, BlockLabel.BAD if block.zone is Zone.WRAPPED else label)
            for block, label in labelled
        ]
    else:
        labelled = [(block, label) for block, label in labelled if block.zone is zone]
    blocks = [block for block, _ in labelled]
    # Fall back to the LIKELY blocks if the page has no long paragraphs.
    labels = [
        BlockLabel.GOOD if label is BlockLabel.LIKELY and not prose_length else label
        for _, label in labelled
    ]
    keep_mask = classify_in_context(blocks, labels, border=zone is not None)
    return "\n".join(block.text for block, is_kept in zip(blocks, keep_mask) if is_kept)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the main content of the full ``html``, one block per line in document order.

    Null pages, empty pages and pages without main content yield an empty string. Malformed HTML is parsed
    on a best-effort basis. All rows are kept, including duplicates. An existing ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html.as_py(), rules) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", main_text_udf(sanitize_text("html")))
