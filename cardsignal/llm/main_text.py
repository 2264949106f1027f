"""Extract the main text of web pages by removing boilerplate repeated within each host.

The token streams of a host's pages are concatenated, and a suffix array finds passages shared by
many distinct pages. Text covered by those passages is removed, and unique text is kept. Repetition
cannot detect a menu on a single-page host or an ad that differs on every page, so blocks that the
markup identifies as boilerplate are removed too.

Large hosts are sharded, but counts remain exact: a passage that appears on a given fraction of a
host's pages must reach that fraction in at least one shard. Each shard generates candidate passages
from its suffix array, all shards count the candidates, and all shards then remove the same frequent
passages. The three steps reuse a single shuffle of the compressed pages.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, regexp_extract

from cardsignal.llm.batches import iter_chunks, sizes_to_offsets
from cardsignal.llm.html_blocks import FURNITURE, MAIN, UNMARKED, extract_blocks
from cardsignal.llm.skew import hash_salt, explode_salts, count_parts
from cardsignal.llm.token_streams import (
    BOUNDARY_TOKENS,
    PASSAGE_LENGTH,
    TokenStream,
    pack_page,
)
from cardsignal.operators.joins import join_lookup

SHARD_PAGES = 512

# Minimum number of non-boilerplate words for a block to count as prose.
MIN_PROSE_WORDS = 16

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
PACKED_PAGE_SCHEMA = (
    "page_id long, url string, host string, stream binary, zones binary"
)
PASSAGE_COUNT_SCHEMA = "host string, shards int, passage long, pages long"


@dataclass(frozen=True)
class RepetitionThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's pages that contain a passage."""

    pages: int
    share: float

    def needed(self, num_host_pages: int) -> int:
        """Return the minimum page count that satisfies both thresholds."""
        return max(self.pages, math.ceil(self.share * num_host_pages))


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying repeated text as boilerplate.

    A ``site_wide`` passage is boilerplate wherever it appears. Because articles can quote each
    other, passages that are only ``common`` are removed only as whole blocks, and only before or
    after the prose of a page with no article markup. A whole block is removed once ``block_share``
    of its words are covered. If ``use_markup`` is false, only repetition is considered.
    """

    common: RepetitionThreshold = RepetitionThreshold(pages=2, share=0.05)
    site_wide: RepetitionThreshold = RepetitionThreshold(pages=5, share=0.8)
    block_share: float = 0.7
    use_markup: bool = True


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``repeated_words`` for each row of ``pages``.

    ``text`` contains the retained blocks of the full ``html``, joined by spaces in page order. It is
    empty for a null or empty page. ``repeated_words`` counts the page's words in common passages,
    whether or not they were removed. A page that is mostly repeated text is treated as a duplicate
    article and retains that text.

    Pages whose ``url`` is null or has no host are not compared. Rows with a duplicate id are all
    returned but count as one page. Other columns are ignored, and empty input produces empty output.
    """
    shards = _shard_pages(pages, rules).groupBy("host", "shard")

    def cogroup_with_shards(tallies: DataFrame):
        replicated_counts = tallies.withColumn("shard", explode_salts(col("shards")))
        return shards.cogroup(replicated_counts.groupBy("host", "shard"))

    def generate_candidates(shard: pa.Table) -> pa.Table:
        num_host_pages = _count_host_pages(shard)
        min_pages = len(shard) * rules.common.needed(num_host_pages) / num_host_pages
        passages = TokenStream.of(shard).repeated_passages(min_pages)
        return _build_passage_count_table(shard, passages, np.zeros_like(passages))

    def count_candidates(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        passages = candidates["passage"].to_numpy()
        if not len(shard) or not len(passages):
            return _build_passage_count_table(shard, passages[:0], passages[:0])
        return _build_passage_count_table(
            shard, passages, TokenStream.of(shard).pages_with(passages)
        )

    candidates = (
        shards.applyInArrow(generate_candidates, PASSAGE_COUNT_SCHEMA)
        .filter("host != ''")
        .distinct()
    )
    passage_counts = (
        cogroup_with_shards(candidates)
        .applyInArrow(count_candidates, PASSAGE_COUNT_SCHEMA)
        .groupBy("host", "shards", "passage")
        .agg(F.sum("pages").alias("pages"))
    )
    return cogroup_with_shards(passage_counts).applyInArrow(
        lambda shard, tallies: _remove_boilerplate(shard, tallies, rules),
        "page_id long, url string, text string, repeated_words long",
    )


def _shard_pages(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Pack each page and add its ``host``, its ``shard`` and, for large hosts, the host's page count."""

    def parse_and_pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for chunk in iter_chunks(batches, "html"):
            packed_rows = []
            for html in chunk["html"].to_pylist():
                blocks = extract_blocks(html or "")
                if not rules.use_markup:
                    blocks = [(UNMARKED, text) for _, text in blocks]
                packed_rows.append(pack_page(blocks, compressor))
            packed_batch = pa.RecordBatch.from_pylist(packed_rows)
            metadata = chunk.drop_columns("html")
            yield metadata.append_column(
                "stream", packed_batch["stream"]
            ).append_column("zones", packed_batch["zones"])

    host = lower(coalesce(regexp_extract("url", HOST_PATTERN, 1), lit("")))
    pages_with_host = pages.select(
        col("page_id").cast("long"), "url", host.alias("host"), "html"
    )
    host_sizes = pages_with_host.groupBy("host").agg(count("*").alias("host_pages"))
    packed_pages = pages_with_host.mapInArrow(parse_and_pack, PACKED_PAGE_SCHEMA)
    return (
        join_lookup(
            packed_pages,
            host_sizes.filter(col("host_pages") > SHARD_PAGES),
            ["host"],
            "host_pages",
        )
        .withColumn("shards", coalesce(count_parts("host_pages", SHARD_PAGES), lit(1)))
        .withColumn("shard", hash_salt(col("shards"), "page_id", "url"))
    )


def _count_host_pages(shard: pa.Table) -> int:
    return shard["host_pages"][0].as_py() or len(shard)


def _build_passage_count_table(
    shard: pa.Table, passages: np.ndarray, pages: np.ndarray
) -> pa.Table:
    hosts, shard_counts = (
        shard[col_name][:1].to_pylist() * len(passages)
        for col_name in ("host", "shards")
    )
    return pa.table(
        {
            "host": pa.array(hosts, pa.string()),
            "shards": pa.array(shard_counts, pa.int32()),
            "passage": passages,
            "pages": pages,
        }
    )


def _remove_boilerplate(
    shard: pa.Table, tallies: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    texts = pa.array([], pa.string())
    repeated_word_counts = pa.array([], pa.int64())
    if len(shard):
        stream = TokenStream.of(shard)
        passages = tallies["passage"].to_numpy()
        page_counts = tallies["pages"].to_numpy()
        common_mask, site_wide_mask = (
            stream.covered_by(
                passages[page_counts >= threshold.needed(_count_host_pages(shard))]
            )
            for threshold in (rules.common, rules.site_wide)
        )
        texts = stream.texts(
            _select_words_to_keep(stream, common_mask, site_wide_mask, rules)
        )
        repeated_word_counts = stream.per_row(common_mask)
    pages = shard.select(["page_id", "url"])
    return pages.append_column("text", texts).append_column(
        "repeated_words", pa.array(repeated_word_counts)
    )


def _select_words_to_keep(
    stream: TokenStream,
    common_mask: np.ndarray,
    site_wide_mask: np.ndarray,
    rules: BoilerplateRules,
) -> np.ndarray:
    """Return a mask of words to keep, using the strictest filter that retains enough of each page.

    If a filter would retain too little, the page is treated as a duplicate and the filter is skipped.
    Removing common passages must retain 10% of an unmarked page. Removing site-wide passages must
    retain one word of an unmarked page, or 50% of a marked article. These minimums are inclusive.
    """
    token_zones = stream.zones[stream.block]
    eligible_mask = stream.is_word & (token_zones != FURNITURE)
    word_counts = stream.per_row(eligible_mask)
    is_unmarked = stream.per_row(eligible_mask & (token_zones < MAIN)) > 0
    lenient_mask = (
        eligible_mask
        & ~_mask_covered_blocks(stream, site_wide_mask, rules)
        & ~_mask_long_runs(site_wide_mask)
    )
    unique_mask = lenient_mask & ~_mask_covered_blocks(stream, common_mask, rules)
    strict_mask = unique_mask | (
        lenient_mask & _mask_between_prose(stream, unique_mask)
    )
    keep_mask = eligible_mask
    for mask, min_words in (
        (lenient_mask, np.where(is_unmarked, 1, word_counts / 2)),
        (strict_mask, np.where(is_unmarked, word_counts / 10, np.inf)),
    ):
        keep_mask = np.where(
            (stream.per_row(mask) >= min_words)[stream.row], mask, keep_mask
        )
    return keep_mask


def _mask_covered_blocks(
    stream: TokenStream, covered_mask: np.ndarray, rules: BoilerplateRules
) -> np.ndarray:
    """Return a mask of tokens in blocks with at least ``rules.block_share`` of their words covered."""
    word_counts = np.bincount(stream.block) - BOUNDARY_TOKENS
    covered_counts = np.bincount(stream.block[covered_mask], minlength=len(word_counts))
    return (covered_counts >= rules.block_share * word_counts)[stream.block]


def _mask_long_runs(covered_mask: np.ndarray) -> np.ndarray:
    """Return a mask of covered words in contiguous runs of at least ``PASSAGE_LENGTH``."""
    positions = np.flatnonzero(covered_mask)
    run_ids = np.cumsum(np.diff(positions, prepend=-2) > 1)
    mask = np.zeros_like(covered_mask)
    mask[positions[np.bincount(run_ids)[run_ids] >= PASSAGE_LENGTH]] = True
    return mask


def _mask_between_prose(stream: TokenStream, unique_mask: np.ndarray) -> np.ndarray:
    """Return a mask of tokens with unique prose both before and after them on the same page."""
    unique_counts = np.bincount(stream.block[unique_mask], minlength=len(stream.zones))
    prose_mask = unique_mask & (unique_counts >= MIN_PROSE_WORDS)[stream.block]
    prose_cumsum = np.cumsum(prose_mask)
    page_offsets = sizes_to_offsets(stream.per_row(prose_mask))
    return (page_offsets[stream.row] < prose_cumsum) & (
        prose_cumsum < page_offsets[stream.row + 1]
    )
