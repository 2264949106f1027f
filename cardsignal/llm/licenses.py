"""Detect license notices anywhere in a document using only built-in Spark functions.

Documents are split into overlapping windows of word shingles. Each window's MinHash bands are
looked up in an LSH index of all template windows, and each candidate template is verified by its
exact containment: the fraction of its shingles found in one span of the text. Each template uses
the most selective banding that keeps the false negative rate within ``MISS_PROBABILITY``.

Shingles that occur in no template are filtered out first, which can only raise a window's
similarity. The rest are grouped into *passages*, split at gaps too long for any match to span.
Notices are copied verbatim, so windows are deduplicated before hashing and passages are
deduplicated before verification.

Ids in tags such as ``License: MIT OR ISC`` are shorter than a shingle, so a regex extracts them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cardsignal.llm.expressions import let
from cardsignal.llm.license_templates import TEMPLATES, LICENSE_CATEGORIES, Template
from cardsignal.llm.skew import join_skewed
from cardsignal.operators.joins import broadcast_if_small
from cardsignal.operators.small import (
    collect_small,
    collect_distinct_values,
    create_small_df,
)
from cardsignal.session import cut_lineage

SHINGLE_WORDS = 3
WINDOW_SIZE = 8
WINDOW_STRIDE = 4
NUM_HASHES = 120
MISS_PROBABILITY = 1e-6

CATALOG_SCHEMA = """template int, license string, terms string, family string, names_others boolean,
    gap int, grant_gap int"""
LABEL_COLUMNS = ("license", "terms", "family", "names_others")

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Match each id in a lowercased SPDX expression, either after the tag or after a subsequent operator.
TAG_PATTERN = r"licen[sc]e(?:-identifier)?:[ \t(]*+"
OPERATOR_PATTERN = r"\G(?!\A)[ \t)]++(?:with [\w.-]++[ \t)]++)?(?:or|and)[ \t(]++"
TAGGED_ID_PATTERN = rf"(?:{TAG_PATTERN}|{OPERATOR_PATTERN})([\p{{L}}\p{{N}}.+-]++)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    containment: float = 0.85,
) -> DataFrame:
    """Scan the ``text`` of each row for license notices.

    Returns one row per input row with ``doc_id``, ``licenses``, the most restrictive ``terms``, the
    highest ``containment``, ``notices`` and ``mentioned``.

    A template matches any span, up to its length plus its allowed gap, that contains at least the
    ``containment`` fraction of its distinct shingles. Limiting the span prevents words from separate
    notices from combining into a false match. Case, punctuation and line breaks are ignored.

    Overlapping matches within a family are ranked by shingles found minus shingles missing, first
    in the template's opening and then in its full text. The best match is kept, including ties.
    Each notice has zero-based ``start`` and ``stop`` word offsets, where a word is a run of letters
    and digits. Licenses that are only referenced by another license's text go in ``mentioned``.

    Rows without a match, including those with null or empty text, get empty arrays and null
    ``terms`` and ``containment``. Rows with null or duplicate ids are scanned independently. Other
    columns are ignored, and empty input produces empty output.
    """
    catalogue = _build_catalog(docs, templates, containment)
    known_shingles = collect_distinct_values(
        catalogue.select(explode("shingles").alias("shingle")), "shingle"
    )
    max_missing = ceil((1 - containment) * col("size"))
    allowed_gap = size("shingles") - col("size") + col("gap") + max_missing
    max_gap = catalogue.select(coalesce(F.max(allowed_gap), lit(0))).first()[0]
    parsed_docs = cut_lineage(
        docs.select(
            monotonically_increasing_id().alias("serial"),
            "doc_id",
            let(
                _hash_shingles("text"),
                lambda shingles: _extract_passages(shingles, known_shingles, max_gap),
            ).alias("passages"),
            _extract_tagged_ids(col("text")).alias("tags"),
        )
    )
    occurrences = parsed_docs.select("serial", inline("passages")).withColumn(
        "passage", struct(xxhash64("held"), F.hash("held"))
    )
    passages = cut_lineage(occurrences.select("passage", "held").distinct())
    verified = _verify(
        _retrieve_candidates(passages, catalogue), catalogue, containment
    )
    template_matches = join_skewed(
        occurrences.drop("held"), verified.hint("merge"), "passage"
    ).withColumns(
        {col_name: col(col_name) + col("offset") for col_name in ("start", "stop")}
    )
    all_matches = template_matches.unionByName(
        _match_tags(parsed_docs, catalogue), allowMissingColumns=True
    )
    return parsed_docs.join(
        _aggregate_by_text(_resolve_overlapping_matches(all_matches, "serial")),
        "serial",
        "left",
    ).select(
        "doc_id",
        coalesce("licenses", array()).alias("licenses"),
        "terms",
        "containment",
        coalesce("notices", array()).alias("notices"),
        coalesce("mentioned", array()).alias("mentioned"),
    )


def min_jaccard_similarity(num_shingles: int, containment: float) -> float:
    """Return a lower bound on the Jaccard similarity of a match's best text/template window pair.

    Assumes the match is a copy of the template with only word substitutions. Of the windows that
    tile the matched span, at least one contains the average number of matching shingles or more.
    """
    min_shared = math.ceil(
        containment
        * num_shingles
        / math.ceil((num_shingles + WINDOW_STRIDE - 1) / WINDOW_SIZE)
    )
    return min_shared / (WINDOW_SIZE + min(num_shingles, WINDOW_SIZE) - min_shared)


def band_rows(similarity: float) -> int:
    """Return the maximum rows per LSH band that satisfies ``MISS_PROBABILITY`` at ``similarity``."""
    band_widths = range(1, WINDOW_SIZE + 1)
    return max(
        r
        for r in band_widths
        if (1 - similarity**r) ** (NUM_HASHES // r) <= MISS_PROBABILITY
    )


def _build_catalog(
    docs: DataFrame, templates: Sequence[Template], containment: float
) -> DataFrame:
    """Build the template catalog with ``shingles``, their distinct count ``size`` and band ``rows``.

    ``family`` defaults to the template's license. ``grant`` contains the shingles of the template's
    opening, or of the full template if it has no opening.
    """
    spark = docs.sparkSession
    template_rows = []
    catalog_rows = []
    for template_id, template in enumerate(templates):
        family = template.family or template.license
        grant = template.opening or template
        metadata = (
            template_id,
            template.license,
            template.terms,
            family,
            template.names_others,
            template.gap,
            grant.gap,
        )
        template_rows.append((*metadata, grant.text, template.text))
    templates_df = create_small_df(
        spark, template_rows, f"{CATALOG_SCHEMA}, grant string, text string"
    )
    shingled_df = templates_df.withColumns(
        {col_name: _hash_shingles(col_name) for col_name in ("grant", "text")}
    )
    for *metadata, shingles in collect_small(shingled_df, ["template"]):
        if not shingles:
            raise ValueError(
                f"A template of {metadata[1]} has fewer than {SHINGLE_WORDS} words."
            )
        rows_per_band = band_rows(min_jaccard_similarity(len(shingles), containment))
        catalog_rows.append((*metadata, shingles, len(set(shingles)), rows_per_band))
    schema = (
        f"{CATALOG_SCHEMA}, grant array<long>, shingles array<long>, size int, rows int"
    )
    return create_small_df(spark, catalog_rows, schema)


def _hash_shingles(text: str) -> Column:
    """Return the shingle hashes of a text column in document order."""

    def hash_word_ngrams(words: Column) -> Column:
        first_words = F.slice(
            words, 1, greatest(size(words) - SHINGLE_WORDS + 1, lit(0))
        )
        return transform(
            first_words,
            lambda word, i: xxhash64(
                word, *(words[i + n] for n in range(1, SHINGLE_WORDS))
            ),
        )

    lowercase_text = lower(coalesce(text, lit("")))
    return let(
        regexp_extract_all(lowercase_text, lit(r"[\p{L}\p{N}]+"), 0), hash_word_ngrams
    )


def _extract_passages(
    shingles: Column, known_shingles: list[int], max_gap: int
) -> Column:
    """Group known shingles into passages, splitting at gaps of more than ``max_gap`` shingles.

    Each passage has its ``offset`` in the text and a ``held`` array of its shingles with their
    positions relative to that offset.
    """

    def build_passage(positions: Column, start: Column, stop: Column) -> Column:
        offset = positions[start]
        passage_shingles = transform(
            F.slice(positions, start + 1, coalesce(stop, size(positions)) - start),
            lambda position: struct(
                (position - offset).alias("place"), shingles[position].alias("shingle")
            ),
        )
        return struct(offset.alias("offset"), passage_shingles.alias("held"))

    def split_at_gaps(positions: Column) -> Column:
        def mark_passage_start(position: Column, index: Column) -> Column:
            return when(
                (index == 0) | (position - positions[index - 1] > max_gap + 1), index
            )

        def slice_passages(starts: Column) -> Column:
            return transform(
                starts,
                lambda start, i: build_passage(positions, start, get(starts, i + 1)),
            )

        return let(
            array_compact(transform(positions, mark_passage_start)), slice_passages
        )

    known_positions = transform(
        shingles, lambda shingle, position: when(shingle.isin(known_shingles), position)
    )
    return let(array_compact(known_positions), split_at_gaps)


def _extract_tagged_ids(text: Column) -> Column:
    """Extract each tagged license ``id`` with the number of ``words`` since the previous id ended."""

    def parse_tags(lowercase_text: Column) -> Column:
        preceding_text = split(lowercase_text, TAGGED_ID_PATTERN).alias("before")
        tags, ids = (
            regexp_extract_all(lowercase_text, lit(TAGGED_ID_PATTERN), group)
            for group in (0, 1)
        )
        return transform(
            arrays_zip(preceding_text, tags.alias("tag"), ids.alias("id")),
            lambda match: struct(
                match["id"].alias("id"),
                regexp_count(
                    concat(match["before"], match["tag"]), lit(WORD_PATTERN)
                ).alias("words"),
            ),
        )

    return when(
        text.contains(":") & text.rlike(f"(?i){TAG_PATTERN}"),
        let(lower(text), parse_tags),
    )


def _match_tags(parsed_docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match tagged ids to known licenses. A template match at the same position takes precedence."""
    licenses = catalogue.select("license", "terms").distinct()
    normalized_id = regexp_replace("id", r"(?:-only|-or-later|\+)?\.*$", "")
    doc_window = Window.partitionBy("serial").orderBy("pos")
    return (
        parsed_docs.select("serial", posexplode("tags"))
        .select(
            "serial",
            "col.id",
            F.sum("col.words").over(doc_window).cast("int").alias("stop"),
        )
        .join(broadcast(licenses), normalized_id == lower("license"))
        .withColumn("start", col("stop") - regexp_count("id", lit(WORD_PATTERN)))
        .withColumns({"family": col("license"), "names_others": lit(False)})
        .withColumns(
            {"containment": lit(1.0), "misfit": lit([0, 0]), "skipped": lit(0)}
        )
    )


def _compute_band_keys(window_col: str, band_widths: Sequence[Column]) -> Column:
    """Compute a window's LSH band keys for each band width (rows per band)."""
    signature = transform(
        sequence(lit(1), lit(NUM_HASHES)),
        lambda seed: array_min(
            transform(window_col, lambda shingle: xxhash64(seed, shingle))
        ),
    )

    def hash_bands(minhashes: Column, width: Column) -> Column:
        starts = sequence(lit(1), NUM_HASHES - width + 1, width)
        return transform(
            starts, lambda start: xxhash64(start, F.slice(minhashes, start, width))
        )

    return let(
        signature,
        lambda minhashes: concat(
            *(hash_bands(minhashes, width) for width in band_widths)
        ),
    )


def _retrieve_candidates(passages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return passages that share an LSH band with any template, with their candidate ``templates``."""
    starts = sequence(lit(1), greatest(size("shingles") - WINDOW_SIZE + 1, lit(1)))
    template_windows = transform(
        starts, lambda start: F.slice("shingles", start, WINDOW_SIZE)
    )
    band_index = cut_lineage(
        catalogue.withColumn("window", explode(template_windows))
        .select(
            "template",
            explode(_compute_band_keys("window", [col("rows")])).alias("band"),
        )
        .distinct()
    )
    band_widths = [
        lit(width) for width in collect_distinct_values(catalogue, "rows") or [1]
    ]
    stride_start = col("place") - col("place") % WINDOW_STRIDE
    window_shingles = sort_array(collect_set("shingle"))
    passage_windows = cut_lineage(
        passages.select("passage", inline("held"))
        .withColumn(
            "start",
            explode(
                sequence(
                    stride_start - WINDOW_SIZE + WINDOW_STRIDE,
                    stride_start,
                    lit(WINDOW_STRIDE),
                )
            ),
        )
        .groupBy("passage", "start")
        .agg(window_shingles.alias("window"))
    )
    window_candidates = (
        passage_windows.select("window")
        .distinct()
        .withColumn("band", explode(_compute_band_keys("window", band_widths)))
        .join(broadcast_if_small(band_index), "band")
        .groupBy("window")
        .agg(collect_set("template").alias("templates"))
    )
    retrieved = (
        join_skewed(passage_windows, window_candidates.hint("merge"), "window")
        .groupBy("passage")
        .agg(array_distinct(flatten(collect_set("templates"))).alias("templates"))
    )
    return passages.join(retrieved.hint("merge"), "passage")


def _verify(
    retrieved: DataFrame, catalogue: DataFrame, containment: float
) -> DataFrame:
    """Return each passage's best spans that meet the containment threshold for a candidate template."""
    shingle_ranks = catalogue.select(
        "template",
        "grant",
        posexplode(array_distinct("shingles")).alias("rank", "shingle"),
    ).selectExpr(
        "template", "shingle", "rank", "array_contains(grant, shingle) AS grants"
    )
    template_stats = catalogue.selectExpr(
        "template",
        *LABEL_COLUMNS,
        "size",
        "size(shingles) + gap AS reach",
        "size(array_distinct(grant)) AS grant_size",
        "size(grant) + grant_gap AS grant_reach",
    )
    matches = (
        retrieved.select("passage", "templates", inline("held"))
        .join(broadcast_if_small(shingle_ranks), "shingle")
        .filter("array_contains(templates, template)")
        .groupBy("passage", "template")
        .agg(sort_array(collect_list(struct("place", "rank", "grants"))).alias("hits"))
        .join(broadcast(template_stats), "template")
        .filter(size("hits") / col("size") >= containment)
        .select(
            "passage", *LABEL_COLUMNS, "size", inline(_score_match_spans(containment))
        )
        .withColumn("containment", col("found") / col("size"))
        .filter(col("containment") >= containment)
        .withColumn("misfit", array("grant_misfit", col("size") - 2 * col("found")))
    )
    return _resolve_overlapping_matches(matches, "passage")


def _score_match_spans(containment: float) -> Column:
    """Score each candidate span by the number of distinct template shingles ``found`` in it.

    A shingle's ``rank`` is its index among the template's distinct shingles. A span can start only
    at a rank that leaves enough shingles to meet the threshold, and never in the middle of a
    verbatim run. It ends with the contiguous run containing its highest rank, so that it does not
    extend into the next notice.
    """
    all_hits = col("hits")
    max_span_length = col("reach")

    def compute_grant_misfit(hits: Column) -> Column:
        end = get(hits, 0)["place"] + col("grant_reach")
        matched_ranks = array_distinct(
            F.filter(hits, lambda hit: hit["place"] < end)["rank"]
        )
        return col("grant_size") - 2 * size(matched_ranks)

    def summarize_span(hits: Column) -> Column:
        grant_hits = F.filter(hits, lambda hit: hit["grants"])
        return struct(
            hits[0]["place"].alias("start"),
            hits[0]["rank"].alias("skipped"),
            (element_at(hits, -1)["place"] + SHINGLE_WORDS).alias("stop"),
            size(array_distinct(hits["rank"])).alias("found"),
            let(grant_hits, compute_grant_misfit).alias("grant_misfit"),
        )

    def trim_trailing_hits(hits: Column) -> Column:
        max_rank_index = (
            array_position(hits["rank"], array_max(hits["rank"])).cast("int") - 1
        )
        return let(
            hits[max_rank_index]["place"] - max_rank_index,
            lambda run_offset: F.filter(
                hits, lambda hit, i: hit["place"] - i <= run_offset
            ),
        )

    def score_span(first_hit: Column, index: Column) -> Column:
        candidate_hits = F.slice(all_hits, index + 1, max_span_length)
        span_hits = F.filter(
            candidate_hits,
            lambda hit: hit["place"] < first_hit["place"] + max_span_length,
        )
        can_meet_threshold = (col("size") - first_hit["rank"]) / col(
            "size"
        ) >= containment
        prev_hit = get(all_hits, index - 1)
        continues_run = (prev_hit["place"] == first_hit["place"] - 1) & (
            prev_hit["rank"] == first_hit["rank"] - 1
        )
        is_start = can_meet_threshold & ~continues_run.eqNullSafe(True)
        return when(is_start, let(let(span_hits, trim_trailing_hits), summarize_span))

    return array_compact(transform(all_hits, score_span))


def _resolve_overlapping_matches(matches: DataFrame, key_col: str) -> DataFrame:
    """Greedily select the best non-overlapping matches for each ``key_col`` value and family.

    Tied matches of different licenses are all kept. Each group of transitively overlapping matches
    is resolved independently.
    """

    def append_unless_suppressed(acc: Column, match: Column) -> Column:
        def suppresses_match(other: Column) -> Column:
            overlaps = (other["start"] < match["stop"]) & (
                match["start"] < other["stop"]
            )
            is_better = other["misfit"] < match["misfit"]
            return overlaps & (is_better | (other["license"] == match["license"]))

        return when(exists(acc, suppresses_match), acc).otherwise(
            concat(acc, array(match))
        )

    family_window = Window.partitionBy(key_col, "family").orderBy("start")
    prev_max_stop = F.max("stop").over(
        family_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(coalesce(prev_max_stop, lit(0)) <= col("start"), col("start"))
    word_count = (col("stop") - col("start")).alias("words")
    match = struct(
        "misfit", "skipped", word_count, "start", "stop", *LABEL_COLUMNS, "containment"
    )
    return (
        matches.withColumn("opening", group_start)
        .withColumn("opening", F.max("opening").over(family_window))
        .groupBy(key_col, "family", "opening")
        .agg(sort_array(collect_list(match)).alias("chain"))
        .select(
            key_col,
            inline(
                aggregate("chain", F.slice("chain", 1, 1), append_unless_suppressed)
            ),
        )
    )


def _aggregate_by_text(notices: DataFrame) -> DataFrame:
    """Aggregate notices per document. Matches inside a clause naming other licenses are mentions."""
    clause = when(col("names_others"), struct("stop", "license"))
    furthest_clause = F.max(clause).over(Window.partitionBy("serial").orderBy("start"))
    is_mention = (furthest_clause["stop"] >= col("stop")) & (
        furthest_clause["license"] != col("license")
    )

    def null_if_mention(value: Column) -> Column:
        return when(~col("is_mention"), value)

    categories = array_intersect(
        lit(list(LICENSE_CATEGORIES)), collect_set(null_if_mention(col("terms")))
    )
    licenses = sort_array(collect_set(null_if_mention(col("license"))))
    notice = struct("start", "stop", "license", "containment")
    flagged_notices = notices.withColumn("is_mention", is_mention.eqNullSafe(True))
    return flagged_notices.groupBy("serial").agg(
        licenses.alias("licenses"),
        try_element_at(categories, lit(-1)).alias("terms"),
        F.max(null_if_mention(col("containment"))).alias("containment"),
        sort_array(collect_list(null_if_mention(notice))).alias("notices"),
        sort_array(array_except(collect_set("license"), licenses)).alias("mentioned"),
    )
