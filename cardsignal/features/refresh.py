"""Incremental refresh of the stored feature matrix from late-arriving transaction files.

A late purchase with a lag of 0 or less is added to the history. One with a positive lag is a
new-merchant purchase if it is authorised and its card has no history at the merchant. That history
may itself arrive in a later file, so the rule is reapplied to all of a card's lines whenever it
receives more.

All matrix inputs are bucketed by card, so a merge reads only the buckets of cards with new lines
and never scans the log. It writes those cards' rows as a patch on top of the matrix. A narrow index
maps each card to the patch holding its latest row. Merchant popularity counts change with almost
every merge and affect cards in all buckets, so they are stored separately, bucketed by merchant,
and joined at read time.
"""

import math
import zlib
from dataclasses import replace
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cardsignal.features import dates, matrix
from cardsignal.features.card_totals import card_totals
from cardsignal.features.census import Census, profile_log
from cardsignal.features.matrix import Description
from cardsignal.features.merchants import POPULARITY_COLUMN, compute_merchant_popularity
from cardsignal.features.partials import Partials, as_single_row_partials
from cardsignal.features.store import LOG_COLUMNS, FeatureStore
from cardsignal.functions.money import try_decode_cents
from cardsignal.functions.purchases import HISTORY, IS_AUTHORIZED, NEW, in_segment
from cardsignal.operators.joins import (
    broadcast_if_small,
    repartition_for_join,
    join_lookup,
    join_on_card,
)
from cardsignal.operators.prepare import decode_transactions
from cardsignal.operators.small import create_small_df
from cardsignal.operators.snapshots import (
    CARD_MERCHANT_KEY,
    build_timeline,
    with_known_flag,
)
from cardsignal.operators.wide import aggregate, union_all
from cardsignal.schemas import TABLE_SCHEMAS, to_ddl
from cardsignal.session import (
    batches_by_rows,
    map_concurrently,
    cut_lineage,
    run_concurrently,
)
from cardsignal.sources.bucket_folders import BucketFolders
from cardsignal.sources.deliveries import IS_SKIPPED, claim_files, parse_lines
from cardsignal.sources.workspace import Commit, read_commits

LINE_KEY = ("line_id", "file_name")

# Rejection reasons that can be determined from a single line.
REJECTION_REASON = f"""CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN {try_decode_cents("purchase_amount")} IS NULL THEN 'amount too large'
    WHEN month_lag > 0 AND NOT {IS_AUTHORIZED} THEN 'new purchase not authorised'
    END"""
KNOWN_MERCHANT_REASON = "new purchase at a known merchant"

MERCHANT_KEY = "favourite_merchant"

# Default target for cards per bucket, and bounds on the bucket count.
CARDS_PER_BUCKET = 5_000
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536

# A merge that would leave more than MAX_PATCHES patches compacts them into a full matrix.
PATCH, WHOLE = "patch", "matrix"
MAX_PATCHES = 8


class IncrementalMatrix:
    """Feature matrix covering a store's tables and all files merged so far.

    A merge records its files, their lines and the updated buckets in one commit, so each file is
    applied exactly once and an interrupted merge leaves the previous matrix intact. The number of
    ``buckets`` is fixed by the first merge. If the store's source tables change, the merge history
    is reset.
    """

    def __init__(self, store: FeatureStore, buckets: int | None = None):
        if buckets is not None and not 1 <= buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Give between 1 and {MAX_BUCKETS} buckets, not {buckets}."
            )
        self._store, self._buckets = store, buckets
        version = f"{zlib.crc32(store.data_version.encode()):08x}"
        parameters = {"source": version, "form": "patches", **store.domain.parameters}
        self._entry = store.workspace.entry("refreshed_matrix", **parameters)

    def read(self) -> DataFrame:
        """Read the matrix as of the last completed merge, with each card's ``late_purchases``."""
        if not (commits := list(self._entry.commits())):
            return self._store.matrix().withColumn(
                "late_purchases", lit(0).cast("long")
            )
        state = BucketFolders(commits)
        index = join_lookup(
            state.read("index"),
            state.read("fans"),
            [MERCHANT_KEY],
            weight=POPULARITY_COLUMN,
        )
        latest = _get_latest_rows(self._store, commits, index.drop(MERCHANT_KEY))
        return latest.fillna({"late_purchases": 0})

    def left_out(self) -> DataFrame:
        """Return all rejected lines with their ``reason``. Requires at least one merge."""
        return read_commits(list(self._entry.commits())[:-1], "left_out").distinct()

    def merge(self, lines: DataFrame, delivered_by: datetime | None = None) -> None:
        """Merge whole files, skipping those already merged or started after ``delivered_by``.

        Features are recomputed only for cards with new lines. If a new line is the earliest in the
        history, it becomes the date origin, so the date features of all cards are rebuilt.
        """
        previous_commits = list(self._entry.commits()) or [self._deal_into_buckets()]
        with self._entry.commit() as commit:
            commit.write(
                _validate_lines(claim_files(lines, self._entry, commit, delivered_by)),
                "lines",
            )
            IncrementalMerge(self._store, commit, previous_commits).run()

    def _deal_into_buckets(self) -> Commit:
        """Create the initial commit: a one-time bucketed copy of the store's matrix inputs."""
        store = self._store
        _, partials = run_concurrently(
            store.spark, store.matrix, lambda: store.partials(apart=True)
        )
        empty_df = create_small_df(
            store.spark, [], to_ddl(TABLE_SCHEMAS["transaction_lines"])
        )
        log_stats = store.census()
        late_purchases = _to_purchase_log(_validate_lines(empty_df), 0)
        index = _build_card_index(store.description().merchants, late_purchases, 0)
        tables = {
            "purchases": store.purchases().filter(~log_stats.is_apart),
            "sums": partials.sums,
            "tallies": partials.compacted().tallies,
            "cards": store.encoded_cards(),
            "late": late_purchases,
            "index": index,
            "fans": compute_merchant_popularity(index.select(MERCHANT_KEY)),
        }
        default_buckets = min(
            max(math.ceil(index.count() / CARDS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS
        )
        metadata = {
            "buckets": self._buckets or default_buckets,
            "origin": log_stats.origins([0])[0],
            "apart": list(log_stats.apart),
        }
        with self._entry.commit(**metadata) as commit:

            def write_bucketed(name: str) -> None:
                bucket_key = MERCHANT_KEY if name == "fans" else "card_id"
                BucketFolders([commit]).write(name, tables[name], bucket_key)

            map_concurrently(store.spark, write_bucketed, tables)
        return commit


class IncrementalMerge:
    """Applies the ``lines`` of an open commit to the bucketed state from previous commits."""

    def __init__(
        self, store: FeatureStore, commit: Commit, previous_commits: list[Commit]
    ):
        self._store = store
        self._commit = commit
        self._commits = [commit, *previous_commits]
        self._origin = previous_commits[0].notes["origin"]
        self._apart = previous_commits[-1].notes["apart"]
        self._before, self._after = BucketFolders(previous_commits), BucketFolders(
            self._commits
        )
        self._arrived = _to_purchase_log(commit.read("lines"), commit.serial)
        self._buckets = self._before.buckets_of(self._arrived, "card_id")
        self._is_fresh = f"serial <=> {commit.serial}"

    def run(self) -> None:
        """Write the changed buckets and the patch to the commit."""
        spark = self._commit.spark
        timestamps = {
            self._origin,
            _min_history_timestamp(as_single_row_partials(self._arrived)),
        } - {None}
        origin = self._commit.notes["origin"] = min(timestamps, default=None)
        self._judge_late_purchases()
        if not self._buckets:
            return

        late_purchases = self._after.read("late", self._buckets)
        changed_cards = cut_lineage(
            late_purchases.filter(self._is_fresh).select("card_id").distinct()
        )
        cards = broadcast_if_small(changed_cards)
        features = self._describe(cards, late_purchases, origin)
        run_concurrently(
            spark,
            lambda: self._write_patch(cards, features),
            lambda: self._reindex(
                cards,
                _build_card_index(
                    features.merchants, late_purchases, self._commit.serial
                ),
            ),
        )
        if (
            origin != self._origin
            or len(_get_patch_commits(self._commits)) > MAX_PATCHES
        ):
            self._write_whole(origin)

    def _given(self, buckets: list[int] | None) -> tuple[DataFrame, Partials]:
        """Read the base data: purchases of regular cards and partial aggregates of skewed cards."""
        tables = [
            self._before.read(name, buckets)
            for name in ("purchases", "sums", "tallies")
        ]
        return tables[0], Partials(*tables[1:])

    def _judge_late_purchases(self) -> None:
        """Write purchases valid after this merge to ``late`` and rejected lines to ``left_out``."""
        purchases, partials = self._given(self._buckets)
        candidates = self._arrived.unionByName(self._before.read("late", self._buckets))
        visits = union_all([purchases, partials.table("visits"), candidates])
        known_pairs = (
            visits.filter(in_segment(HISTORY)).select(*CARD_MERCHANT_KEY).distinct()
        )
        flagged = with_known_flag(candidates, known_pairs)
        is_rejected = expr(f"is_known AND {in_segment(NEW)}")

        accepted = flagged.filter(~is_rejected).drop("is_known")
        rejected = flagged.filter(is_rejected).select(
            *LINE_KEY, lit(KNOWN_MERCHANT_REASON).alias("reason")
        )
        invalid = (
            self._commit.read("lines")
            .filter("reason IS NOT NULL")
            .select(*LINE_KEY, "reason")
        )
        run_concurrently(
            self._commit.spark,
            lambda: self._after.write("late", accepted, "card_id", self._buckets),
            lambda: self._commit.write(invalid.unionByName(rejected), "left_out"),
        )

    def _describe(
        self, cards: DataFrame, late_purchases: DataFrame, origin: int | None
    ) -> Description:
        """Recompute features for the changed ``cards``.

        Cards that late purchases push over the size threshold are also treated as skewed.
        """
        spark = self._commit.spark
        domain = self._store.domain
        purchases, partials = self._given(self._buckets)
        log = union_all([purchases, late_purchases])
        log_stats = Census.of(cut_lineage(profile_log(log)))
        log_stats = replace(
            log_stats, apart=list(dict.fromkeys([*self._apart, *log_stats.apart]))
        )

        def build_regular_features() -> Description:
            timeline = build_timeline(log, None).filter(~log_stats.is_apart)
            totals = card_totals(
                timeline, {0: origin}, domain, log_stats.purchases, self._is_fresh
            )
            with batches_by_rows(spark):
                self._commit.write(totals, "totals")
            return Description.of_totals(self._commit.read("totals"), domain).at(0)

        def build_skewed_features() -> Description:
            merged = partials.merged(Partials.of(log.filter(log_stats.is_apart)))
            changed_partials = merged.apply(
                lambda df: cut_lineage(_filter_by_cards(df, cards))
            ).weighed()
            parts = Description.of_partials(
                changed_partials, domain, lit(origin).cast("long")
            )
            return Description(*map_concurrently(spark, cut_lineage, parts))

        results = run_concurrently(
            spark,
            build_regular_features,
            *([build_skewed_features] if log_stats.apart else []),
        )
        return Description(*map(union_all, zip(*results))).dealt()

    def _write_patch(self, cards: DataFrame, features: Description) -> None:
        encoded = _filter_by_cards(self._before.read("cards", self._buckets), cards)
        parts = encoded, _clear_popularity(features.purchase_profiles()), features.dates
        self._commit.write(matrix.feature_matrix(*parts, self._store.domain), PATCH)

    def _reindex(self, cards: DataFrame, updates: DataFrame) -> None:
        """Upsert the cards' index rows and adjust merchant popularity for their new favourites."""
        previous_index = self._before.read("index", self._buckets)
        index = previous_index.join(cards, "card_id", "left_anti").unionByName(updates)
        self._after.write("index", index, "card_id", self._buckets)

        decrements = _filter_by_cards(previous_index, cards).select(
            MERCHANT_KEY, lit(-1).alias(POPULARITY_COLUMN)
        )
        deltas = cut_lineage(
            _sum_popularity_deltas(
                decrements.union(
                    updates.select(MERCHANT_KEY, lit(1).alias(POPULARITY_COLUMN))
                )
            )
        )
        buckets = self._before.buckets_of(deltas, MERCHANT_KEY)
        popularity = _sum_popularity_deltas(
            self._before.read("fans", buckets).union(deltas)
        )
        self._after.write("fans", popularity, MERCHANT_KEY, buckets)

    def _write_whole(self, origin: int | None) -> None:
        """Compact patches into a full matrix, recomputing date features if the origin changed."""
        state = self._after
        latest = _get_latest_rows(
            self._store, self._commits, state.read("index")[["card_id", "serial"]]
        )
        if origin != self._origin:
            purchases, partials = self._given(None)
            all_partials = partials.merged(
                Partials.of(union_all([purchases, state.read("late")]))
            )
            date_features = dates.date_features(
                all_partials.weighed(), lit(origin).cast("long")
            )
            transaction_features = latest.select(
                "card_id", *matrix.TRANSACTION_FAMILIES, *matrix.FAVOURITE_FEATURES
            )
            parts = (
                state.read("cards"),
                transaction_features.dropDuplicates(["card_id"]),
                date_features,
            )
            latest = matrix.feature_matrix(*parts, self._store.domain)
        self._commit.write(latest, WHOLE)


def _get_patch_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits with patches written after the latest full matrix."""
    recent = takewhile(lambda commit: WHOLE not in commit.tables, commits)
    return [commit for commit in recent if PATCH in commit.tables]


def _get_latest_rows(
    store: FeatureStore, commits: list[Commit], index: DataFrame
) -> DataFrame:
    """Return each card's latest row, located by its index ``serial``, with the index's values."""
    base_commit = next((commit for commit in commits if WHOLE in commit.tables), None)
    base_serial, base = (
        (base_commit.serial, base_commit.read(WHOLE))
        if base_commit
        else (0, store.matrix())
    )
    layers = {base_serial: base} | {
        commit.serial: commit.read(PATCH) for commit in _get_patch_commits(commits)
    }
    versions = union_all(
        layer.withColumn("layer", lit(serial)) for serial, layer in layers.items()
    )
    versions = repartition_for_join(versions, ["card_id"], versions.count())
    value_columns = index.drop("card_id", "serial").columns
    latest = join_on_card(versions.drop(*value_columns), index).filter(
        f"layer = greatest(serial, {base_serial})"
    )
    return latest.select(*dict.fromkeys([*base.columns, *value_columns]))


def _filter_by_cards(df: DataFrame, cards: DataFrame) -> DataFrame:
    return df.join(cards, "card_id", "left_semi")


def _validate_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines).filter(f"NOT {IS_SKIPPED}")
    return parsed.withColumn("reason", expr(REJECTION_REASON)).drop("raw_line")


def _to_purchase_log(lines: DataFrame, serial: int) -> DataFrame:
    segment = expr(f"IF(month_lag <= 0, '{HISTORY}', '{NEW}')")
    log = decode_transactions(
        lines.filter("reason IS NULL").withColumn("segment", segment)
    )
    return log.select(*LINE_KEY, *LOG_COLUMNS, lit(serial).alias("serial"))


def _build_card_index(
    merchants: DataFrame, late_purchases: DataFrame, serial: int
) -> DataFrame:
    """Build each card's index row: favourite merchant, ``late_purchases`` and commit serial."""
    favourites = merchants.filter("card_id IS NOT NULL").select("card_id", MERCHANT_KEY)
    counts = aggregate(late_purchases, ["card_id"], {"late_purchases": "count(*)"})
    return join_on_card(favourites, counts).withColumn("serial", lit(serial))


def _clear_popularity(df: DataFrame) -> DataFrame:
    return df.withColumn(POPULARITY_COLUMN, lit(None).cast("long"))


def _sum_popularity_deltas(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts, [MERCHANT_KEY], {POPULARITY_COLUMN: f"sum({POPULARITY_COLUMN})"}
    ).filter(f"{POPULARITY_COLUMN} != 0")


def _min_history_timestamp(sums: DataFrame) -> int | None:
    return sums.filter(in_segment(HISTORY)).selectExpr("min(first)").first()[0]
