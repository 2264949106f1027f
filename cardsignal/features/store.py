"""Feature store that computes features and folds once and serves them from the workspace."""

import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from functools import cached_property
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cardsignal.features import matrix
from cardsignal.features.card_totals import card_totals
from cardsignal.features.cards import outlier_rate_table
from cardsignal.features.census import Census, profile_log
from cardsignal.features.domain import DEFAULT_DOMAIN, Domain
from cardsignal.features.matrix import Description
from cardsignal.features.merchants import DIVERSITY_COLUMNS
from cardsignal.features.partials import (
    Partials,
    partial_sums,
    partial_tallies,
    profile_skew,
)
from cardsignal.functions.money import cents_to_decimal
from cardsignal.operators.folds import (
    FOLD_COUNT,
    FOLD_SEED,
    assign_stratified_folds,
    with_folds,
)
from cardsignal.operators.joins import repartition_for_join, estimate_wide_partitions
from cardsignal.operators.prepare import split_train_test
from cardsignal.operators.snapshots import (
    select_earlier_new_segments,
    find_new_merchant_purchases,
    build_timeline,
)
from cardsignal.operators.wide import aggregate, union_all
from cardsignal.schemas import CARD_TABLES, CATEGORY_COLUMNS, PURCHASE_TABLES
from cardsignal.session import (
    Result,
    batches_by_rows,
    map_concurrently,
    run_concurrently,
)
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import BucketSpec, Entry, Workspace

MODEL_TABLES = (*PURCHASE_TABLES, *CARD_TABLES)

# Purchase log columns used to compute features.
LOG_COLUMNS = (
    "card_id",
    "segment",
    "month_lag",
    "purchase_date",
    "cents",
    "authorized_flag",
    "installments",
    *CATEGORY_COLUMNS,
    *DIVERSITY_COLUMNS.values(),
)


class FeatureSets(NamedTuple):
    """Train and test sets with the same packed columns, plus the ordered feature names."""

    train: DataFrame
    test: DataFrame
    feature_names: tuple[str, ...]


class FeatureStore:
    """Builds and persists each stage from source data to feature matrix, keyed by its parameters.

    A fully stored stage is loaded without reading its input tables, so an interrupted job resumes
    where it stopped. A stage is rebuilt if its input files have changed, or once if ``recompute``
    is set. Passing the required ``shifts`` up front lets the missing ones share one query plan. The
    store is thread-safe.

    The ``domain`` determines the feature layout: ``usual`` for the default, ``discovered`` to infer
    it from the log, or a custom ``Domain``. A ``prefix`` selects another dataset in the directory,
    which needs its own workspace. If ``bucketed`` is set, large matrices are bucketed by card for
    ``matrix_for_join``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        workspace: str | None = None,
        recompute: bool = False,
        shifts: Sequence[int] = (),
        domain: str | Domain = "usual",
        prefix: str = "",
        bucketed: bool = False,
    ):
        self.spark = spark
        self.tables = Tables(spark, data_dir, prefix=prefix)
        self.workspace = Workspace(spark, workspace)
        self.recompute = recompute
        self._bucketed = bucketed
        self._backfills = bool(shifts)
        self._served: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}
        self.domain = (
            domain if isinstance(domain, Domain) else self._domain_named(domain)
        )
        self._missing = [
            shift for shift in sorted(set(shifts)) if not self._has_matrix(shift)
        ]

    @cached_property
    def data_version(self) -> str:
        """The combined version of all model input tables."""
        return self.tables.version(MODEL_TABLES)

    @property
    def feature_version(self) -> str:
        """A version string that changes when the input tables or the domain change."""
        return " ".join([self.data_version, *self.domain.parameters.values()])

    def stored(
        self,
        name: str,
        build: Callable[[], DataFrame],
        reads: Sequence[str] = MODEL_TABLES,
        partition_by: Sequence[str] = (),
        buckets: Callable[[], BucketSpec | None] = lambda: None,
        **parameters: Any,
    ) -> DataFrame:
        """Load a table by name and parameters, calling ``build`` only when needed.

        ``reads`` lists the input tables it depends on.
        """
        entry = self.workspace.entry(name, **parameters)
        options = {
            "recompute": self.recompute,
            "partition_by": partition_by,
            "buckets": buckets,
        }
        return self._once(
            entry.folder,
            lambda: entry.load_or_build(
                build, source=self.tables.version(reads), **options
            ),
        )

    def purchases(self) -> DataFrame:
        """Return the ``LOG_COLUMNS`` of the purchase log.

        They are materialized when backfilling explicit shifts, or to avoid reparsing CSV.
        Otherwise, reading the source Parquet files is cheaper than writing a copy.
        """
        has_csv = any(
            self.tables.path(name).endswith(".csv") for name in PURCHASE_TABLES
        )
        if not (self._backfills or has_csv):
            return self.tables.log.select(*LOG_COLUMNS)
        return self._of_log("purchases", lambda: self.tables.log.select(*LOG_COLUMNS))

    def census(self) -> Census:
        """Return the log's size, date origins and the skewed cards that are handled separately."""
        profile = self._of_log("census", lambda: profile_log(self.tables.log))
        return self._once("census", lambda: Census.of(profile))

    def new_purchases(self, shifts: Sequence[int]) -> DataFrame | None:
        """Run ``find_new_merchant_purchases`` for the negative shifts, if any, in a single scan."""
        if not (past_shifts := [shift for shift in shifts if shift < 0]):
            return None

        def build() -> DataFrame:
            log = self.tables.log.select(*LOG_COLUMNS)
            visits = self.purchases().withColumn("purchases", lit(1))
            return find_new_merchant_purchases(log, past_shifts, visits=visits)

        name = "new_merchant_purchases"
        return self.stored(
            name, build, PURCHASE_TABLES, ["shift"], shifts=_format_shifts(past_shifts)
        )

    def sums(self, apart: bool = False) -> DataFrame:
        """Return the log's ``partial_sums``, limited to skewed cards if ``apart`` is set."""
        return self._reduced("partial_sums", partial_sums, self.purchases, apart)

    def tallies(self, apart: bool = False) -> DataFrame:
        """Return the log's ``partial_tallies``, limited to skewed cards if ``apart`` is set."""
        return self._reduced("tallies", partial_tallies, self.purchases, apart)

    def partials(self, apart: bool = False) -> Partials:
        """Return both partial aggregates, limited to skewed cards if ``apart`` is set."""

        def build() -> Partials:
            weights, tallies = run_concurrently(
                self.spark,
                lambda: profile_skew(self.sums(apart)),
                lambda: self.tallies(apart),
            )
            return Partials(self.sums(apart), tallies, weights=weights)

        return self._once(f"partials {apart}", build)

    def partials_at(self, shifts: Sequence[int], apart: bool = False) -> Partials:
        """Return the ``partials`` for the given shifts."""
        base_partials, new_purchases = run_concurrently(
            self.spark, lambda: self.partials(apart), lambda: self.new_purchases(shifts)
        )
        shifted = replace(
            base_partials.apply(lambda df: build_timeline(df, None)), shifts=shifts
        )
        if new_purchases is None:
            return shifted
        reducers = {"replayed_sums": partial_sums, "shifted_tallies": partial_tallies}
        segments = select_earlier_new_segments(new_purchases)
        shifts_key = _format_shifts([n for n in shifts if n < 0])

        def get_partial(name: str) -> DataFrame:
            return self._reduced(
                name, reducers[name], lambda: segments, apart, shifts=shifts_key
            )

        return shifted.merged(
            Partials(*map_concurrently(self.spark, get_partial, reducers))
        )

    def description(
        self, shift: int = 0, origins: Mapping[int, int | None] | None = None
    ) -> Description:
        """Return the intermediate feature tables for all cards as of a shift.

        All missing shifts are materialized in one query plan. ``origins`` overrides which shifts
        are stored together, mapping each to a date origin to use instead of the log's own.
        """
        if shift > 0:
            raise ValueError(f"A shift is 0 or negative, not {shift}.")
        shifts = list(origins or (self._missing if shift in self._missing else [shift]))
        cache_key = f"description {shifts} {origins}"
        return self._once(cache_key, lambda: self._describe(shifts, origins)).at(shift)

    def history_totals(self, shift: int = 0) -> DataFrame:
        """Return each card's purchase count and total spend up to ``shift``."""

        def build() -> DataFrame:
            history = self.tables.history.filter(f"month_lag <= {shift}")
            aggregates = {
                "his_count": "count(*)",
                "his_amount_sum": cents_to_decimal("sum(cents)"),
            }
            return aggregate(history, ["card_id"], aggregates)

        return self.stored("history_totals", build, reads=PURCHASE_TABLES, shift=shift)

    def transaction_features(self, shift: int = 0) -> DataFrame:
        """Return the 224 spending, decline, category, instalment and merchant features."""
        return self.purchase_profiles(shift).drop("favourite_merchant")

    def purchase_profiles(self, shift: int = 0) -> DataFrame:
        """Return the ``transaction_features`` with each card's ``favourite_merchant``."""
        return self._part("transaction_features", shift)

    def date_features(self, shift: int = 0) -> DataFrame:
        """Return the cutoff date and the 36 purchase time features."""
        return self._part("date_features", shift)

    def encoded_cards(self) -> DataFrame:
        """Return the cards with their attribute encodings."""
        return self.stored(
            "encoded_cards",
            lambda: matrix.encode_cards(self.tables.cards),
            reads=CARD_TABLES,
        )

    def matrix(self, shift: int = 0, keep_parts: bool = False) -> DataFrame:
        """Return the full feature matrix, stored partitioned by ``is_train``.

        Stored transaction and date features are reused. Missing ones are derived row by row from
        the stored ``description``, and are persisted separately only if ``keep_parts`` is set.
        """

        def build() -> DataFrame:
            parts = run_concurrently(
                self.spark,
                self.encoded_cards,
                lambda: self._part("transaction_features", shift, keep_parts),
                lambda: self._part("date_features", shift, keep_parts),
            )
            return matrix.feature_matrix(*parts, self.domain)

        def get_bucket_spec() -> BucketSpec | None:
            """Use one bucket per partition of the upstream join to avoid another shuffle."""
            num_tasks = (
                estimate_wide_partitions(self.description(shift).merchants.count())
                if self._bucketed
                else 1
            )
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            return (
                BucketSpec(max(num_tasks, shuffle_partitions), "card_id")
                if num_tasks > 1
                else None
            )

        layout = {"partition_by": ["is_train"], "buckets": get_bucket_spec}
        return self.stored(
            "feature_matrix", build, **layout, shift=shift, **self.domain.parameters
        )

    @contextmanager
    def matrix_for_join(self, shift: int = 0) -> Iterator[DataFrame]:
        """Yield the ``matrix`` partitioned for a join on ``card_id`` with bounded task sizes.

        Use it only inside the ``with`` block. If the matrix is bucketed, only the other side of the
        join is shuffled.
        """
        df = self.matrix(shift)
        commit = self._matrix_entry(shift).latest()
        if commit and commit.has_buckets():
            with commit.read_buckets() as bucketed_df:
                yield bucketed_df
        else:
            yield repartition_for_join(df, ["card_id"], df.count())

    def feature_sets(self, shift: int = 0, finite: bool = False) -> FeatureSets:
        """Split the matrix into train and test sets; ``finite`` fills missing feature values."""
        df = self.matrix(shift, keep_parts=True)
        train, test = split_train_test(matrix.fill_missing(df) if finite else df)
        return FeatureSets(train, test, tuple(matrix.features(self.domain)))

    def folds(self, count: int = FOLD_COUNT, seed: int = FOLD_SEED) -> DataFrame:
        """Return the training cards' folds, stratified by outlier flag and shared by all models."""
        return self.stored(
            "folds",
            lambda: assign_stratified_folds(self.tables.train, "outlier", count, seed),
            reads=CARD_TABLES,
            count=count,
            seed=seed,
        )

    def fold_rates(self, count: int = FOLD_COUNT, seed: int = FOLD_SEED) -> DataFrame:
        """Return out-of-fold outlier rates by attribute."""

        def build() -> DataFrame:
            cards = with_folds(self.tables.cards, self.folds(count, seed))
            return outlier_rate_table(cards, range(count))

        return self.stored(
            "fold_rates", build, reads=CARD_TABLES, count=count, seed=seed
        )

    def _once(self, cache_key: str, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._served:
                self._served[cache_key] = compute()
            return self._served[cache_key]

    def _domain_named(self, name: str) -> Domain:
        """Resolve a name to the default domain, or to one inferred once from the log and stored."""
        if name == "usual":
            return DEFAULT_DOMAIN
        if name != "discovered":
            raise ValueError(
                f"Unknown domain {name!r}; choose 'usual' or 'discovered'."
            )
        entry = self.workspace.entry("domain")
        source_version = self.tables.version(PURCHASE_TABLES)
        if self.recompute or not (commit := entry.holds(source_version)):
            with entry.commit(source=source_version) as commit:
                commit.notes["domain"] = asdict(Domain.discover(self.sums()))
        return Domain.from_notes(commit.notes["domain"])

    def _matrix_entry(self, shift: int) -> Entry:
        return self.workspace.entry(
            "feature_matrix", shift=shift, **self.domain.parameters
        )

    def _has_matrix(self, shift: int) -> bool:
        return (
            not self.recompute
            and self._matrix_entry(shift).holds(self.data_version) is not None
        )

    def _part(self, name: str, shift: int, persist: bool = True) -> DataFrame:
        """Load stored transaction or date features, or compute and optionally persist them."""
        is_date_features = name == "date_features"
        parameters = {
            "shifts": shift,
            **({} if is_date_features else self.domain.parameters),
        }

        def build() -> DataFrame:
            features = self.description(shift)
            return (
                features.dates if is_date_features else features.transaction_features()
            )

        source_version = self.tables.version(PURCHASE_TABLES)
        if persist or self.workspace.entry(name, **parameters).holds(source_version):
            return self._of_log(name, build, **parameters).drop("shift")
        return build()

    def _describe(
        self, shifts: Sequence[int], origins: Mapping[int, int | None] | None
    ) -> Description:
        """Aggregate each regular card within one task, and skewed cards across all tasks."""
        log_stats, new_purchases = run_concurrently(
            self.spark, self.census, lambda: self.new_purchases(shifts)
        )
        origins = origins or log_stats.origins(shifts)
        digest = zlib.crc32(str(list(origins.values())).encode())
        parameters = {
            "shifts": _format_shifts(shifts),
            "origins": f"{digest:08x}",
            **self.domain.parameters,
        }

        def build_totals() -> DataFrame:
            timeline = build_timeline(self.purchases(), new_purchases).filter(
                ~log_stats.is_apart
            )
            return card_totals(timeline, origins, self.domain, log_stats.purchases)

        def build_regular_features() -> Description:
            with batches_by_rows(self.spark):
                totals = self._of_log("card_totals", build_totals, **parameters)
            return Description.of_totals(totals, self.domain)

        def build_skewed_features() -> Description:
            origin_cases = [
                when(col("shift") == n, lit(origins[n]).cast("long")) for n in shifts
            ]
            partials = self.partials_at(shifts, apart=True)
            parts = Description.of_partials(
                partials, self.domain, coalesce(*origin_cases)
            )._asdict()

            def persist_part(name: str) -> DataFrame:
                return self._of_log(f"{name}_apart", lambda: parts[name], **parameters)

            return Description(*map_concurrently(self.spark, persist_part, parts))

        results = run_concurrently(
            self.spark,
            build_regular_features,
            *([build_skewed_features] if log_stats.apart else []),
        )
        return Description(*map(union_all, zip(*results))).dealt(len(shifts))

    def _reduced(
        self,
        name: str,
        reducer: Callable[[DataFrame], DataFrame],
        load_log: Callable[[], DataFrame],
        apart: bool,
        **parameters: Any,
    ) -> DataFrame:
        def build() -> DataFrame:
            return reducer(
                load_log().filter(self.census().is_apart) if apart else load_log()
            )

        return self._of_log(f"{name}_apart" if apart else name, build, **parameters)

    def _of_log(
        self, name: str, build: Callable[[], DataFrame], **parameters: Any
    ) -> DataFrame:
        return self.stored(name, build, PURCHASE_TABLES, **parameters)


def _format_shifts(shifts: Sequence[int]) -> str:
    return "_".join(map(str, shifts))
