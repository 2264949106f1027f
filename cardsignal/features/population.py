"""Dataset-level statistics, persisted to compute features for new cards at inference time."""

from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsignal.features import matrix
from cardsignal.features.cards import (
    OUTLIER_RATE_COLUMNS,
    outlier_rate_table,
    with_rate_arrays,
)
from cardsignal.features.domain import Domain
from cardsignal.features.merchants import compute_merchant_popularity
from cardsignal.features.store import FeatureStore
from cardsignal.operators.joins import join_lookup
from cardsignal.operators.prepare import normalize_cards
from cardsignal.operators.wide import aggregate, project
from cardsignal.schemas import ATTRIBUTES
from cardsignal.session import map_concurrently, cut_lineage
from cardsignal.sources.files import Files
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Commit


@dataclass(frozen=True)
class Population:
    """The two date origins, card counts and outlier rates by attribute, and merchant popularity."""

    origins: DataFrame
    triples: DataFrame
    rates: DataFrame
    fans: DataFrame

    @classmethod
    def of(cls, store: FeatureStore, shift: int) -> "Population":
        """Compute the statistics used by the store's feature matrix for a shift."""
        cards = store.encoded_cards()
        origin = lit(store.census().origins([shift])[shift]).cast("long")
        first_activation = aggregate(
            cards, [], {"first_activation": "min(activation_date)"}
        )
        return cls(
            origins=first_activation.withColumn("origin", origin),
            triples=aggregate(cards, ATTRIBUTES, {"triple_cards": "count(*)"}),
            rates=outlier_rate_table(cards),
            fans=compute_merchant_popularity(
                store.description(shift).merchants.select("favourite_merchant")
            ),
        )

    @classmethod
    def load(cls, commit: Commit) -> "Population":
        """Load the statistics written by ``save``."""
        return cls(*(commit.read(field.name) for field in fields(cls)))

    def save(self, commit: Commit) -> None:
        """Write the four tables to an open commit."""
        names = [field.name for field in fields(self)]
        map_concurrently(
            commit.spark, lambda name: commit.write(getattr(self, name), name), names
        )

    def encode(self, cards: DataFrame) -> DataFrame:
        """Encode new cards like ``encode_cards``. Unseen attribute triples or values yield null."""
        with_counts = join_lookup(
            cards, self.triples, ATTRIBUTES, weight="triple_cards"
        )
        rates = {name: f"{name}[0]" for name in OUTLIER_RATE_COLUMNS}
        encoded = project(
            with_rate_arrays(with_counts, self.rates), with_counts.columns, rates
        )
        first_activation = self.origins.select("first_activation").scalar()
        return encoded.withColumn("first_activation", first_activation)


def build_inference_matrices(
    tables: Tables, populations: Mapping[int, Population], domain: Domain
) -> dict[int, DataFrame]:
    """Build one feature matrix per shift for the test cards of another dataset.

    Features depend only on a card's own purchases and the shift's population statistics, so no card
    affects another's row. All shifts share one query plan.
    """
    spark, shifts = tables.spark, sorted(populations)
    timestamps = map_concurrently(
        spark, lambda shift: populations[shift].origins.first().origin, shifts
    )
    origins = dict(zip(shifts, timestamps, strict=True))
    cards = normalize_cards(tables.read("test_cards"), is_train=False)

    with Files.scratch_folder(spark) as temp_dir:
        store = FeatureStore(
            spark, tables.folder, temp_dir, domain=domain, prefix=tables.prefix
        )

        def build_matrix(shift: int) -> DataFrame:
            population = populations[shift]
            features = store.description(shift, origins)
            parts = (
                population.encode(cards),
                features.transaction_features(population.fans),
                features.dates,
            )
            return cut_lineage(matrix.feature_matrix(*parts, domain))

        return dict(
            zip(shifts, map_concurrently(spark, build_matrix, shifts), strict=True)
        )
