"""Input tables in a data directory and the combined views used by jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardsignal.functions.purchases import HISTORY
from cardsignal.operators.prepare import (
    with_segment,
    clean_predictions,
    decode_transactions,
    normalize_cards,
    union_cards,
    union_segments,
)
from cardsignal.schemas import (
    TABLE_ALIASES,
    CARD_TABLES,
    PURCHASE_TABLES,
    RUN_TABLES,
    TABLE_SCHEMAS,
    to_ddl,
)
from cardsignal.sources.csv_files import read_csv
from cardsignal.sources.files import Files
from cardsignal.sources.predictions import PredictionStore
from cardsignal.sources.workspace import Workspace


@dataclass
class Tables:
    """Reader for tables stored as ``<name>.parquet`` or ``<name>.csv`` files or directories.

    If ``runs_in`` is set, run tables are read from that workspace instead of ``folder``. A
    filename ``prefix`` selects a different dataset in the same directory.
    """

    spark: SparkSession
    folder: str
    runs_in: str | None = None
    prefix: str = ""
    _versions: dict[str, str] = field(default_factory=dict, init=False, repr=False)

    def path(self, name: str) -> str:
        """Resolve a table's path, preferring Parquet if both formats exist."""
        stems = [self.prefix + name, self.prefix + TABLE_ALIASES.get(name, name)]
        paths = [
            f"{self.folder}/{stem}.{ext}"
            for stem in stems
            for ext in ("parquet", "csv")
        ]
        return next(filter(self._files.exists, paths), paths[0])

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        if self.runs_in and name in RUN_TABLES:
            return PredictionStore(Workspace(self.spark, self.runs_in)).table(name)
        path = self.path(name)
        if path.endswith(".csv"):
            return read_csv(self.spark, path, TABLE_SCHEMAS[name])
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)

    def version(self, names: Sequence[str]) -> str:
        """Fingerprint the tables' files without reading any rows. Results are cached per table."""
        for name in names:
            if name not in self._versions:
                self._versions[name] = self._files.fingerprint(self.path(name))
        return " ".join(self._versions[name] for name in names)

    def is_folder(self, name: str) -> bool:
        """Return whether the table is a directory and can therefore receive new files."""
        return self._files.is_folder(self.path(name))

    @cached_property
    def raw_log(self) -> DataFrame:
        """The union of both raw transaction tables, tagged by ``segment``."""
        return union_segments(*map(self.read, PURCHASE_TABLES))

    @cached_property
    def log(self) -> DataFrame:
        """Decoded transactions: ``raw_log`` with ``cents`` added and missing merchants filled."""
        return decode_transactions(self.raw_log)

    @cached_property
    def history(self) -> DataFrame:
        """The history segment of ``log``, read from ``historical_transactions`` only."""
        return decode_transactions(
            with_segment(self.read("historical_transactions"), HISTORY)
        )

    @cached_property
    def cards(self) -> DataFrame:
        """Train and test cards, tagged by ``is_train``, with activation dates and labels."""
        return union_cards(*map(self.read, CARD_TABLES))

    @cached_property
    def train(self) -> DataFrame:
        """The training split of ``cards``, read from ``train_cards`` only."""
        return normalize_cards(self.read("train_cards"), is_train=True)

    @cached_property
    def train_predictions(self) -> DataFrame:
        """Out-of-fold predictions from previous runs, including any duplicate rows."""
        return clean_predictions(self.read("oof_predictions"), is_train=True)

    @cached_property
    def test_predictions(self) -> DataFrame:
        """Test predictions from previous runs, including any duplicate rows."""
        return clean_predictions(self.read("test_predictions"), is_train=False)

    @cached_property
    def predictions(self) -> DataFrame:
        """The union of out-of-fold and test predictions."""
        return self.train_predictions.unionByName(self.test_predictions)

    @cached_property
    def _files(self) -> Files:
        return Files(self.spark, self.folder)
