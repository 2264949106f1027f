"""Store predictions from training runs and export them as submission files."""

import re
import secrets
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cardsignal.operators.small import collect_small, create_small_df
from cardsignal.operators.wide import union_all
from cardsignal.schemas import TABLE_SCHEMAS, to_ddl
from cardsignal.sources.files import Files
from cardsignal.sources.workspace import MAIN_TABLE, Commit, Entry, Workspace

RUN_SCHEMA = "run_id bigint, task string, model string, dataset string, shift int, saved_at timestamp_ntz"
PREDICTION_SCHEMA = (
    "run_id bigint, is_train boolean, card_id string, fold int, prediction double"
)


@dataclass(frozen=True)
class Run:
    """Metadata for a training run. ``settings`` and ``data_version`` are empty if unknown."""

    run_id: int
    task: str
    model: str
    dataset: str
    shift: int
    saved_at: datetime
    settings: str = ""
    data_version: str = ""

    @classmethod
    def now(cls, **fields: str | int) -> "Run":
        """Create a run with a random ID and the current UTC timestamp."""
        saved_at = datetime.now(UTC).replace(tzinfo=None)
        return cls(run_id=secrets.randbits(63), saved_at=saved_at, **fields)

    @property
    def tags(self) -> tuple[str, str, str, int]:
        """The run's logical key. A newer run with the same tags supersedes this one."""
        return self.task, self.model, self.dataset, self.shift

    @property
    def label(self) -> str:
        """The tags as a sanitized, readable directory name. The manifest has the exact values."""
        return re.sub(r"[^\w.-]", "_", ".".join(map(str, self.tags)), flags=re.ASCII)[
            :200
        ]


def collect_runs(catalog_df: DataFrame) -> list[Run]:
    """Collect a run catalog to the driver, sorted by ascending run ID."""
    runs_df = catalog_df.select(
        "run_id", "task", "model", "dataset", "shift", "saved_at"
    )
    return [Run(*row) for row in collect_small(runs_df, ["run_id"])]


def get_latest_runs(runs: Sequence[Run]) -> list[Run]:
    """Return the latest run for each set of tags, breaking ties by highest run ID."""
    sorted_runs = sorted(runs, key=lambda run: (run.saved_at, run.run_id))
    return list({run.tags: run for run in sorted_runs}.values())


def filter_by_runs(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Filter to the given runs. Unlike a join on these few keys, this allows predicate pushdown."""
    return df.filter(col("run_id").isin([run.run_id for run in runs]))


class PredictionStore:
    """Storage for out-of-fold and test predictions, partitioned by tags and run ID."""

    def __init__(self, workspace: Workspace):
        self._spark = workspace.spark
        self._entry = workspace.entry("predictions")
        self._choice = workspace.entry("stacked_runs")

    def save(
        self, runs: Sequence[Run], predictions_df: DataFrame, **logs: DataFrame
    ) -> None:
        """Upsert the runs by ID in a single pass, leaving other stored runs unchanged.

        Runs without predictions and predictions for unlisted runs are skipped. ``logs`` may
        include the runs' ``validation_curves`` and ``fold_importances``.
        """
        labels = [(run.run_id, run.label) for run in runs]
        labels_df = create_small_df(self._spark, labels, "run_id bigint, tags string")
        with self._entry.commit() as commit:
            commit.write(
                predictions_df.join(broadcast(labels_df), "run_id"),
                partition_by=["tags", "run_id"],
            )
            for name, log_df in logs.items():
                commit.write(log_df, name)
            fs = Files(self._spark, commit.folder)
            commit.notes["runs"] = [
                asdict(run) | {"saved_at": run.saved_at.isoformat()}
                for run in runs
                if fs.exists(f"{commit.path()}/tags={run.label}/run_id={run.run_id}")
            ]

    def choose_for_stack(self, runs: Sequence[Run]) -> None:
        """Mark these runs as ``in_stack``, overriding the default of ``latest_runs``."""
        with self._choice.commit() as commit:
            commit.notes["run_ids"] = [run.run_id for run in runs]

    def latest_runs(self) -> list[Run]:
        """Return the latest stored run for each set of tags."""
        return get_latest_runs([run for run, _ in self._locations().values()])

    def table(self, name: str) -> DataFrame:
        """Build one of the ``RUN_TABLES`` from all stored runs, using its input schema."""
        runs = [run for run, _ in self._locations().values()]
        columns = TABLE_SCHEMAS[name]
        if name == "model_runs":
            selection = self._choice.latest()
            selected_ids = (
                selection.notes["run_ids"]
                if selection
                else [run.run_id for run in get_latest_runs(runs)]
            )
            rows = [
                (run.run_id, *run.tags, run.saved_at, run.run_id in selected_ids)
                for run in runs
            ]
            return create_small_df(self._spark, rows, to_ddl(columns))
        if name.endswith("predictions"):
            split_filter = "is_train" if name == "oof_predictions" else "NOT is_train"
            return self.read(runs).filter(split_filter).select(*columns)
        return union_all(
            [
                create_small_df(self._spark, [], to_ddl(columns)),
                *self._parts(runs, name),
            ]
        )

    def read(self, runs: Sequence[Run]) -> DataFrame:
        """Read the given runs' predictions with their tags. Other runs' partitions are pruned."""
        dfs = [df.drop("tags") for df in self._parts(runs, MAIN_TABLE)]
        predictions_df = union_all(
            [create_small_df(self._spark, [], PREDICTION_SCHEMA), *dfs]
        )
        catalog = [(run.run_id, *run.tags, run.saved_at) for run in runs]
        return predictions_df.join(
            broadcast(create_small_df(self._spark, catalog, RUN_SCHEMA)), "run_id"
        )

    def _parts(self, runs: Sequence[Run], table: str) -> list[DataFrame]:
        """Read ``table`` for the given runs, returning one DataFrame per matching commit."""
        locations = self._locations()
        runs_by_commit: dict[str, tuple[Commit, list[Run]]] = {}
        for run in runs:
            commit = locations[run.run_id][1]
            if table in commit.tables:
                runs_by_commit.setdefault(commit.folder, (commit, []))[1].append(run)
        return [
            filter_by_runs(commit.read(table), commit_runs)
            for commit, commit_runs in runs_by_commit.values()
        ]

    def _locations(self) -> dict[int, tuple[Run, Commit]]:
        """Map each stored run ID to its run and the latest commit that contains it."""
        locations = {}
        for commit in self._entry.commits():
            for fields in commit.notes["runs"]:
                run = Run(
                    **fields | {"saved_at": datetime.fromisoformat(fields["saved_at"])}
                )
                locations.setdefault(run.run_id, (run, commit))
        return locations


def write_submission(
    entry: Entry, template_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Export ``card_id,target`` for every template card as CSV, and return it as read back.

    ``predictions`` has at most one row per card. A card that it lacks gets an empty target.
    """
    submission_df = template_df.select("card_id").join(
        predictions_df, "card_id", "left"
    )
    return entry.export(submission_df.selectExpr("card_id", "prediction AS target"))
