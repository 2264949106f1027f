"""Jobs that compute purchase timing features."""

from pyspark.sql import DataFrame, SparkSession

from cardsignal.features import dates
from cardsignal.features.cards import first_activation
from cardsignal.features.gaps import GAP_STATISTICS, gap_statistics
from cardsignal.features.partials import as_single_row_partials
from cardsignal.functions.conditional import only_if
from cardsignal.functions.purchases import HISTORY, in_segment
from cardsignal.operators.wide import aggregate, project
from cardsignal.sources.tables import Tables


def activity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's first and last purchase timestamps and its history cutoff date."""
    return dates.activity_bounds(as_single_row_partials(Tables(spark, data_dir).log))


def date_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days between first purchases, last purchases and cutoff for each card with history."""
    return dates.date_spans(as_single_row_partials(Tables(spark, data_dir).log)).drop(
        "cutoff_date"
    )


def day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise gaps between consecutive purchases in whole days, per card and segment."""
    return _gaps(spark, data_dir, "day")


def hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise gaps between consecutive purchases in hours modulo 24, per card and segment."""
    return _gaps(spark, data_dir, "hour")


def total_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise gaps between consecutive purchases in whole hours, per card and segment."""
    return _gaps(spark, data_dir, "total_hour")


def active_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise gaps between distinct active days, per card and segment."""
    return _gaps(spark, data_dir, "active")


def global_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the global reference dates and lag range used to compute features."""
    tables = Tables(spark, data_dir)
    agg_exprs = {
        "earliest_history_purchase": f"min({only_if(in_segment(HISTORY), 'purchase_date')})",
        "min_lag": "min(month_lag)",
        "max_lag": "max(month_lag)",
    }
    earliest_activation = first_activation(tables.cards).alias("earliest_activation")
    return aggregate(tables.log, [], agg_exprs).select(earliest_activation, *agg_exprs)


def _gaps(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    stats_df = gap_statistics(
        as_single_row_partials(Tables(spark, data_dir).log), [kind]
    )
    columns = ["gaps", *(f"gap_{statistic}" for statistic in GAP_STATISTICS)]
    return project(
        stats_df, ["card_id", "segment"], {name: f"{kind}_{name}" for name in columns}
    )
