"""Wide aggregations and projections, defined as mappings of column name to SQL expression."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsignal.functions.conditional import to_select_exprs


@dataclass(frozen=True)
class Summary:
    """A specification of output columns derived from fixed-size aggregates per group.

    ``totals`` holds the aggregate expressions and ``columns`` the projections over them.
    """

    totals: Mapping[str, str]
    columns: Mapping[str, str]

    @classmethod
    def of(cls, parts: Iterable["Summary"]) -> "Summary":
        """Merge summaries so they run in a single pass and share aggregates of the same name."""
        totals, columns = {}, {}
        for summary in parts:
            totals |= summary.totals
            columns |= summary.columns
        return cls(totals, columns)


def aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, to_select_exprs(agg_exprs)))


def aggregate_across_shifts(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Run ``aggregate`` with shifts pivoted into columns, so a key's shifts shuffle as one row.

    Snapshots share most of their purchases, so grouping by a high-cardinality key would otherwise
    shuffle nearly the same rows once per shift. Each expression must be a single aggregate call.
    Multi-snapshot tables list their shifts in the metadata of the ``shift`` column.
    """
    shifts = df.schema["shift"].metadata.get("shifts", []) if "shift" in keys else []
    if len(shifts) < 2:
        return aggregate(df, keys, agg_exprs)
    group_keys = [key for key in keys if key != "shift"]
    base_aggs = {"_rows": "count(*)", **agg_exprs}
    pivot_aggs, stack_args = {}, []
    for index, shift in enumerate(shifts):
        shift_filter = f"FILTER (WHERE shift = {shift})"
        shift_aggs = {
            f"{name}_{index}": f"{expr} {shift_filter}"
            for name, expr in base_aggs.items()
        }
        pivot_aggs |= shift_aggs
        stack_args += [str(shift), *shift_aggs]
    stack_expr = f"stack({len(shifts)}, {', '.join(stack_args)}) AS (shift, {', '.join(base_aggs)})"
    per_shift = aggregate(df, group_keys, pivot_aggs).selectExpr(
        *group_keys, stack_expr
    )
    return per_shift.filter("_rows > 0").drop("_rows")


def project(
    df: DataFrame, passthrough_columns: Sequence[str], column_exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``passthrough_columns``, followed by the named expressions."""
    return df.selectExpr(*passthrough_columns, *to_select_exprs(column_exprs))


def summarize(df: DataFrame, keys: Sequence[str], summary: Summary) -> DataFrame:
    """Compute the summary's columns per key. Hot keys are pre-aggregated before the shuffle."""
    return project(aggregate(df, keys, summary.totals), keys, summary.columns)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum ``purchases`` into ``count`` per key and value of each column.

    Each output row populates only one of ``columns``. This emulates grouping sets while letting
    Spark reuse an existing partitioning by the keys.
    """
    stack_args = [
        name if name == group_column else "NULL"
        for group_column in columns
        for name in columns
    ]
    stack_expr = (
        f"stack({len(columns)}, {', '.join(stack_args)}) AS ({', '.join(columns)})"
    )
    stacked = df.selectExpr(*keys, "purchases", stack_expr)
    return aggregate_across_shifts(
        stacked, [*keys, *columns], {"count": "sum(purchases)"}
    )
