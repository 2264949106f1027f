"""Strict line-by-line parsing of delivered transaction files.

Spark's CSV reader tolerates stray quotes, padded numbers, ``Infinity`` and other malformed input.
Any invalid line must be quarantined, so lines are split and validated here with built-in string
functions, in a single map stage.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx

from cardsignal.functions.conditional import to_select_exprs, only_if
from cardsignal.functions.numbers import finite_or_null
from cardsignal.operators.joins import join_lookup
from cardsignal.operators.wide import aggregate
from cardsignal.schemas import OPTIONAL_TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from cardsignal.sources.workspace import Commit, Entry, read_commits

HEADER = ",".join(TRANSACTION_SCHEMA)

# Manifest table that records the files merged by a commit.
FILES_TABLE = "files"

IS_SKIPPED = "status = 'skipped'"
IS_ACCEPTED = "status = 'accepted'"
IS_REJECTED = "status = 'rejected'"

# One quoted or unquoted field. Possessive quantifiers keep matching linear in the line length.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Required format for each type. The subsequent cast validates numeric ranges and calendar dates.
TYPE_PATTERNS = {
    "int": r"-?\d++",
    "bigint": r"-?\d++",
    "double": r"[-+]?(\d++\.?\d*+|\.\d++)([eE][-+]?\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding ``status``, ``reason`` and the 14 typed columns.

    The status is ``skipped`` for empty lines and headers, ``accepted`` for lines that match the
    schema and ``rejected`` for the rest. Only accepted lines have values, and only rejected lines
    have a reason, which is their first validation error. Supports batch and streaming DataFrames.
    """
    input_columns = lines.columns
    is_skipped = f"coalesce(raw_line, '') IN ('', '{HEADER}')"
    raw_fields = {
        name: f"get(fields, {position})"
        for position, name in enumerate(TRANSACTION_SCHEMA)
    }
    typed_fields = {
        name: _cast_field(raw_fields[name], dtype)
        for name, dtype in TRANSACTION_SCHEMA.items()
    }
    output_exprs = {
        "status": f"IF({is_skipped}, 'skipped', IF(fault IS NULL, 'accepted', 'rejected'))",
        "reason": only_if(f"NOT {is_skipped}", "fault"),
        **{name: only_if("fault IS NULL", name) for name in TRANSACTION_SCHEMA},
    }
    return (
        lines.selectExpr(*input_columns, f"{_split('raw_line')} AS fields")
        .selectExpr(*input_columns, "fields", *to_select_exprs(typed_fields))
        .selectExpr(
            *input_columns,
            *TRANSACTION_SCHEMA,
            f"explode(array({_first_validation_error(raw_fields)})) AS fault",
        )
        .selectExpr(*input_columns, *to_select_exprs(output_exprs))
    )


def select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed purchases, with their source metadata columns."""
    return parsed_df.filter(IS_ACCEPTED).drop("raw_line", "status", "reason")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    return parsed_df.filter(IS_REJECTED).drop("status", *TRANSACTION_SCHEMA)


def compute_batch_cutoffs(lines: DataFrame, num_batches: int) -> list[datetime | None]:
    """Return delivery-time cutoffs for roughly equal batches; the last is ``None`` (unbounded)."""
    quantiles = lit([batch / num_batches for batch in range(1, num_batches + 1)])
    (cutoffs,) = lines.select(percentile_approx("delivered_at", quantiles)).first()
    return [*(cutoffs or [])[:-1], None]


def claim_files(
    lines: DataFrame, entry: Entry, commit: Commit, cutoff: datetime | None = None
) -> DataFrame:
    """Record the files not yet merged into ``entry`` in the open commit and return their lines.

    Files whose delivery began after ``cutoff`` are deferred to a later merge.
    """
    is_due = f"min(delivered_at) <= TIMESTAMP_NTZ '{cutoff}'" if cutoff else "true"
    manifest_df = aggregate(
        lines, ["file_name"], {"lines": "count(*)", "taken": is_due}
    )
    if merge_commits := [
        previous for previous in entry.commits() if FILES_TABLE in previous.tables
    ]:
        merged_files = (
            read_commits(merge_commits, FILES_TABLE)
            .filter("taken")
            .selectExpr("file_name", "taken AS done")
        )
        manifest_df = manifest_df.join(merged_files, "file_name", "left").selectExpr(
            "file_name", "lines", "taken AND done IS NULL AS taken"
        )
    commit.write(manifest_df, FILES_TABLE)
    flagged_lines = join_lookup(
        lines, commit.read(FILES_TABLE), ["file_name"], weight="lines"
    )
    return flagged_lines.filter("taken").select(*lines.columns)


def _split(line: str) -> str:
    """Build SQL that splits a line into unquoted fields, or null for a stray or unclosed quote."""
    tokens = f"regexp_extract_all(concat({line}, ','), r'({FIELD_PATTERN}),', 1)"
    unquoted = """replace(substr(token, 2, length(token) - 2), '""', '"')"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z'
            THEN transform({tokens}, token -> IF(startswith(token, '"'), {unquoted}, token))
        END"""


def _cast_field(raw_field: str, dtype: str) -> str:
    """Build SQL that casts a field to ``dtype``, returning null if it is empty or invalid."""
    if dtype == "string":
        return only_if(f"{raw_field} != ''", raw_field)
    cast_expr = f"try_cast({raw_field} AS {dtype})"
    matches_format = rf"{raw_field} RLIKE r'\A{TYPE_PATTERNS[dtype]}\z'"
    return only_if(
        matches_format, finite_or_null(cast_expr) if dtype == "double" else cast_expr
    )


def _first_validation_error(raw_fields: dict[str, str]) -> str:
    """Build SQL that returns a line's first validation error, or null if it is valid.

    The caller wraps it in a one-element ``explode`` to block predicate pushdown. Otherwise a later
    status filter would be pushed below the split, where every check would split the line again.
    """
    errors_by_condition = {
        "fields IS NULL": "stray or unclosed quote",
        f"size(fields) < {len(TRANSACTION_SCHEMA)}": "too few fields",
        f"size(fields) > {len(TRANSACTION_SCHEMA)}": "too many fields",
    }
    for name, raw_field in raw_fields.items():
        if name not in OPTIONAL_TRANSACTION_COLUMNS:
            errors_by_condition[f"{raw_field} = ''"] = f"missing {name}"
        if TRANSACTION_SCHEMA[name] != "string":
            errors_by_condition[f"{name} IS NULL AND {raw_field} != ''"] = (
                f"invalid {name}"
            )
    when_clauses = [
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in errors_by_condition.items()
    ]
    return f"CASE {' '.join(when_clauses)} END"
