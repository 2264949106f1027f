"""Define the month lags and category values for which feature columns are generated.

``DEFAULT_DOMAIN`` produces the same 281 features for every dataset. For a transaction log with
other lags or codes, the domain can be inferred instead. Models store their training domain so that
later data has the same schema; out-of-domain rows get no column, but still count in all totals.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256

from pyspark.sql import DataFrame

from cardsignal.functions.purchases import HISTORY_LAGS, NEW_LAGS, UNKNOWN_CATEGORY
from cardsignal.schemas import CATEGORY_COLUMNS

# Each lag or value adds up to five features. Above this limit, fail rather than truncate.
MAX_MEMBERS = 1_000

DomainValue = str | float | None


@dataclass(frozen=True)
class Domain:
    """Month lags and values of each category, in feature column order."""

    lags: tuple[int, ...]
    category_1: tuple[str | None, ...]
    category_2: tuple[float | None, ...]
    category_3: tuple[str | None, ...]

    @classmethod
    def discover(cls, rows: DataFrame) -> "Domain":
        """Infer the domain from the distinct values in a transaction log or its aggregates.

        Lags are sorted in ascending order, and category values by their string representation.
        """
        columns = ["month_lag", *CATEGORY_COLUMNS]
        stack_args = [
            arg
            for column in columns
            for arg in (
                f"'{column}'",
                *(name if name == column else "NULL" for name in columns),
            )
        ]
        stack_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (listed, {', '.join(columns)})"
        members = (
            rows.selectExpr(stack_expr).distinct().limit(MAX_MEMBERS + 1).collect()
        )
        if len(members) > MAX_MEMBERS:
            raise ValueError(
                f"The log has over {MAX_MEMBERS} distinct lags and category values."
            )
        lags, *categories = (
            [row[name] for row in members if row.listed == name] for name in columns
        )
        return cls(
            tuple(sorted(lag for lag in lags if lag is not None)),
            *(tuple(sorted(values, key=spelling)) for values in categories),
        )

    @classmethod
    def from_notes(cls, notes: Mapping[str, Sequence] | None) -> "Domain":
        """Deserialize ``asdict`` output, or return ``DEFAULT_DOMAIN`` if no domain was stored."""
        return (
            cls(**{name: tuple(members) for name, members in notes.items()})
            if notes
            else DEFAULT_DOMAIN
        )

    @property
    def history_lags(self) -> tuple[int, ...]:
        """Lags up to and including the reference month."""
        return tuple(lag for lag in self.lags if lag <= 0)

    @property
    def category_values(self) -> list[str]:
        """All category values in order, formatted like ``category_2=6.0``."""
        return [
            f"{name}={spelling(v)}"
            for name in CATEGORY_COLUMNS
            for v in getattr(self, name)
        ]

    @property
    def parameters(self) -> dict[str, str]:
        """Parameters that distinguish this domain's stored tables from the default domain's."""
        return (
            {}
            if self == DEFAULT_DOMAIN
            else {"domain": _short_hash(json.dumps(asdict(self)))}
        )


DEFAULT_DOMAIN = Domain(
    lags=(*HISTORY_LAGS, *NEW_LAGS),
    category_1=("Y", "N"),
    category_2=(1.0, 2.0, 3.0, 4.0, 5.0, None),
    category_3=("A", "B", "C", None),
)


def spelling(value: DomainValue) -> str:
    """Format a category value as a string. Whole-number floats are rendered like ``3.0``."""
    if value is None:
        return UNKNOWN_CATEGORY
    return (
        f"{value:.1f}"
        if isinstance(value, float) and value.is_integer()
        else str(value)
    )


def column_suffix(value: DomainValue) -> str:
    """Return a column name suffix that is unique to the value, even when case is ignored."""
    if value is None:
        return "unknown"
    text = value if isinstance(value, str) else spelling(value).removesuffix(".0")
    if re.fullmatch("[A-Z0-9]{1,24}", text) and text != "UNKNOWN":
        return text.lower()
    return f"{re.sub('[^a-z0-9]', '', text.lower())[:24]}_{_short_hash(text)}"


def literal(value: DomainValue) -> str:
    """Render a value as a SQL literal. Strings are hex-encoded to avoid escaping."""
    if value is None:
        return "NULL"
    return (
        f"string(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"double('{value}')"
    )


def _short_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:12]
