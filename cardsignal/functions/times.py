"""Calendar arithmetic on timestamps that have no time zone."""

from cardsignal.functions.conditional import only_if

# Durations in microseconds.
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_microseconds(timestamp: str) -> str:
    """Convert a timestamp or date to epoch microseconds, which makes later arithmetic cheap."""
    since_epoch = f"CAST({timestamp} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01'"
    return f"(({since_epoch}) div INTERVAL 1 MICROSECOND)"


def from_microseconds(micros: str) -> str:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_microseconds``."""
    return f"(TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * ({micros}))"


def whole_periods(duration: str, period: int) -> str:
    """Floor-divide a duration in microseconds by ``MICROS_PER_HOUR`` or ``MICROS_PER_DAY``."""
    return f"((({duration}) - pmod({duration}, {period}L)) div {period}L)"


def elapsed_days(start: str, end: str) -> str:
    """Count 24-hour periods between two ``to_microseconds`` values, floored: -2 hours gives -1."""
    return f"int({whole_periods(f'{end} - {start}', MICROS_PER_DAY)})"


def month_index(timestamp: str) -> str:
    """Return an index that increases by one with every calendar month."""
    return f"(year({timestamp}) * 12L + month({timestamp}))"


def cutoff_date(last_purchase: str, max_lag: str) -> str:
    """Derive the first day after a card's reference month from its last historical purchase."""
    return f"add_months(trunc(date({last_purchase}), 'month'), 1 - {max_lag})"


def parse_month_or_day(text: str) -> str:
    """Parse a strict ``yyyy-MM`` (day 1) or ``yyyy-MM-dd`` date; return null for anything else."""
    is_well_formed = rf"{text} RLIKE r'\A(?!0000)\d{{4}}-\d\d(-\d\d)?\z'"
    return only_if(is_well_formed, f"try_cast({text} AS DATE)")
