"""SQL quoting and general-purpose expression helpers."""

from collections.abc import Iterable, Mapping

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def quoted(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND. The result is true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def floor_timestamp(timestamp: str, interval_micros: int) -> str:
    """Round a timestamp down to a multiple of `interval_micros` since the epoch, ignoring the session time zone."""
    return f"timestamp_micros({_floor_micros(timestamp, interval_micros)})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, ignoring the session time zone."""
    return f"date_from_unix_date(CAST({_floor_micros(timestamp, MICROS_PER_DAY)} DIV {MICROS_PER_DAY} AS INT))"


def _floor_micros(timestamp: str, interval_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {interval_micros}))"
