"""Parse numbers from raw string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_SHORT_INTEGER = r"\A[0-9]{1,9}\z"
_CANONICAL_INTEGER = r"\A[1-9][0-9]*+\z"
_ZERO = r"\A *+[+-]?0++(?:\.0++)? *+\z"
# Captures the minus sign, integer part without leading zeros and fraction without trailing zeros.
_SIGNIFICANT = (
    r"\A *+(?:\+|(-))?(?:0(?=[0-9]))*+([0-9]++)(?:\.0++|(\.[0-9]*[1-9])0*+)? *+\z"
)


def is_plain_decimal(text: Column) -> Column:
    """Check for an optional sign, ASCII digits and an optional fraction, allowing space padding."""
    return text.rlike(_PLAIN_DECIMAL)


def lenient_int(text: Column) -> Column:
    """Parse a plain decimal as an int, rounding half away from zero; null if invalid or too big."""
    via_decimal = text.try_cast("decimal(11,0)").try_cast("int")
    return F.when(text.rlike(_SHORT_INTEGER), text.try_cast("int")).when(
        is_plain_decimal(text), via_decimal
    )


def lenient_double(text: Column) -> Column:
    """Parse a plain decimal as a double, returning null on invalid input or overflow."""
    value = text.try_cast("double")
    # Only very long strings can overflow, so the length check avoids a second cast for most values.
    is_finite = (F.octet_length(text) < 300) | (F.abs(value) < float("inf"))
    return F.when(is_plain_decimal(text) & is_finite, value)


def is_unparseable(text: Column, parser: Callable[[Column], Column]) -> Column:
    """Check whether the parser returns null for a non-null value."""
    return text.isNotNull() & parser(text).isNull()


def strict_cast(text: Column, parser: Callable[[Column], Column], label: str) -> Column:
    """Apply the parser, failing the query on any unparseable value."""
    message = F.concat(F.lit(f"{label} must be a number but holds: "), text)
    return F.when(is_unparseable(text, parser), F.raise_error(message)).otherwise(
        parser(text)
    )


def canonical_number(text: Column) -> Column:
    """Normalise numbers of any precision: '01' and '1.0' become '1'. Other text is unchanged."""
    return (
        F.when(text.rlike(_CANONICAL_INTEGER), text)
        .when(text.rlike(_ZERO), "0")
        .otherwise(F.regexp_replace(text, _SIGNIFICANT, "$1$2$3"))
    )
