"""String helpers for flags, labels and report ids."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only values treated as true in the published flag columns.
YES_VALUES = ("Y", "y")


def yes_flag(text: Column, true_values: Sequence[str] = YES_VALUES) -> Column:
    """Check whether the value exactly matches one of `true_values`. Never returns null."""
    return text.isin(*true_values).eqNullSafe(True)


def strip(text: Column, char_class: str = r"\p{Zs}") -> Column:
    """Trim a regex character class from both ends; by default Unicode spaces, including NBSP."""
    # The lookbehind tries each run only once, which keeps matching linear on long inner runs.
    pattern = f"[{char_class}]++"
    return F.regexp_replace(text, rf"\A{pattern}|(?<![{char_class}]){pattern}\z", "")


def has_text(text: Column) -> Column:
    """Check whether the value contains anything besides Unicode spaces. Never returns null."""
    return text.rlike(r"\P{Zs}").eqNullSafe(True)


def stripped_or_null(text: Column) -> Column:
    """Trim surrounding Unicode spaces, returning null for blank values."""
    return F.when(has_text(text), strip(text))


def normalise_label(text: Column) -> Column:
    """Trim and lowercase a label for comparison."""
    return F.lower(F.trim(text))


def release_tag(report_id: Column) -> Column:
    """Extract the release tag: the text after the last '-', or the whole id if it has none."""
    return F.substring_index(report_id, "-", -1)


def report_stem(report_id: Column) -> Column:
    """Extract the stem shared across releases: the text before the last '-', or the whole id."""
    return F.regexp_replace(report_id, r"-[^-]*+\z", "")
