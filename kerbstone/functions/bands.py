"""Age bands for people and vehicles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Published band labels mapped to their inclusive upper bounds. The labels use en dashes.
AGE_BANDS = {
    "Under 18": 17,
    "18–25": 25,
    "26–39": 39,
    "40–59": 59,
    "60–74": 74,
    "75+": None,
}
VEHICLE_AGE_BANDS = {
    "0–2 years": 2,
    "3–5 years": 5,
    "6–10 years": 10,
    "11–20 years": 20,
    "20+ years": None,
}

# The published marts compute vehicle age as of this year, regardless of the crash year.
VEHICLE_AGE_REFERENCE_YEAR = 2024


def _assign_age_band(age: Column, bands: dict[str, int | None]) -> Column:
    *bounded_bands, (open_ended_label, _) = bands.items()
    band_expr = F.when(age.isNull(), UNKNOWN)
    for label, upper_bound in bounded_bands:
        band_expr = band_expr.when(age <= upper_bound, label)
    return band_expr.otherwise(open_ended_label)


def age_band(age: Column) -> Column:
    """Return a person's age band, or 'Unknown' if the age is null."""
    return _assign_age_band(age, AGE_BANDS)


def vehicle_age_band(
    vehicle_year: Column, as_of: int | Column = VEHICLE_AGE_REFERENCE_YEAR
) -> Column:
    """Return a vehicle's age band in the `as_of` year, or 'Unknown' if `vehicle_year` is null."""
    return _assign_age_band(F.lit(as_of) - vehicle_year.cast("long"), VEHICLE_AGE_BANDS)
