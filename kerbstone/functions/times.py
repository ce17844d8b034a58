"""Parse dates and times independently of the session's time zone, locale and parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.numbers import lenient_int
from kerbstone.functions.text import strip

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_MONTHS = {
    spelling: number
    for number, name in enumerate(_MONTH_NAMES, 1)
    for spelling in (name, name[:3])
}

_YEAR = "(?!0000)[0-9]{4}"
_TIME_SUFFIX = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DAY_FIRST = rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR}{_TIME_SUFFIX}"
_YEAR_FIRST = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}{_TIME_SUFFIX}"
_TIME_OF_DAY = r"(?i)\A[0-9]{1,2}:[0-5][0-9](?: ?[ap]m)?\z"


def month_number(text: Column) -> Column:
    """Map a full or three-letter English month name to its number, falling back to int parsing."""
    month_map = F.map_from_arrays(F.lit(list(_MONTHS)), F.lit(list(_MONTHS.values())))
    return F.coalesce(
        F.try_element_at(month_map, F.lower(strip(text))), lenient_int(text)
    )


def clock_time(text: Column) -> Column:
    """Strictly parse 'dd/MM/yyyy HH:mm:ss' or 'yyyy-MM-dd HH:mm:ss' as a `timestamp_ntz`.

    Returns null for incomplete input and invalid dates.
    """
    date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso = F.when(text.rlike(_DAY_FIRST), F.concat(date, text.substr(11, 9))).when(
        text.rlike(_YEAR_FIRST), text
    )
    return iso.try_cast("timestamp_ntz")


def to_epoch_seconds(ts: Column) -> Column:
    """Convert a `timestamp_ntz` to seconds since the Unix epoch, assuming 24-hour days."""
    days = F.unix_date(ts.cast("date")).cast("long")
    return days * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts)


def minute_of_day(text: Column) -> Column:
    """Parse a time such as '17:05' or '05:05 pm' as minutes since midnight; null for other text."""
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring_index(text, ":", -1).substr(1, 2).try_cast("int")
    am_pm = F.lower(text.substr(-2, 2))
    hour = (
        F.when(am_pm == "am", hour % 12)
        .when(am_pm == "pm", hour % 12 + 12)
        .otherwise(hour)
    )
    return F.when(text.rlike(_TIME_OF_DAY), hour * 60 + minute)
