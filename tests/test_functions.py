"""Test column expressions on edge cases and against pure Python reference implementations."""

import itertools
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kerbstone.functions import bands, csv, measures, numbers, text, times
from kerbstone.session import create_local_df
from tests.by_hand import parse_csv_line

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, expected, data_type="string"):
        input_df = create_local_df(spark, zip(expected), f"value {data_type}")
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return assert_mapping


def generate_all_strings(alphabet, max_len):
    return [
        "".join(t)
        for n in range(max_len + 1)
        for t in itertools.product(alphabet, repeat=n)
    ]


def parse_decimal(raw):
    return Decimal(raw) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", raw) else None


def test_numeric_parsing_matches_decimal_on_all_short_strings(check):
    decimals = {raw: parse_decimal(raw) for raw in generate_all_strings("015.+- ", 5)}
    valid = {raw: value for raw, value in decimals.items() if value is not None}
    rounded = {
        raw: int(value.quantize(1, ROUND_HALF_UP)) for raw, value in valid.items()
    }
    canonical = {raw: f"{value.normalize() + 0:f}" for raw, value in valid.items()}
    check(numbers.lenient_int, decimals | rounded)
    check(numbers.lenient_double, decimals | {raw: float(raw) for raw in valid})
    check(numbers.canonical_number, {raw: raw for raw in decimals} | canonical)


def test_numeric_parsing_edge_cases(check):
    invalid = dict.fromkeys(
        [None, "1e3", "NaN", "5\n", "\t5", f"5{NBSP}", "٥", "9" * 400]
    )
    int_bounds = {
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "-2147483648": -(2**31),
    }
    long_in_range = {"0" * 50 + "7": 7, "1." + "4" + "9" * 60: 1}
    check(numbers.lenient_int, invalid | int_bounds | long_in_range)
    check(numbers.lenient_double, invalid | {"0" * 400 + "1.5": 1.5})
    check(numbers.canonical_number, {None: None, "0" + "9" * 60 + ".0": "9" * 60})


def test_strict_cast_error_includes_invalid_value(check):
    def cast_year(col):
        return numbers.strict_cast(col, numbers.lenient_int, "year")

    check(cast_year, {"2.0": 2, None: None})
    with pytest.raises(
        SparkRuntimeException, match="year must be a number but holds: 20X9"
    ):
        check(cast_year, {"20X9": None})


def test_yes_flag_parsing(check):
    check(
        text.yes_flag,
        {"Y": True, "y": True} | dict.fromkeys(["N", "Yes", " Y", "", None], False),
    )
    check(lambda col: text.yes_flag(col, ["Trailer"]), {"Trailer": True, "Y": False})


def test_blank_strings_are_treated_as_null(check):
    cases = {f" A  b{NBSP}": "A  b", "XXXXXX": "XXXXXX", "\t": "\t", "a \n": "a \n"}
    cases |= dict.fromkeys([None, "", f" {NBSP}"])
    check(text.stripped_or_null, cases)
    check(text.has_text, {raw: stripped is not None for raw, stripped in cases.items()})


def test_report_id_parsing(check):
    check(
        text.release_tag,
        {"2021-7-R2024": "R2024", "abc": "abc", "abc-": "", None: None},
    )
    check(
        text.report_stem,
        {"2021-7-R2024": "2021-7", "abc": "abc", "a--": "a-", "-R": ""},
    )


def test_month_parsing(check):
    valid = {"August": 8, f" aug{NBSP}": 8, "MAY": 5, "8": 8, "13": 13, "2.5": 3}
    check(times.month_number, valid | dict.fromkeys(["Sept", "Smarch", "", None]))


@pytest.mark.parametrize("policy", ["LEGACY", "EXCEPTION"])
def test_timestamp_parsing_ignores_session_config(check, settings, policy):
    settings(
        {
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.legacy.timeParserPolicy": policy,
        }
    )
    dst_gap = {"06/10/2019 02:30:00": datetime(2019, 10, 6, 2, 30)}
    valid = dst_gap | {"0001-01-01 00:00:00": datetime.min}
    invalid = [
        "29/02/2019 10:00:00",
        "0000-01-01 00:00:00",
        "2020-01-01 10:00:60",
        "14/03/2016",
    ]
    check(
        times.clock_time,
        valid | dict.fromkeys([*invalid, " 2020-01-01 10:00:00", None]),
    )
    epoch_seconds = {
        raw: (ts - datetime(1970, 1, 1)).total_seconds() for raw, ts in valid.items()
    }
    check(lambda col: times.to_epoch_seconds(times.clock_time(col)), epoch_seconds)


def test_minute_of_day(check):
    check(
        times.minute_of_day,
        {"17:05": 1025, "05:05 pm": 1025, "12:10 AM": 10, "noon": None},
    )


def test_age_band_bounds_are_inclusive(check):
    ages = {
        "Under 18": [-1, 17],
        "18–25": [18, 25],
        "26–39": [26, 39],
        "40–59": [40, 59],
    }
    ages |= {"60–74": [60, 74], "75+": [75], "Unknown": [None]}
    check(bands.age_band, {age: band for band in ages for age in ages[band]}, "int")
    years = {
        "0–2 years": [2025, 2022],
        "3–5 years": [2021, 2019],
        "6–10 years": [2018, 2014],
    }
    years |= {
        "11–20 years": [2013, 2004],
        "20+ years": [2003, -(2**31)],
        "Unknown": [None],
    }
    check(
        bands.vehicle_age_band,
        {year: band for band in years for year in years[band]},
        "int",
    )


def test_rate_pct_rounds_half_away_from_zero(spark):
    df = create_local_df(
        spark, [(201, 20000), (-201, 20000), (2, 1), (1, 0)], "part long, n long"
    )
    rates = df.select(measures.rate_pct("part", "n", 2)).collect()
    assert [rate for (rate,) in rates] == [1.01, -1.01, 200.0, None]


def test_csv_splitting_matches_reference_parser_on_all_short_lines(check):
    cases = {line: parse_csv_line(line) for line in generate_all_strings('a,"', 8)}
    check(csv.split_fields, cases)

    def get_expected_status(fields, width):
        if fields is None or len(fields) > width:
            return "malformed"
        return "ok" if any(fields) else "empty"

    for width in (0, 2):
        check(
            lambda line, width=width: csv.line_status(
                csv.split_fields(line), F.lit(width)
            ),
            {
                line: get_expected_status(fields, width)
                for line, fields in cases.items()
            },
        )


def test_long_csv_lines_do_not_cause_stack_overflow(check):
    lines = [
        '"' + 'a"",' * 100_000 + '"',
        '"é𝒜",' * 100_000,
        'a",' * 100_000,
        "," * 100_000,
    ]
    check(csv.split_fields, {line: parse_csv_line(line) for line in lines})


def test_null_tokens_require_exact_match(check):
    non_nulls = {" NA": " NA", "na": "na", '"""NA"""': '"NA"', " ": " "}
    nulls = dict.fromkeys(["", '""', "N/A", '"NULL"', "#N/A N/A"])
    check(lambda line: csv.cell_value(csv.split_fields(line)[0]), non_nulls | nulls)


def test_column_name_normalisation(check):
    headers = {
        f"{NBSP}Total Cas\t": "total_cas",
        "Speed (km/h)": "speed_kmh",
        "A - B": "a__b",
    }
    check(
        csv.column_name, headers | {"?": ""} | {name: name for name in headers.values()}
    )
