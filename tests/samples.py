"""Small synthetic test inputs, many of them deliberately malformed."""

import io
import random
import warnings
import zipfile
from datetime import UTC, datetime

from kerbstone.schema import CASUALTY, CRASH, TABLE_TYPES, UNITS, TableType

EARLY = datetime(2025, 6, 1, tzinfo=UTC)
LATE = datetime(2026, 1, 1, tzinfo=UTC)


def crash(report_id: str | None, **cells: str | None) -> dict:
    """Build a raw crash row whose defaults pass every check, with `cells` as overrides."""
    return {
        "report_id": report_id,
        "suburb": f"Suburb of {report_id}",
        "lga_name": "Hills",
        "year": "2020",
        "month": "May",
        "day": "4",
        "time": "17:05",
        "csef_severity": "2: MI",
        "daynight": "Night",
        "road_surface": "Sealed",
        "weather_cond": "Clear",
        "total_cas": "1",
        "total_fats": "0",
    } | cells


def unit(report_id: str | None, unit_no: str | None, **cells: str | None) -> dict:
    return {"report_id": report_id, "unit_no": unit_no, "unit_type": "Car"} | cells


def casualty(report_id: str | None, **cells: str | None) -> dict:
    key = {"report_id": report_id, "und_unit_number": "1", "casualty_number": "1"}
    return key | {"casualty_type": "Rider", "sex": "Female", "age": "30"} | cells


def make_clean_tables() -> dict[str, list[dict]]:
    """Build raw tables for four crashes across two years, each with two units and one casualty."""
    year_by_id = {"a-R1": "2019", "b-R1": "2020", "c-R1": "2020", "d-R1": "2020"}
    return {
        "raw_crash": [
            crash(report_id, year=year) for report_id, year in year_by_id.items()
        ],
        "raw_units": [
            unit(report_id, unit_no) for report_id in year_by_id for unit_no in "12"
        ],
        "raw_casualty": [casualty(report_id) for report_id in year_by_id],
    }


def make_zip_archive(*members: tuple[str, bytes]) -> bytes:
    """Build an uncompressed ZIP archive, allowing duplicate member names."""
    payload = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        payload, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return payload.getvalue()


def portal(*downloads: tuple[str, bytes | None]) -> dict[str, list[dict]]:
    """Build portal tables with sequential download IDs and one page linking to every download."""
    links = "".join(
        f'<a class="resource-url-analytics" href="{url}">' for url, _ in downloads
    )
    return {
        "portal_pages": [{"page_id": 1, "html": links}],
        "portal_downloads": [
            {"download_id": download_id, "url": url, "payload": payload}
            for download_id, (url, payload) in enumerate(downloads, 1)
        ],
    }


_COUNTS = [
    "0",
    "1",
    "1",
    "2",
    "2",
    "2.0",
    " 2",
    "1.5",
    "-0.5",
    "x",
    "",
    "2147483647",
    "2147483648",
]
_NUMBERS = ["1", "1", "2", "2", "01", "1.0", " +2 ", "3", "1.4", "XX", ""]
_FLAGS = ["Y", "y", "N", " Y", "Yes", ""]
_AGES = ["-1", "17", "17.5", "025", "39", "60", "74", "75", "XXX"]
_SAFETY_EQUIPMENT_VALUES = [
    "Worn",
    " not worn ",
    "NOT WORN",
    "Unknown",
    "\xa0Worn",
    "",
    None,
]
_VALUES_BY_COLUMN = {
    "suburb": ["North", "North", "north", "Øvre", "", "𝒜", "ｚ"],
    "postcode": ["0870", "870"],
    "lga_name": ["Hills", "Hills", "Coast, City of", 'The "Flats"'],
    "accloc_x": [
        "1000",
        "1000",
        "1099.99",
        "1100",
        "1300",
        "1500",
        "1999.5",
        "2001",
        "0",
        "1e3",
    ],
    "accloc_y": ["1000", "1000", "1000", "1100", "1400", "100000001"],
    "year": "2019 2019 2020 2020 2020.0 02021 2023 2024 2025 20X9 7".split(),
    "month": ["May", "May", "\xa0aug ", "13"],
    "day": ["4", "Monday"],
    "time": ["17:05", "05:05 pm"],
    "crash_date_time": [
        "31/12/2019 23:30:00",
        "2019-12-31 23:30:00",
        "2020-01-01 00:00:00",
        "01/01/2020 00:30:00",
        "2020-01-01 00:30:01",
        "2020-01-06 00:00:00",
        "29/02/2020 02:30:00",
        "29/02/2019 10:00:00",
        "2020-01-01 24:00:00",
        "1/1/2020 10:00:00",
        "1582-10-10 12:00:00",
    ],
    "csef_severity": [
        "1: PDO",
        "1: PDO",
        "2: MI",
        "2: MI",
        "3: SI",
        "4: Fatal",
        "4: fatal",
    ],
    "daynight": ["Daylight", "Daylight", "Night", "Night", "Dusk", ""],
    "area_speed": ["60", "060", "110", "XXX"],
    "unit_type": ["Car", "Car", "car", "Van", "Bus"],
    "veh_year": ["2025", "2022", "2019", "2014", "2004", "2003", "-2147483648", "XXXX"],
    "sex": ["Male", "Female"],
    "casualty_type": ["Driver", "Passenger", "Pedestrian", "Rider", "Cyclist"],
    "injury_extent": ["Minor", "Serious", "Fatal"],
    "hospital": ["General", "\xa0General ", "XXXXXX", "  ", "\t", None],
    "age": _AGES,
    **dict.fromkeys(("seat_belt", "helmet"), _SAFETY_EQUIPMENT_VALUES),
    **dict.fromkeys(
        ("unit_no", "und_unit_number", "casualty_number", "unit_resp"), _NUMBERS
    ),
    **dict.fromkeys(
        "dui_involved drugs_involved towing rollover fire thrown_out".split(), _FLAGS
    ),
    **dict.fromkeys(
        "total_units total_cas total_fats total_si total_mi".split(), _COUNTS
    ),
    **dict.fromkeys(("number_occupants", "no_of_cas"), _COUNTS),
}
_RELEASES = {
    "2019": EARLY,
    "2019_b é+%20": LATE,
    "2019-2020": EARLY,
    "2020-2023": LATE,
    "2021": EARLY,
    "2023": EARLY,
    "2024_[x]": EARLY,
    "2025-2019": EARLY,
    "1999": EARLY,
    ".2030": EARLY,
    "old/2030": EARLY,
}


def _make_edge_case_row(rng: random.Random, columns: tuple[str, ...]) -> dict:
    row = {name: rng.choice(_VALUES_BY_COLUMN.get(name, "abc")) for name in columns}
    tagged_id = f"{rng.randrange(60)}-{rng.choice(['R1', 'R1', 'R1', 'R2'])}"
    ids = [tagged_id, "holding-R1", "plain", "7-", ""]
    (row["report_id"],) = rng.choices(ids, weights=[40, 8, 1, 1, 1])
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _make_edge_case_line(
    rng: random.Random, table_type: TableType, columns: list[str]
) -> str:
    def format_csv_field(value: str | None) -> str:
        text = rng.choice(["", "N/A", "NULL"]) if value is None else value
        should_quote = "," in text or rng.random() < 0.1
        return '"{}"'.format(text.replace('"', '""')) if should_quote else text

    row = _make_edge_case_row(rng, (*table_type.columns, "file_path"))
    line = ",".join(format_csv_field(row.get(name)) for name in columns)
    malformed_lines = [
        "",
        ",NA",
        " ",
        f"{line},",
        f'"{line}',
        f'"a"b{line}',
        line.partition(",")[0],
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality raw and release tables so keys, timestamps and locations collide."""
    rng = random.Random(seed)
    tables = {"release_files": [], "release_lines": []}
    for table_type, row_count in ((CRASH, 150), (UNITS, 300), (CASUALTY, 120)):
        rows = [_make_edge_case_row(rng, table_type.columns) for _ in range(row_count)]
        tables[table_type.raw_table] = rows + rng.sample(rows, 10)

    line_ids = iter(rng.sample(range(-500, 5000), 3000))
    for prefix, landed_at in _RELEASES.items():
        for table_type in TABLE_TYPES:
            columns = [
                name
                for name in (*table_type.columns, "file_path", "?")
                if rng.random() < 0.93
            ]
            columns = rng.sample(columns, len(columns)) + [columns[1]]
            header = ",".join(f" {name.replace('_', ' ').title()}." for name in columns)
            file_path = f"{prefix}_DATA_SA_{table_type.name}.csv"
            omit_header = (prefix, table_type) == ("2021", UNITS)
            header_line = None if omit_header else f"\N{BYTE ORDER MARK}{header}"
            tables["release_files"].append(
                {
                    "file_path": file_path,
                    "landed_at": landed_at,
                    "header_line": header_line,
                }
            )
            lines = [_make_edge_case_line(rng, table_type, columns) for _ in range(60)]
            tables["release_lines"] += [
                {"line_id": next(line_ids), "file_path": file_path, "line_text": text}
                for text in (*lines, *lines[:3], header)
            ]
    orphan_line = {
        "line_id": next(line_ids),
        "file_path": "2031_DATA_SA_Crash.csv",
        "line_text": "a",
    }
    tables["release_lines"].append(orphan_line)
    return tables
