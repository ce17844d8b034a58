"""Schemas and keys of the three published table types, and the severity codes they use."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class TableType:
    """A type of release file and the tables it is loaded into."""

    name: str
    raw_table: str
    staged_table: str
    key: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def raw_schema(self) -> StructType:
        """The raw table's schema, all strings to avoid type conflicts between releases."""
        return StructType([StructField(name, StringType()) for name in self.columns])


# The standard columns are the published header names after normalisation.
CRASH = TableType(
    name="Crash",
    raw_table="raw_crash",
    staged_table="stg_crash",
    key=("report_id",),
    columns=tuple(
        """report_id stats_area suburb postcode lga_name accloc_x accloc_y position_type
        unique_loc year month day time crash_date_time csef_severity crash_type daynight unit_resp
        area_speed road_surface moisture_cond weather_cond horizontal_align vertical_align
        other_feat traffic_ctrls dui_involved drugs_involved total_units total_cas total_fats
        total_si total_mi entity_code""".split()
    ),
)
CASUALTY = TableType(
    name="Casualty",
    raw_table="raw_casualty",
    staged_table="stg_casualty",
    key=("report_id", "und_unit_number", "casualty_number"),
    columns=tuple(
        """report_id und_unit_number casualty_number casualty_type sex age injury_extent
        position_in_veh seat_belt helmet thrown_out hospital""".split()
    ),
)
UNITS = TableType(
    name="Units",
    raw_table="raw_units",
    staged_table="stg_units",
    key=("report_id", "unit_no"),
    columns=tuple(
        """report_id unit_no unit_type veh_year veh_reg_state postcode sex age lic_state
        licence_class licence_type direction_of_travel unit_movement number_occupants no_of_cas
        towing rollover fire""".split()
    ),
)

# In load order: crashes come first because they determine which child rows are kept.
TABLE_TYPES = (CRASH, CASUALTY, UNITS)
CHILD_TYPES = (CASUALTY, UNITS)

# Raw columns that identify a crash independently of its report id.
FINGERPRINT_COLUMNS = ("year", "month", "day", "time", "suburb")

# Published severity codes.
PROPERTY_DAMAGE = "1: PDO"
MINOR_INJURY = "2: MI"
SERIOUS_INJURY = "3: SI"
FATAL = "4: Fatal"
SEVERITIES = (PROPERTY_DAMAGE, MINOR_INJURY, SERIOUS_INJURY, FATAL)
INJURY_SEVERITIES = (MINOR_INJURY, SERIOUS_INJURY, FATAL)
SEVERE_SEVERITIES = (SERIOUS_INJURY, FATAL)
