"""Strict parsing of CSV lines and headers.

Spark's CSV reader maps every file to one header by position and silently repairs bad quoting.
Schemas differ between releases and malformed lines must be reported, so lines are read as text
and parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.text import strip

# Strings treated as missing values: the default list of pandas.read_csv.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+")++|(?!")[^,]*+'
_VALID_CSV_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Fully matches a line that ends inside a quoted field. Valid in both Java and Python.
ENDS_IN_QUOTES = r'\ufeff?+(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+"(?:[^"]++|"")*+'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null if a quote is unclosed or has trailing text.

    A field that starts with a quote may contain commas and doubled quotes. In other fields, quotes
    are literal. Regex parsing is slow, so it is only a fallback for lines the fast paths reject.
    """
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    fast = F.when(
        quote_count % 2 == 0,
        F.coalesce(_split_all_quoted(line), _split_at_quotes(line)),
    )
    return F.when(
        line.contains('"'), F.coalesce(fast, _split_by_pattern(line))
    ).otherwise(F.split(line, ","))


def ends_in_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, making the newline part of that field."""
    return line.contains('"') & line.rlike(rf"\A{ENDS_IN_QUOTES}\z")


def _is_enclosed(text: Column, char: str) -> Column:
    return text.startswith(char) & text.endswith(char)


def _strip_enclosing_chars(text: Column) -> Column:
    return F.substring(text, 2, F.length(text) - 2)


def _split_all_quoted(line: Column) -> Column:
    """Split a line whose fields are all quoted, with no embedded quotes; otherwise return null."""
    no_inner_quotes = ~F.replace(_strip_enclosing_chars(line), F.lit('","')).contains(
        '"'
    )
    return F.when(
        _is_enclosed(line, '"') & no_inner_quotes,
        F.split(_strip_enclosing_chars(line), '","'),
    )


def _split_at_quotes(line: Column) -> Column:
    """Split a line with balanced quotes; null unless every quote opens or closes a field."""

    def split_segment(segment: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.array(segment))
            .when(segment == ",", F.array())
            .when(
                _is_enclosed(segment, ","),
                F.split(_strip_enclosing_chars(segment), ","),
            )
        )

    segments = F.split(F.concat(F.lit(","), line, F.lit(",")), '"')
    return F.flatten(F.transform(segments, split_segment))


def _split_by_pattern(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        text = F.replace(_strip_enclosing_chars(field), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), text).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(line.rlike(_VALID_CSV_LINE), F.transform(fields, unquote))


def line_status(fields: Column, num_columns: Column) -> Column:
    """Classify a line as 'malformed' (bad quotes, extra fields), 'empty' (all missing) or 'ok'."""
    return (
        F.when(fields.isNull() | (F.size(fields) > num_columns), "malformed")
        .when(
            F.forall(fields, lambda field: field.isin(*MISSING_VALUE_TOKENS)), "empty"
        )
        .otherwise("ok")
    )


def cell_value(field: Column) -> Column:
    """Return the field's text, or null if it is a missing-value token."""
    return F.when(~field.isin(*MISSING_VALUE_TOKENS), field)


def parse_header(header_line: Column) -> Column:
    """Split a header into unquoted names; an empty array if it is null, empty or badly quoted."""
    header = F.regexp_replace(header_line, "\\A\N{BYTE ORDER MARK}", "")
    return F.coalesce(F.when(header != "", _split_by_pattern(header)), F.array())


def column_name(raw_name: Column) -> Column:
    """Normalise a header field to a snake_case column name: ' Unit No. ' becomes 'unit_no'."""
    lowered = F.lower(strip(raw_name, r"\p{IsWhite_Space}"))
    return F.regexp_replace(F.translate(lowered, " ", "_"), "[^a-z0-9_]", "")


def nullify_invalid_names(names: Column) -> Column:
    """Replace empty column names, and duplicates after the first occurrence, with null."""
    return F.transform(
        names,
        lambda name, i: F.when(
            (name != "") & (F.array_position(names, name) == i + 1), name
        ),
    )
