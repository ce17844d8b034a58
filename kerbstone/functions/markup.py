"""Extract anchors and their attributes from HTML."""

import html
import re
import sys
from html.entities import html5

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUE = r"""(?>"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?>\s*+=\s*+{_VALUE}|(?!\s*+=))"
_REST_OF_TAG = rf"(?:[\s/]++|{_ATTRIBUTE})*+>"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT_ELEMENT = r"<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])|\z)"

# Other markup is matched but not captured, so its contents are never mistaken for an anchor.
# As in a browser, an unclosed tag consumes the rest of the page, which keeps matching linear.
_MARKUP = (
    rf"(?is){_COMMENT}|{_RAW_TEXT_ELEMENT}"
    rf"|<a(?=[\s/>])({_REST_OF_TAG})|</?[a-z][^\s/>]*+(?:{_REST_OF_TAG}|.*)"
)
_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+[;=]?)")


def extract_anchors(page: Column) -> Column:
    """Extract the attribute text of each `a` element, in document order."""
    return F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP), 2), "")


def extract_attribute(element: Column, name: str) -> Column:
    """Extract the raw value of the first attribute with this name, or an empty string if absent."""
    target = rf"{re.escape(name)}(?=[\s/>=])"
    other_attrs = rf"(?:[\s/]++|(?!{target}){_ATTRIBUTE})*+"
    value = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return F.regexp_extract(element, rf"(?i)\A{other_attrs}{target}\s*+=\s*+{value}", 1)


def has_class(element: Column, css_class: str) -> Column:
    """Check whether the element's class list contains this exact token."""
    return F.array_contains(
        F.split(extract_attribute(element, "class"), r"\s+"), css_class
    )


def _decode_entity(match: re.Match) -> str:
    name = match.group(1)
    return (
        html.unescape(match.group())
        if name.startswith("#")
        else html5.get(name, match.group())
    )


def _decode_entities(values: pd.Series) -> pd.Series:
    return values.str.replace(_ENTITY, _decode_entity, regex=True)


def decode_entities(value: Column) -> Column:
    """Decode an attribute value as a browser does: '&amp;' becomes '&', '&copy=1' is unchanged.

    Uses a pandas UDF because Spark has no built-in HTML entity table. Only values containing an
    ampersand are sent to Python.
    """
    # Marked non-deterministic so that a downstream filter does not evaluate the UDF again.
    decode_udf = F.pandas_udf(_decode_entities, "string").asNondeterministic()
    return F.coalesce(decode_udf(F.when(value.contains("&"), value)), value)
