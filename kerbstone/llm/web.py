"""Column expressions for parsing HTML pages and URLs. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements outside the page's main content. An unclosed element matches to the end of the page.
_BOILERPLATE = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
)
_TAG_OR_ENTITY = r"<[a-zA-Z/!?][^<>]*+>|&#?\w{1,10};"
_ROOT_LANGUAGE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([\w-]+)"""
_META_LANGUAGE_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([\w-]+)"""
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
# A domain label and its public suffix, including common two-label country suffixes such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.[^.]+)$"
)


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Extract a page's text, stripping markup, scripts, navigation and footers."""
    return F.regexp_replace(
        F.regexp_replace(html, _BOILERPLATE, " "), _TAG_OR_ENTITY, " "
    )


def extract_declared_language(html: Column | str) -> Column:
    """Extract the root element's language tag, falling back to a Content-Language meta element."""
    return F.coalesce(
        _extract_or_null(html, _ROOT_LANGUAGE),
        _extract_or_null(html, _META_LANGUAGE_PATTERN),
    )


def extract_primary_subtag(tag: Column | str) -> Column:
    """Extract the lowercase primary language subtag, e.g. `en` from `en-GB`."""
    return _extract_or_null(F.lower(tag), r"^\s*([a-z]+)")


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL or bare hostname."""
    return _extract_or_null(F.lower(url), _HOST_PATTERN)


def extract_registered_domain(host: Column | str) -> Column:
    """Extract the registered domain, or null for a single-label host."""
    return _extract_or_null(host, _DOMAIN_PATTERN)


def extract_tld(host: Column | str) -> Column:
    """Extract the top-level domain, or null for a single-label host."""
    return _extract_or_null(host, r"\.([^.]+)$")
