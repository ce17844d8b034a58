"""Sentence patterns for public licence notices, and rules that map their sequences to licences."""

from typing import NamedTuple

# Ordered from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "restricted", "reserved")

# A sentence is treated as legal text if it contains one of these, starting at a word boundary.
LEGAL_PHRASES = (
    *(
        "license",
        "licence",
        "unlicense",
        "copyright",
        "rights reserved",
        "public domain",
    ),
    *(
        "permission is hereby",
        "permission to use",
        "permission notice",
        "redistribution",
    ),
    *("warranty", "warranties", "software is provided", "endorse or promote"),
    *("released under", "distributed under", "published under", "available under"),
)

# Regex patterns and their canonical replacements, applied during sentence normalisation.
EQUIVALENT_PHRASES = {
    r"\blicenc": "licens",
    r"\b(?:released|distributed|published|(?:made )?available) under\b": "licensed under",
    r"\bunder (?:the terms (?:and conditions )?of )?(?:the |an? )?": "under ",
    r"\b(?:gnu )?(?:lesser|library) general public license\b": "lgpl",
    r"\b(?:gnu )?affero general public license\b": "agpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\bgnu (?=[al]?gpl)| as published by the free software foundation(?: either)?": "",
    r"(?<=gpl)v?(?=\d)|(?: license)? (?:version |v ?)?(?=\d)": " ",
    r"(?<=\d)\.0\b": "",
    r"\+|(?: of the license)? or (?:at your option )?(?:any )?later(?: version)?": " or later",
    r"\bcreative commons\b": "cc",
    r"(?<=\bcc )attribution\b": "by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}


class Rule(NamedTuple):
    """A licence (its SPDX id, if it has one) and the consecutive sentence ids that identify it."""

    licence: str
    terms: str
    sentences: str


_GRANT = "(?<!not |never |no longer )(?:licensed under|modify it under|license identifier|license)"
_GNU_VERSIONS = {"GPL": ("2", "3"), "LGPL": ("2", "2.1", "3"), "AGPL": ("3",)}
_CREATIVE_COMMONS_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# Licences granted by name in a single sentence, mapped to (name pattern, terms).
_NAMED_LICENCES = {
    "MIT": ("mit", "permissive"),
    "ISC": ("isc", "permissive"),
    "Apache-2.0": ("apache 2", "permissive"),
    "BSD-2-Clause": ("bsd 2 clause|2 clause bsd|simplified bsd", "permissive"),
    "BSD-3-Clause": ("bsd 3 clause|3 clause bsd|new bsd", "permissive"),
    "MPL-2.0": ("(?:mpl|mozilla public) 2", "copyleft"),
    "EPL-2.0": ("(?:epl|eclipse public) 2", "copyleft"),
    "CC0-1.0": ("(?:cc )?cc0|cc zero", "public-domain"),
    "Unlicense": ("unlicense", "public-domain"),
    **{family: (family.lower(), "copyleft") for family in _GNU_VERSIONS},
    **{
        f"CC-{variant}": (
            f"cc {variant.lower().replace('-', ' ')}(?! (?:nc|sa|nd)\\b)",
            terms,
        )
        for variant, terms in _CREATIVE_COMMONS_TERMS.items()
    },
}
_VERSIONS = {"2": "2.0", "2.1": "2.1", "2.5": "2.5", "3": "3.0", "4": "4.0"}

# Maps each sentence id to the regex that matches the normalised sentence.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "all-rights-reserved": "all rights reserved",
    "public-domain": "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "as-is": "th(?:e|is) software is provided (?:by .{1,80} )?as is",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "mpl-notice": "is subject to the terms of the mozilla public 2",
    "gnu-no-warranty": "is distributed in the hope that it will be useful",
    "licence-copy": "you (?:may obtain|should have received) a copy of the",
    **{
        f"under-{name}": f"{_GRANT} (?:{pattern})"
        for name, (pattern, _) in _NAMED_LICENCES.items()
    },
    **{
        f"version-{full}": f"(?<=gpl |by |sa |nc |nd ){short}"
        for short, full in _VERSIONS.items()
    },
    "or-later": r"(?<=\d )or later",
}

_BSD = "bsd-grant bsd-source bsd-binary"
_GRANTS = [
    Rule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement as-is"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} as-is"),
    Rule("MIT", "permissive", "mit-grant mit-notice"),
    Rule("MIT-0", "permissive", "mit-grant as-is"),
    Rule("ISC", "permissive", "isc-grant as-is"),
    Rule("MPL-2.0", "copyleft", "mpl-notice"),
    *(
        Rule(
            f"{family}-{version}-{scope}",
            "copyleft",
            f"under-{family} version-{version}{suffix}",
        )
        for family, versions in _GNU_VERSIONS.items()
        for version in map(_VERSIONS.get, versions)
        for scope, suffix in (("or-later", " or-later"), ("only", ""))
    ),
    *(
        Rule(f"CC-{variant}-{version}", terms, f"under-CC-{variant} version-{version}")
        for variant, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
    *(
        Rule(name, terms, f"under-{name}")
        for name, (_, terms) in _NAMED_LICENCES.items()
    ),
    Rule("Public-Domain", "public-domain", "public-domain"),
]

# More specific rules come first. An "all rights reserved" directly before a grant is part of that
# licence notice, so it only maps to All-Rights-Reserved when it appears on its own.
RULES = [
    *(
        rule._replace(sentences=f"all-rights-reserved {rule.sentences}")
        for rule in _GRANTS
    ),
    *_GRANTS,
    Rule("All-Rights-Reserved", "reserved", "all-rights-reserved"),
]
