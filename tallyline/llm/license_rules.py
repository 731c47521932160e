"""Patterns for known license sentences, and rules that map sentence sequences to SPDX identifiers.

Patterns apply to normalized sentences: lowercase, single spaces, no punctuation, the spelling `license`, and
versions as bare numbers without `.0`.
"""

from typing import NamedTuple

# In priority order, most restrictive first. A document gets the first category that matches any of its licenses.
CATEGORIES = (
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "reserved",
)


class Rule(NamedTuple):
    """A sequence of consecutive sentence IDs that identifies a license."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _build_grant_pattern(name_pattern: str) -> str:
    """Build a regex matching a license name in a grant or at the start of a sentence, but not a passing mention."""
    prefixes = "under|license|identifier|terms of|subject to|governed by|covered by|or"
    return rf"(?:^|\b(?:{prefixes}) )(?:the |an? )?(?:{name_pattern})"


def _build_version_pattern(version: str) -> str:
    return rf" {version.removesuffix('.0').replace('.', '[.]')}(?![.\d])"


_GNU_NAMES = {
    "AGPL": "(?:gnu )?(?:affero general public license|agpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "GPL": "(?:gnu )?(?:general public license|gpl)",
    "GFDL": "(?:gnu )?(?:free documentation license|gfdl)",
}
_GNU_VERSIONS = {
    "AGPL": ["3.0"],
    "LGPL": ["2.0", "2.1", "3.0"],
    "GPL": ["1.0", "2.0", "3.0"],
    "GFDL": ["1.2", "1.3"],
}
_GNU_PATTERNS = {
    f"{family}-{version}": _build_grant_pattern(
        name_pattern + r"\D{0,80}?" + _build_version_pattern(version)
    )
    for family, name_pattern in _GNU_NAMES.items()
    for version in _GNU_VERSIONS[family]
}

_CC_TERMS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv[a-z]*",
    "SA": "sa|share ?alike",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC-ND": "noncommercial",
}


def _build_cc_pattern(variant: str, version: str) -> str:
    terms = "".join(f" (?:{_CC_TERMS[term]})" for term in variant.split("-"))
    return rf"\b(?:cc|creative commons|creativecommons org licenses){terms}(?: license)?{_build_version_pattern(version)}"


# Licenses identified by name in a single sentence, as (SPDX identifier, category, pattern).
_NAMED_LICENSES = [
    (
        "Apache-2.0",
        "permissive",
        _build_grant_pattern(
            "apache(?: software)?(?: license)?" + _build_version_pattern("2.0")
        ),
    ),
    (
        "Artistic-2.0",
        "copyleft",
        _build_grant_pattern("artistic(?: license)?" + _build_version_pattern("2.0")),
    ),
    (
        "BSD-2-Clause",
        "permissive",
        _build_grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    ),
    (
        "BSD-3-Clause",
        "permissive",
        _build_grant_pattern("bsd 3 clause|3 clause bsd|(?:new|modified) bsd"),
    ),
    (
        "BSL-1.0",
        "permissive",
        _build_grant_pattern(
            "(?:boost software license|bsl)" + _build_version_pattern("1.0")
        ),
    ),
    (
        "CC0-1.0",
        "public_domain",
        _build_grant_pattern(r"(?:creative commons )?cc0\b|creative commons zero"),
    ),
    (
        "EPL-1.0",
        "copyleft",
        _build_grant_pattern(
            "(?:eclipse public license|epl)" + _build_version_pattern("1.0")
        ),
    ),
    (
        "EPL-2.0",
        "copyleft",
        _build_grant_pattern(
            "(?:eclipse public license|epl)" + _build_version_pattern("2.0")
        ),
    ),
    (
        "ISC",
        "permissive",
        _build_grant_pattern("isc license")
        + r"|\b(?:licensed under|license|identifier) isc\b",
    ),
    (
        "MIT",
        "permissive",
        _build_grant_pattern("(?:mit|expat) license")
        + r"|\b(?:licensed under|license|identifier) mit\b(?! 0)",
    ),
    (
        "MPL-1.1",
        "copyleft",
        _build_grant_pattern(
            "(?:mozilla public license|mpl)" + _build_version_pattern("1.1")
        ),
    ),
    (
        "MPL-2.0",
        "copyleft",
        _build_grant_pattern(
            "(?:mozilla public license|mpl)" + _build_version_pattern("2.0")
        ),
    ),
    (
        "Unlicense",
        "public_domain",
        _build_grant_pattern(r"unlicense\b")
        + "|free and unencumbered software released into the",
    ),
    *(
        (f"CC-{variant}-{version}", category, _build_cc_pattern(variant, version))
        for variant, category in _CC_CATEGORIES.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
]

# A sentence matching this pattern is classified as a denial, overriding any other matches.
NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|available|covered|in the public domain)\b"

SENTENCE_PATTERNS = {
    **{f"names_{name}": pattern for name, pattern in _GNU_PATTERNS.items()},
    **{f"names_{name}": pattern for name, _, pattern in _NAMED_LICENSES},
    "or_later": r"\bany later version|\d or later\b",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice (?:[a-z]+ ){0,5}shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc_notice": "this permission notice appear in all copies",
    "bsd_preamble": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_no_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked",
    "as_is": r"software is provided (?:[a-z]+ ){0,8}as is\b",
    "public_domain": r"\b(?:released into|placed in|placed into|dedicated to|is in) the public domain",
    "rights_reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados",
}

_BSD_BASE = ("bsd_preamble", "bsd_source", "bsd_binary")

# Rules apply in order and consume the sentences they match, so a longer rule must precede any rule it contains.
RULES = [
    Rule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_BASE, "bsd_advertising", "bsd_no_endorsement"),
    ),
    Rule("BSD-3-Clause", "permissive", (*_BSD_BASE, "bsd_no_endorsement")),
    Rule("BSD-2-Clause", "permissive", _BSD_BASE),
    Rule("MIT", "permissive", ("mit_permission", "mit_notice")),
    Rule("MIT-0", "permissive", ("mit_permission", "as_is")),
    Rule("ISC", "permissive", ("isc_permission", "isc_notice")),
    Rule("0BSD", "permissive", ("isc_permission", "as_is")),
    Rule("Zlib", "permissive", ("zlib_permission", "zlib_origin", "zlib_altered")),
    Rule("Unlicense", "public_domain", ("names_Unlicense", "public_domain")),
    *(
        Rule(f"{name}-or-later", "copyleft", (f"names_{name}", "or_later"))
        for name in _GNU_PATTERNS
    ),
    *(Rule(f"{name}-only", "copyleft", (f"names_{name}",)) for name in _GNU_PATTERNS),
    *(
        Rule(name, category, (f"names_{name}",))
        for name, category, _ in _NAMED_LICENSES
    ),
    Rule("LicenseRef-Public-Domain", "public_domain", ("public_domain",)),
    Rule("LicenseRef-All-Rights-Reserved", "reserved", ("rights_reserved",)),
]
