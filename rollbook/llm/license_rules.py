"""Sentence patterns for common license notices, and rules mapping sentence sequences to licenses.

Patterns are Java regular expressions matched against a normalized sentence: lowercase, American
spelling, and each run of non-alphanumeric characters replaced by a single space ("Version 2.0"
becomes "version 2 0").
"""

from __future__ import annotations

from typing import NamedTuple

# A sentence must contain at least one of these keywords to be treated as legal text.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "liable",
    "redistribut",
    "advertising materials",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

_LICENSED_UNDER_PATTERN = (
    "(?:(?<!not )(?<!never )"
    "(?:licensed|released|distributed|available|published|provided|modify it)"
    " under|subject to|governed by|spdx license identifier)(?: the terms of)?(?: the| a| an)?"
)
_GPL_PATTERN = "(?:general public license|gpl)"
_CREATIVE_COMMONS_PATTERN = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_NAME_END_PATTERN = "(?![a-uw-z])"


def _gnu_version_pattern(version: str) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return f"[al]?{_GPL_PATTERN}{publisher}(?: version | ?v ?| ){version}\\b"


SENTENCE_PATTERNS = {
    "all_rights_reserved": r"all rights reserved\b",
    "mit_named": rf"{_LICENSED_UNDER_PATTERN} (?:mit|expat)\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_named": rf"{_LICENSED_UNDER_PATTERN} isc\b",
    "isc_grant": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose"
    ),
    "as_is": "(?:the|this) software is provided .{0,80}as is",
    "bsd_2_named": f"{_LICENSED_UNDER_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_named": f"{_LICENSED_UNDER_PATTERN} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_2_named": rf"{_LICENSED_UNDER_PATTERN} apache(?: software)?(?: license)?(?: version | v ?| )2\b",
    "mpl_2_named": rf"{_LICENSED_UNDER_PATTERN} (?:mozilla public license|mpl)(?: version | v ?| )2\b",
    "gpl_named": f"{_LICENSED_UNDER_PATTERN}(?: gnu)? {_GPL_PATTERN}{_NAME_END_PATTERN}",
    "lgpl_named": f"{_LICENSED_UNDER_PATTERN}(?: gnu)? (?:lesser |library |l){_GPL_PATTERN}{_NAME_END_PATTERN}",
    "agpl_named": f"{_LICENSED_UNDER_PATTERN}(?: gnu)? (?:affero |a){_GPL_PATTERN}{_NAME_END_PATTERN}",
    "gnu_version_2": _gnu_version_pattern("2(?! 1)"),
    "gnu_version_2_1": _gnu_version_pattern("2 1"),
    "gnu_version_3": _gnu_version_pattern("3"),
    "or_later": r"(?<=\d |license )or(?: at your option)?(?: any)? later\b",
    "cc_by": rf"{_CREATIVE_COMMONS_PATTERN}\b(?! (?:{_NC}|{_SA}|{_ND})\b)",
    "cc_by_sa": rf"{_CREATIVE_COMMONS_PATTERN} {_SA}\b",
    "cc_by_nd": rf"{_CREATIVE_COMMONS_PATTERN} {_ND}\b",
    "cc_by_nc": rf"{_CREATIVE_COMMONS_PATTERN} {_NC}\b(?! (?:{_SA}|{_ND})\b)",
    "cc_by_nc_sa": rf"{_CREATIVE_COMMONS_PATTERN} {_NC} {_SA}\b",
    "cc_by_nc_nd": rf"{_CREATIVE_COMMONS_PATTERN} {_NC} {_ND}\b",
    "cc_zero": rf"{_LICENSED_UNDER_PATTERN} (?:(?:creative commons )?cc0|creative commons zero)\b",
    "dedication": "(?<!not )(?:released into|dedicated to|placed in) the public domain",
}


class LicenseRule(NamedTuple):
    """A license, its `LICENSE_CATEGORIES` entry, and the consecutive sentence ids that identify it."""

    license: str
    terms: str
    sentences: str


# The first matching rule consumes its sentences, so longer rules must precede their prefixes.
LICENSE_RULES = (
    LicenseRule("MIT", "permissive", "mit_grant mit_notice as_is"),
    LicenseRule("MIT", "permissive", "mit_named"),
    LicenseRule("ISC", "permissive", "isc_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_named"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_named"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_named"),
    LicenseRule("Apache-2.0", "permissive", "apache_2_named"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_2_named"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "gpl_named gnu_version_2 or_later"),
    LicenseRule("GPL-2.0-only", "copyleft", "gpl_named gnu_version_2"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "gpl_named gnu_version_3 or_later"),
    LicenseRule("GPL-3.0-only", "copyleft", "gpl_named gnu_version_3"),
    LicenseRule("GPL", "copyleft", "gpl_named"),
    LicenseRule("LGPL-2.1-or-later", "copyleft", "lgpl_named gnu_version_2_1 or_later"),
    LicenseRule("LGPL-2.1-only", "copyleft", "lgpl_named gnu_version_2_1"),
    LicenseRule("LGPL-3.0-or-later", "copyleft", "lgpl_named gnu_version_3 or_later"),
    LicenseRule("LGPL-3.0-only", "copyleft", "lgpl_named gnu_version_3"),
    LicenseRule("LGPL", "copyleft", "lgpl_named"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "agpl_named gnu_version_3 or_later"),
    LicenseRule("AGPL-3.0-only", "copyleft", "agpl_named gnu_version_3"),
    LicenseRule("AGPL", "copyleft", "agpl_named"),
    LicenseRule("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenseRule("CC-BY-ND", "no_derivatives", "cc_by_nd"),
    LicenseRule("CC-BY-NC", "non_commercial", "cc_by_nc"),
    LicenseRule("CC-BY-NC-SA", "non_commercial", "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC-ND", "non_commercial", "cc_by_nc_nd"),
    LicenseRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenseRule("Public-Domain", "public_domain", "dedication"),
    LicenseRule("All-Rights-Reserved", "reserved", "all_rights_reserved"),
)

# This sentence conventionally precedes a license grant, where it reserves only ungranted rights.
PREAMBLE_SENTENCE_ID = "all_rights_reserved"
