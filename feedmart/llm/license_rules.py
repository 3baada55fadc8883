"""Sentence patterns and the rules that combine them to detect licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A rule that identifies a licence from consecutive sentences.

    ``sequence`` is a regular expression whose atoms are sentence identifiers.
    """

    license: str
    category: str
    sequence: str


@dataclass(frozen=True)
class LicenseRuleSet:
    """Licence scan configuration. Earlier entries in ``sentences`` and ``rules`` take precedence.

    ``sentences`` maps each identifier to a regular expression over normalised text (lowercase,
    single spaces, no punctuation). Each must contain a keyword from ``cues``, which acts as a
    prefilter so that unrelated sentences are not tested against every pattern.
    """

    sentences: dict[str, str]
    cues: tuple[str, ...]
    rules: tuple[LicenseRule, ...]


_GRANT_PATTERN = (
    "(?:licensed|released|distributed|published|available|provided|modify it) under"
)
_DECLARATION_PATTERN = (
    f"(?:{_GRANT_PATTERN}|governed by|subject to|spdx license identifier)"
    "(?: the terms of)?(?: the| an?)?"
)
_VERSION = (
    "(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_CREATIVE_COMMONS = "(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?derivatives|no ?derivs)"
_GPL = "(?:gnu )?(?:general public license|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"

# Licences declared by name in a single sentence: (SPDX identifier, category, name pattern).
_NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", f"{_AGPL}{_VERSION}3"),
    ("LGPL-3.0", "weak_copyleft", f"{_LGPL}{_VERSION}3"),
    ("LGPL-2.1", "weak_copyleft", f"{_LGPL}{_VERSION}2 1"),
    ("GPL-3.0", "copyleft", f"{_GPL}{_VERSION}3"),
    ("GPL-2.0", "copyleft", f"{_GPL}{_VERSION}2"),
    ("LicenseRef-GPL", "copyleft", _GPL),
    ("MPL-2.0", "weak_copyleft", f"(?:mozilla public license|mpl){_VERSION}2"),
    ("EPL-2.0", "weak_copyleft", f"(?:eclipse public license|epl){_VERSION}2"),
    (
        "CC-BY-NC-SA-4.0",
        "restricted",
        f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE} 4",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "restricted",
        f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES} 4",
    ),
    ("CC-BY-NC-4.0", "restricted", f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} 4"),
    ("CC-BY-ND-4.0", "restricted", f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES} 4"),
    ("CC-BY-SA-4.0", "copyleft", f"{_CREATIVE_COMMONS} {_SHARE_ALIKE} 4"),
    ("CC-BY-4.0", "permissive", f"{_CREATIVE_COMMONS} 4"),
    ("Apache-2.0", "permissive", f"apache(?: software)?(?: license)?{_VERSION}2"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
)

# Distinctive phrases from the standard texts of licences that are quoted rather than named.
_CLAUSES = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdCredit": "this product includes software developed by",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "UnlicenseGrant": "this is free and unencumbered software released into the public domain",
    "AsIs": "software is provided (?:by .{1,80} )?as is",
    "PublicDomain": "(?:dedicated to|released into|placed in|placed into) the public domain",
    "Reserved": "all rights reserved",
    "Copyright": r"copyright(?: c)? \d{4}",
}

_BSD_OPENING = "Reserved? BsdGrant BsdSource BsdBinary"

COMMON_LICENSES = LicenseRuleSet(
    sentences={
        "Denial": f"(?:not|never|no longer) {_GRANT_PATTERN}",
        **{
            name: f"{_DECLARATION_PATTERN} {pattern}"
            for name, _, pattern in _NAMED_LICENSES
        },
        **_CLAUSES,
    },
    cues=(
        "copyright",
        "domain",
        "governed",
        "permission",
        "redistribution",
        "reserved",
        "software",
        "spdx",
        "subject",
        "under",
    ),
    rules=(
        LicenseRule(
            "BSD-4-Clause", "permissive", f"{_BSD_OPENING} BsdAdvertising BsdCredit?"
        ),
        LicenseRule(
            "BSD-3-Clause", "permissive", f"{_BSD_OPENING} BsdEndorsement AsIs?"
        ),
        LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_OPENING} AsIs?"),
        *(
            LicenseRule(name, category, f"Reserved? {name}")
            for name, category, _ in _NAMED_LICENSES
        ),
        LicenseRule("MIT", "permissive", "Reserved? MitGrant MitNotice AsIs?"),
        LicenseRule("MIT-0", "permissive", "Reserved? MitGrant AsIs"),
        LicenseRule("ISC", "permissive", "Reserved? IscGrant AsIs"),
        LicenseRule("Unlicense", "public_domain", "UnlicenseGrant"),
        LicenseRule("LicenseRef-Public-Domain", "public_domain", "PublicDomain"),
        LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "Reserved"),
    ),
)
