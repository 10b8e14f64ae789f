"""Sentence patterns for common licenses and notices, and the rules that identify each license.

Sentence patterns are matched against normalised text: lower-case words and version numbers
separated by single spaces, with "licence" rewritten to "license", and "v" and "ver" to "version".
"""

# Matches a statement that something is offered under a license, rather than just a mention of one.
_LICENSED_UNDER = (
    r"(?:(?:licensed|released|distributed|published|available|provided|offered|shared|modify it"
    r"|governed|covered)(?: \w+){0,3} under|(?:governed|covered)(?: \w+){0,3} by"
    r"|subject(?: \w+){0,3} to|spdx license identifier|^license(?: osi approved)?)"
    r"(?: (?:the|a|an|either|terms|and|conditions|of|both)){0,7}"
    r"(?:(?: [\w.]+){1,8}? (?:or|and)(?: (?:under|the|a|at your option)){0,3})??"
)

_OR_LATER = (
    r"(?: of the license)? or(?: at your option)?(?: any)? (?:later|newer|higher)"
)
_GNU_NAMES = {
    "AGPL": ("(?:gnu )?(?:affero general public license|affero gpl|agpl)", ["3.0"]),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ["2.0", "2.1", "3.0"],
    ),
    "GPL": ("(?:gnu )?(?:general public license|gpl)", ["2.0", "3.0"]),
    "GFDL": ("(?:gnu )?(?:free documentation license|g?fdl)", ["1.2", "1.3"]),
}
_NUMBERED_NAMES = {
    "Artistic": ("artistic license", ["1.0", "2.0"]),
    "BSL": ("boost software license", ["1.0"]),
    "CDDL": ("(?:common development and distribution license|cddl)", ["1.0", "1.1"]),
    "EPL": ("eclipse public license", ["1.0", "2.0"]),
    "EUPL": ("(?:european union public license|eupl)", ["1.1", "1.2"]),
    "MPL": ("mozilla public license", ["1.1", "2.0"]),
    "OFL": ("(?:sil )?open font license", ["1.1"]),
}
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv\w*)",
}
_CC_KINDS = [(), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")]
_CC_VERSIONS = ["2.0", "3.0", "4.0"]


def _version_pattern(number: str) -> str:
    major, minor = number.split(".")
    digits = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    return rf"(?:version )?{digits}(?![\w.])"


def _build_name_patterns() -> dict[str, str]:
    """Map each license ID to a regex for its name. An unversioned ID denotes the license family."""
    patterns = {
        "MIT": "(?:mit|expat)(?= license| or | and | copyright| https?|$)",
        "ISC": "isc",
        "Zlib": "zlib",
        "Unlicense": "unlicense",
        "Apache-2.0": f"apache(?: software)?(?: license)? {_version_pattern('2.0')}",
        "Apache": r"apache(?: software)? license(?! (?:version )?\d)",
        "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "BSD": "bsd(?: style)? license",
        "WTFPL": "wtfpl",
        "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero|(?<=commons )zero)",
    }
    for family, (pattern, versions) in _NUMBERED_NAMES.items():
        pattern += f"(?: {family.lower()})?+"
        patterns[family] = rf"{pattern}(?! (?:version )?\d)"
        for version in versions:
            patterns[f"{family}-{version}"] = (
                f"(?:{pattern}|{family.lower()}) {_version_pattern(version)}"
            )
    for family, (pattern, versions) in _GNU_NAMES.items():
        pattern += "(?: [al]?gpl)?+(?: as published by the free software foundation)?+(?: either)?+"
        patterns[family] = rf"{pattern}(?! (?:version )?\d)"
        for version in versions:
            patterns[f"{family}-{version}-only"] = (
                f"{pattern} {_version_pattern(version)}(?!{_OR_LATER})"
            )
            patterns[f"{family}-{version}-or-later"] = (
                f"{pattern} {_version_pattern(version)}{_OR_LATER}"
            )
    for kind in _CC_KINDS:
        family = "-".join(["CC-BY", *kind])
        terms = "".join(f" {_CC_TERMS[term]}" for term in kind)
        pattern = f"(?:cc by|creative commons (?:attribution|by)){terms}"
        any_version = "|".join(map(_version_pattern, _CC_VERSIONS))
        patterns[family] = (
            f"{pattern}(?! (?:{'|'.join(_CC_TERMS.values())}|{any_version}))"
        )
        patterns |= {
            f"{family}-{version}": f"{pattern} {_version_pattern(version)}"
            for version in _CC_VERSIONS
        }
    return patterns


_NAME_PATTERNS = _build_name_patterns()

# Distinctive phrases from full license texts, and from notices that grant or reserve rights.
_CLAUSES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice(?: \w+){0,4} shall be included",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software",
    "isc_notice": "provided that the above copyright notice and this permission notice appear",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked",
    "unencumbered": "this is free and unencumbered software",
    "as_is": r"software is provided(?: \w+){0,8} as is",
    "public_domain": "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "rights_reserved": "all rights reserved",
    "no_copying": r"(?:copying|reproduction)(?: \w+){0,8} is(?: strictly)? prohibited",
    "gnu_verbatim": "permitted to copy and distribute verbatim copies of this license document",
    "apache_terms": "terms and conditions for use reproduction and distribution$",
    "end_of_terms": "end of terms and conditions",
    "lgpl_last_term": "permanent authorization for you to choose that version for the library",
    "gfdl_addendum": "addendum how to use this license for your documents",
    "mpl_last_exhibit": "exhibit b incompatible with secondary licenses notice",
    "cc0_waiver": "affirmer hereby overtly fully permanently irrevocably and unconditionally",
}

# A title contains only the license name, optionally repeated in parentheses, and an optional date.
_TITLE_TEMPLATE = (
    r"^(?=.*license)(?:the )?{}(?: (?:international|public|license|mit|isc|bsd))*+"
    r"(?:(?: \d+)? [a-z]+(?: \w+)? \d{{4}})?(?= copyright|$)"
)
_TITLE_NAME_PATTERNS = {
    license_id: pattern
    for license_id, pattern in _NAME_PATTERNS.items()
    if not license_id.endswith("-or-later")
}

SENTENCE_PATTERNS = {
    **_CLAUSES,
    **{
        f"under_{license_id}": f"{_LICENSED_UNDER} {pattern}"
        for license_id, pattern in _NAME_PATTERNS.items()
    },
    **{
        f"title_{license_id}": _TITLE_TEMPLATE.format(pattern)
        for license_id, pattern in _TITLE_NAME_PATTERNS.items()
    },
}

# Prefilter: every sentence above contains one of these, so other text can skip regex matching.
KEYWORDS = [
    "licen",
    "permission",
    "redistribution",
    "software",
    "source",
    "domain",
    "rights",
    "prohibited",
    "under",
    "governed",
    "covered",
    "subject",
    "terms",
    "library",
    "affirmer",
]


def _gnu_full_text_rule(family: str, number: str) -> tuple[str, str]:
    """Build the rule for a full GNU license text, including its trailing sample notice."""
    license_id = f"{family}-{number}"
    closing_clause = {"LGPL-3.0": "lgpl_last_term"}.get(license_id, "end_of_terms")
    closing_clause = "gfdl_addendum" if family == "GFDL" else closing_clause
    return (
        f"{license_id}-only",
        f"title_{license_id}-only gnu_verbatim ... {closing_clause} under_{license_id}-or-later?",
    )


# Each rule defines a license as a sequence of sentence IDs: "?" marks an optional sentence and
# "..." matches any sentences in between. Rules consume the sentences they match, so the longer of
# two similar rules must come first, and a full-text rule suppresses other licenses cited within it.
RULES = [
    *(
        _gnu_full_text_rule(family, version)
        for family, (_, versions) in _GNU_NAMES.items()
        for version in versions
    ),
    ("Apache-2.0", "title_Apache-2.0 apache_terms ... end_of_terms"),
    ("MPL-2.0", "title_MPL-2.0 ... mpl_last_exhibit"),
    ("CC0-1.0", "cc0_waiver"),
    (
        "BSD-4-Clause",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    (
        "BSD-3-Clause",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    ("BSD-2-Clause", "rights_reserved? bsd_grant bsd_source bsd_binary as_is?"),
    ("MIT", "rights_reserved? mit_grant mit_notice as_is?"),
    ("MIT-0", "rights_reserved? mit_grant as_is"),
    ("ISC", "rights_reserved? isc_grant isc_notice as_is?"),
    ("0BSD", "rights_reserved? isc_grant as_is"),
    ("Zlib", "rights_reserved? as_is? zlib_grant zlib_origin zlib_altered"),
    ("Unlicense", "unencumbered public_domain as_is?"),
    *(
        (license_id, f"rights_reserved? under_{license_id}")
        for license_id in _NAME_PATTERNS
    ),
    *(
        (license_id, f"title_{license_id} rights_reserved?")
        for license_id in _TITLE_NAME_PATTERNS
    ),
    ("LicenseRef-Public-Domain", "public_domain"),
    ("LicenseRef-All-Rights-Reserved", "rights_reserved no_copying?"),
    ("LicenseRef-All-Rights-Reserved", "no_copying"),
]

# Matches a negation and its scope: up to the next affirmative clause or the end of the sentence.
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|isn t|aren t)(?: be| been)?"
    r" (licensed|released|distributed|published|available|covered) (?:under|by)\b"
    r".*?(?= (?:but|however|rather|it is|and is)\b|$)"
)
