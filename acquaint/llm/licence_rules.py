"""Sentence patterns and sentence sequence rules for licence detection.

Patterns are matched against normalised sentences: lower case, single spaces, no punctuation,
American spelling and bare version numbers. For example, "Licence, v2.0" becomes "license 2".
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class LicenceRule:
    """Assigns ``licence`` to any text that contains ``sentences`` consecutively."""

    licence: str
    category: str
    sentences: tuple[str, ...]


# Prefilter: sentences with none of these keywords are treated as ordinary prose and skipped.
LEGAL_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "distribut",
    "warrant",
    "public domain",
    "software",
    "under",
)

# Patterns for sentences in licence texts and notices, keyed by sentence ID.
CLAUSE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": "permission to use copy modify and (or )?distribute this software for any purpose",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "as_is": "software is provided (by .{1,80} )?as is",
    "dedication": "(?<!not )(released|dedicated|placed) (in|into|to) the public domain",
    "unlicense_grant": "anyone is free to copy modify publish use compile sell or distribute",
    "boost_grant": "permission is hereby granted free of charge to any person or organization",
    "boost_notice": "the copyright notices in the software and this entire statement",
    "psf_grant": "psf hereby grants licensee a nonexclusive",
    "cnri_grant": "cnri hereby grants licensee a nonexclusive",
    "artistic_intent": "to state the conditions under which a package may be copied",
    "artistic_sharing": "recipients of the item may redistribute it under the same conditions",
    "apache_terms": "license shall mean the terms and conditions for use reproduction",
    "eclipse_terms": "program is provided under the terms of this eclipse public license",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "obtain_copy": "you may obtain a copy of the license",
    "as_is_basis": "distributed under the license is distributed on an as is basis",
    "see_licence": "see the license for the specific language governing",
    "rights_reserved": "all rights reserved",
}

# Full copies of long licences are identified by their header:
# (category, title pattern, ID of the first legal sentence).
LICENCE_HEADERS = {
    "Apache-2.0": ("permissive", "apache license 2 january 2004", "apache_terms"),
    "EPL-1.0": ("copyleft", "(?<!the )eclipse public license 1", "eclipse_terms"),
    "EPL-2.0": ("copyleft", "(?<!the )eclipse public license 2", "eclipse_terms"),
    "GPL-1.0": (
        "copyleft",
        "gnu general public license 1 february 1989",
        "gnu_verbatim",
    ),
    "GPL-2.0": ("copyleft", "gnu general public license 2 june 1991", "gnu_verbatim"),
    "GPL-3.0": (
        "copyleft",
        "gnu general public license 3 29 june 2007",
        "gnu_verbatim",
    ),
    "LGPL-2.0": (
        "copyleft",
        "library general public license 2 june 1991",
        "gnu_verbatim",
    ),
    "LGPL-2.1": (
        "copyleft",
        r"lesser general public license 2\.1 february 1999",
        "gnu_verbatim",
    ),
    "LGPL-3.0": (
        "copyleft",
        "lesser general public license 3 29 june 2007",
        "gnu_verbatim",
    ),
    "AGPL-3.0": (
        "copyleft",
        "affero general public license 3 19 november 2007",
        "gnu_verbatim",
    ),
    "GFDL-1.2": (
        "copyleft",
        r"free documentation license 1\.2 november 2002",
        "gnu_verbatim",
    ),
    "GFDL-1.3": (
        "copyleft",
        r"free documentation license 1\.3 3 november 2008",
        "gnu_verbatim",
    ),
}

_GNU_VERSION_PATTERN = "( as published by the free software foundation)?( either)?"
_GPL_PATTERN = f"(gnu )?(general public license( gpl)?|gpl){_GNU_VERSION_PATTERN}"
_LGPL_PATTERN = f"(gnu )?((lesser|library) general public license( lgpl)?|lgpl){_GNU_VERSION_PATTERN}"
_CC_BY_PATTERN = "(cc by|creative commons attribution)"
_NC = "(nc|non ?commercial)"
_SA = "(sa|share ?alike)"
_ND = "(nd|no ?deriv(ative)?s)"

# Licences that can be declared by name in a single sentence: (category, name pattern).
LICENCE_NAMES = {
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|3 clause bsd|(new|modified) bsd"),
    "Apache-2.0": ("permissive", "apache (software )?(license )?2"),
    "BSL-1.0": ("permissive", "boost software license|bsl 1"),
    "PSF-2.0": ("permissive", "(python software foundation license|psf) 2"),
    "MPL-1.1": ("copyleft", r"(mozilla public license|mpl) 1\.1"),
    "MPL-2.0": ("copyleft", "(mozilla public license|mpl) 2"),
    "EPL-1.0": ("copyleft", "(eclipse public license|epl) 1"),
    "EPL-2.0": ("copyleft", "(eclipse public license|epl) 2"),
    "GPL-2.0": ("copyleft", f"{_GPL_PATTERN} 2"),
    "GPL-3.0": ("copyleft", f"{_GPL_PATTERN} 3"),
    "LGPL-2.0": ("copyleft", f"{_LGPL_PATTERN} 2"),
    "LGPL-2.1": ("copyleft", rf"{_LGPL_PATTERN} 2\.1"),
    "LGPL-3.0": ("copyleft", f"{_LGPL_PATTERN} 3"),
    "AGPL-3.0": ("copyleft", "(gnu )?(affero general public license|agpl)"),
    "Unlicense": ("public_domain", "unlicense"),
    "CC0-1.0": ("public_domain", "cc0|creative commons (cc0|zero)"),
    "CC-BY": ("permissive", f"{_CC_BY_PATTERN}(?! ({_NC}|{_SA}|{_ND}) )"),
    "CC-BY-SA": ("copyleft", f"{_CC_BY_PATTERN} {_SA}"),
    "CC-BY-ND": ("restricted", f"{_CC_BY_PATTERN} {_ND}"),
    "CC-BY-NC": ("restricted", f"{_CC_BY_PATTERN} {_NC}(?! ({_SA}|{_ND}) )"),
    "CC-BY-NC-SA": ("restricted", f"{_CC_BY_PATTERN} {_NC} {_SA}"),
    "CC-BY-NC-ND": ("restricted", f"{_CC_BY_PATTERN} {_NC} {_ND}"),
}

# Phrases that must precede a licence name for it to count as a grant.
_GRANT_PATTERN = (
    "(?<!not )((licensed|released|distributed|available|provided|published|modify it) under"
    "|subject to|governed by|spdx license identifier) "
    "(the terms (and conditions )?of )?(the |an? )?"
)

SENTENCE_PATTERNS = {
    **CLAUSE_PATTERNS,
    **{f"title_{licence}": title for licence, (_, title, _) in LICENCE_HEADERS.items()},
    **{
        f"under_{licence}": f"{_GRANT_PATTERN}({name})"
        for licence, (_, name) in LICENCE_NAMES.items()
    },
}

_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")
_FILE_HEADER_CLAUSES = ("obtain_copy", "as_is_basis", "see_licence")

# Order matters: a match consumes its sentences, so a longer rule must precede any rule it contains.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_endorsement", "as_is")
    ),
    LicenceRule("BSD-2-Clause", "permissive", (*_BSD_CLAUSES, "as_is")),
    LicenceRule("MIT", "permissive", ("mit_grant", "mit_notice", "as_is")),
    LicenceRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenceRule("ISC", "permissive", ("isc_grant", "as_is")),
    LicenceRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    LicenceRule("BSL-1.0", "permissive", ("boost_grant", "boost_notice", "as_is")),
    LicenceRule("Artistic-1.0", "copyleft", ("artistic_intent", "artistic_sharing")),
    # These three licences include "all rights reserved" in their own text.
    LicenceRule("PSF-2.0", "permissive", ("psf_grant", "rights_reserved")),
    LicenceRule("CNRI", "permissive", ("cnri_grant", "rights_reserved")),
    LicenceRule(
        "MPL-1.1",
        "copyleft",
        ("under_MPL-1.1", *_FILE_HEADER_CLAUSES, "rights_reserved"),
    ),
    *(
        LicenceRule(licence, category, (f"title_{licence}", first_clause))
        for licence, (category, _, first_clause) in LICENCE_HEADERS.items()
    ),
    LicenceRule("Unlicense", "public_domain", ("dedication", "unlicense_grant")),
    LicenceRule("Public-Domain", "public_domain", ("dedication",)),
    *(
        LicenceRule(licence, category, (f"under_{licence}",))
        for licence, (category, _) in LICENCE_NAMES.items()
    ),
    LicenceRule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)

# Many open-source licences start with this sentence, so it is treated as part of any licence it
# directly precedes.
PREAMBLE_SENTENCE_ID = "rights_reserved"
