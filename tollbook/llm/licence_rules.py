"""Licence detection rules: sentence patterns for common notices, and the sequences that identify each licence."""

_GRANT_VERBS = "licensed|released|distributed|published|available|provided"
_GRANT = (
    r"^(?!.*\b(?:not|never|no longer) (?:\w+ ){0,2}under\b)"
    rf".*\b(?:{_GRANT_VERBS}|spdx license identifier)\b.{{0,60}}?\b"
)
_VERSION = r" (?:license )?(?:version |v ?)?"
_GNU_TERMS = r"is free software you can redistribute it and or modify it under the terms of the gnu "
_CREATIVE_COMMONS = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r" (?:nc|non ?commercial)"
_SHARE_ALIKE = r" (?:sa|share ?alike)"
_NO_DERIVATIVES = r" (?:nd|no ?deriv\w*)"


def _gnu_pattern(name: str, abbreviation: str, version: str) -> str:
    notice = rf"{_GNU_TERMS}{name} public license .{{0,80}}?version {version}\b"
    return rf"{notice}|{_GRANT}(?:gnu {name} public license|{abbreviation}) ?(?:version |v ?)?{version}\b"


# Prefilter: every sentence below contains one of these keywords, so other sentences can skip pattern matching.
KEYWORD_PATTERN = f"licen[sc]|copyright|rights|permission|redistribut|warrant|domain|under|endorse|advertising|©|terms|{_GRANT_VERBS}"

# Maps sentence labels to regexes over the normalised sentence. The first matching pattern determines the label.
SENTENCE_PATTERNS = {
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": r"the above copyright notice and this permission notice shall be included in all copies",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "Unlicense": r"this is free and unencumbered software released into the public domain",
    "Agpl3": _gnu_pattern("affero general", "agpl", "3"),
    "Lgpl3": _gnu_pattern("lesser general", "lgpl", "3"),
    "Lgpl21": _gnu_pattern("lesser general", "lgpl", "2 1"),
    "Gpl3": _gnu_pattern("general", "gpl", "3"),
    "Gpl2": _gnu_pattern("general", "gpl", "2"),
    "Apache2": rf"{_GRANT}apache{_VERSION}2\b",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "Mpl2": rf"(?:subject to the terms of the |{_GRANT})(?:mozilla public|mpl){_VERSION}2\b",
    "Mit": rf"{_GRANT}(?:mit license\b|(?<=under |identifier )mit$)",
    "Isc": rf"{_GRANT}(?:isc license\b|(?<=under |identifier )isc$)",
    "Bsd3": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "Bsd2": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "CcByNcSa": rf"{_GRANT}{_CREATIVE_COMMONS}{_NON_COMMERCIAL}{_SHARE_ALIKE}\b",
    "CcByNcNd": rf"{_GRANT}{_CREATIVE_COMMONS}{_NON_COMMERCIAL}{_NO_DERIVATIVES}\b",
    "CcByNc": rf"{_GRANT}{_CREATIVE_COMMONS}{_NON_COMMERCIAL}\b",
    "CcBySa": rf"{_GRANT}{_CREATIVE_COMMONS}{_SHARE_ALIKE}\b",
    "CcByNd": rf"{_GRANT}{_CREATIVE_COMMONS}{_NO_DERIVATIVES}\b",
    "CcBy": rf"{_GRANT}{_CREATIVE_COMMONS}\b",
    "CcZero": rf"{_GRANT}(?:cc0|creative commons zero)\b",
    "PublicDomain": r"(?<!not )\b(?:released|dedicated|placed) (?:in|into|to) the public domain\b",
    "OtherGrant": rf"{_GRANT}under .{{0,80}}\blicense\b|^spdx license identifier\b",
    "NoWarranty": r"\bas is\b.{0,60}\bwarrant|\bwithout any warranty\b",
    "Reserved": r"\ball rights reserved$",
    "Copyright": r"^copyright (?:c )?\d{4}\b",
}

# Licences and the sequence of sentence labels that identifies each, most specific first. A trailing "?" marks
# a sentence as optional, and "_" matches a run of unrecognised sentences. A sentence matches at most one rule.
RULES = (
    ("BSD-4-Clause", "BsdGrant BsdSource BsdBinary BsdAdvertising _? BsdEndorsement"),
    ("BSD-3-Clause", "BsdGrant BsdSource BsdBinary _? BsdEndorsement"),
    ("BSD-2-Clause", "BsdGrant BsdSource BsdBinary"),
    ("MIT", "MitGrant MitNotice NoWarranty?"),
    ("ISC", "IscGrant NoWarranty?"),
    ("Apache-2.0", "Apache2 ApacheCopy?"),
    ("BSD-3-Clause", "Bsd3"),
    ("BSD-2-Clause", "Bsd2"),
    ("MIT", "Mit"),
    ("ISC", "Isc"),
    ("AGPL-3.0", "Agpl3 NoWarranty?"),
    ("LGPL-3.0", "Lgpl3 NoWarranty?"),
    ("LGPL-2.1", "Lgpl21 NoWarranty?"),
    ("GPL-3.0", "Gpl3 NoWarranty?"),
    ("GPL-2.0", "Gpl2 NoWarranty?"),
    ("MPL-2.0", "Mpl2"),
    ("CC-BY-NC-SA", "CcByNcSa"),
    ("CC-BY-NC-ND", "CcByNcNd"),
    ("CC-BY-NC", "CcByNc"),
    ("CC-BY-SA", "CcBySa"),
    ("CC-BY-ND", "CcByNd"),
    ("CC-BY", "CcBy"),
    ("CC0", "CcZero"),
    ("Unlicense", "Unlicense"),
    ("public-domain", "PublicDomain"),
    ("unrecognised", "OtherGrant"),
    ("unrecognised", "BsdGrant"),
    ("unrecognised", "MitGrant"),
    ("all-rights-reserved", "Reserved"),
)

# Licences grouped by reuse category, from most to least restrictive.
CATEGORIES = {
    "restricted": (
        "all-rights-reserved",
        "CC-BY-NC-SA",
        "CC-BY-NC-ND",
        "CC-BY-NC",
        "CC-BY-ND",
    ),
    "unrecognised": ("unrecognised",),
    "copyleft": (
        "AGPL-3.0",
        "LGPL-3.0",
        "LGPL-2.1",
        "GPL-3.0",
        "GPL-2.0",
        "MPL-2.0",
        "CC-BY-SA",
    ),
    "permissive": (
        "BSD-4-Clause",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "MIT",
        "ISC",
        "Apache-2.0",
        "CC-BY",
    ),
    "public-domain": ("CC0", "Unlicense", "public-domain"),
}
