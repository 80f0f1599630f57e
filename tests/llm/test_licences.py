"""Test classification of licence notices by sentence order. The copyright holders are fictional."""

from tests.llm.samples import make_corpus, make_documents_df
from tests.support import collect_sorted_rows
from tollbook.llm.licence_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from tollbook.llm.licences import scan_licences

BSD = """# Copyright (c) 2011 Example Holder
# All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.
# 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display this: By us.\n"
ENDORSEMENT_CLAUSE = (
    "4. No name may be used to endorse or promote products\nderived from this software."
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
APACHE = "Licensed under the Apache License, Version 2.0."
GNU = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public\n"
    "License as published by the Free Software Foundation; either version {} of the License."
)

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE, ["BSD-4-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, ["unrecognised"], "unrecognised"),
    (
        MIT_GRANT + "Use it for good only. " + MIT_NOTICE,
        ["unrecognised"],
        "unrecognised",
    ),
    (GNU.format("Lesser General", "2.1"), ["LGPL-2.1"], "copyleft"),
    (GNU.format("General", "2"), ["GPL-2.0"], "copyleft"),
    (
        GNU.format("General", "3").replace("software;", "software:"),
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: MIT\nint main()", ["MIT"], "permissive"),
    (
        "RELEASED   under the MIT Licence! Again: released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        f"{APACHE}\nLicensed under CC BY-NC 4.0.",
        ["Apache-2.0", "CC-BY-NC"],
        "restricted",
    ),
    (
        "Available under Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Licensed under the Example Holder Community License.",
        ["unrecognised"],
        "unrecognised",
    ),
    (
        "Some words.\nAll rights reserved.\nMore words.",
        ["all-rights-reserved"],
        "restricted",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    ("They studied at MIT and got a driving license under a tree.", [], "none"),
    (
        "Word after word. " * 30_000 + "Dedicated to the public domain.",
        ["public-domain"],
        "public-domain",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


def test_classifies_licence_notices(spark):
    actual = sorted(
        scan_licences(make_corpus(spark, [text for text, *_ in CASES])).collect()
    )
    assert [(row.licences, row.category) for row in actual] == [
        tuple(expected) for _, *expected in CASES
    ]
    assert actual[0].sentence_ids == [
        "Copyright",
        "Reserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
    ]


def test_cue_prefilter_does_not_change_results(spark):
    # These notices are synthetic.
    short_notices = {
        "This dataset is released as CC BY-NC 4.0.": "CC-BY-NC",
        "The code is distributed as GPL v3.": "GPL-3.0",
        "Images are available as CC0.": "CC0",
        "PUBLISHED as CC BY-SA.": "CC-BY-SA",
        "Provided as Apache 2.0.": "Apache-2.0",
        "This file is subject to the terms of the MPL 2.0.": "MPL-2.0",
    }
    docs = make_corpus(spark, [*short_notices, *(text for text, *_ in CASES)])
    actual = sorted(scan_licences(docs).collect())
    assert [row.licences for row in actual[: len(short_notices)]] == [
        [licence] for licence in short_notices.values()
    ]
    assert actual == sorted(scan_licences(docs, cue="").collect())


def test_first_matching_rule_takes_precedence(spark):
    docs = make_documents_df(spark, [{"doc_id": 1, "text": MIT_GRANT + MIT_NOTICE}] * 2)
    rules = [("short", "MitGrant"), ("long", "MitGrant MitNotice")]
    assert (
        collect_sorted_rows(scan_licences(docs, rules), "licences")
        == [(["short"],)] * 2
    )
    assert (
        collect_sorted_rows(scan_licences(docs, rules[::-1]), "licences")
        == [(["long"],)] * 2
    )
    assert scan_licences(make_corpus(spark, [])).isEmpty()


def test_rules_are_consistent_with_patterns_and_categories():
    assert {token.rstrip("?") for _, rule in RULES for token in rule.split()} <= {
        *SENTENCE_PATTERNS,
        "_",
    }
    assert {licence for licence, _ in RULES} == {
        licence for licences in CATEGORIES.values() for licence in licences
    }
