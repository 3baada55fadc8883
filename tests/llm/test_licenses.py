"""Tests for licence detection on hand-labelled notices with fictional owners and years."""

import re

from feedmart.llm.license_rules import COMMON_LICENSES, LicenseRule, LicenseRuleSet
from feedmart.llm.licenses import scan_licenses
from feedmart.llm.queries import license_notices
from tests.comparing import collect_sorted
from tests.llm.building import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

BSD_2 = """/* Copyright (c) 2011 Example Org.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation and/or other materials.
"""
NO_ENDORSEMENT = """ * 3. Neither the name of Example Org nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy.\n"
MIT_NOTICE = (
    "# The above copyright notice and this permission notice shall be included in it.\n"
)
AS_IS = '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'

NOTICES = {
    BSD_2: ["BSD-2-Clause"],
    BSD_2 + NO_ENDORSEMENT: ["BSD-3-Clause"],
    MIT_GRANT + MIT_NOTICE + AS_IS: ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    MIT_NOTICE + MIT_GRANT: [],
    MIT_GRANT + "Except on Sundays. " + MIT_NOTICE: [],
    'Licensed under the Apache License, Version 2.0 (the "License"); see there.': [
        "Apache-2.0"
    ],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
    "License as published by the Free Software Foundation; either version 2.1.": [
        "LGPL-2.1"
    ],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "Distributed under the GPL.": ["LicenseRef-GPL"],
    "AVAILABLE UNDER THE APACHE LICENCE 2.0": ["Apache-2.0"],
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License.": [
        "CC-BY-SA-4.0"
    ],
    "junk$$$ more%%%\nAll rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    "All rights reserved. Released under the MIT License.": ["MIT"],
    "Released under MIT. Licensed under GPLv2. Released under MIT.": ["GPL-2.0", "MIT"],
    "This file is not licensed under the MIT License.": [],
    "She studied the MIT License. It was published under Mitchell.": [],
}


def test_detects_licenses_by_sentence_sequence(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert dict(scanned_df.select("text", "licenses").collect()) == NOTICES
    bsd_3_df = scanned_df.filter("doc_id = 1")
    assert collect_sorted(
        bsd_3_df, "license", "license_category", "license_sentences"
    ) == [
        (
            "BSD-3-Clause",
            "permissive",
            [
                "Copyright",
                "Reserved",
                "BsdGrant",
                "BsdSource",
                "BsdBinary",
                "BsdEndorsement",
            ],
        )
    ]


def test_keyword_prefilter_keeps_all_known_sentences(spark):
    unfiltered_rules = LicenseRuleSet(
        COMMON_LICENSES.sentences, ("",), COMMON_LICENSES.rules
    )
    notices_df = documents(spark, enumerate(NOTICES))
    assert collect_sorted(scan_licenses(notices_df)) == collect_sorted(
        scan_licenses(notices_df, unfiltered_rules)
    )
    for pattern in COMMON_LICENSES.sentences.values():
        assert any(keyword in pattern for keyword in COMMON_LICENSES.cues)


def test_rules_reference_only_known_sentences():
    referenced = set(
        re.findall(
            r"[\w.-]+", " ".join(rule.sequence for rule in COMMON_LICENSES.rules)
        )
    )
    assert referenced <= COMMON_LICENSES.sentences.keys()


def test_supports_custom_rule_set(spark):
    rule_set = LicenseRuleSet(
        {"Ask": "ask first"},
        ("ask",),
        (LicenseRule("Polite", "restricted", "Ask Ask+"),),
    )
    docs_df = documents(spark, [(1, "Ask first."), (2, "Ask first! ASK, first.")])
    assert collect_sorted(scan_licenses(docs_df, rule_set), "doc_id", "license") == [
        (1, None),
        (2, "Polite"),
    ]


def test_scans_full_text_and_handles_edge_cases(spark):
    long_text = prose(200_000, 1) + "\nReleased under the MIT License."
    rows = [(1, None), (2, ""), (2, ""), (None, long_text)]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted(
        scanned_df, "doc_id", "license", "licenses", "identifiers"
    ) == [
        (None, "MIT", ["MIT"], "mine"),
        (1, None, [], "mine"),
        *[(2, None, [], "mine")] * 2,
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_substring_search(spark, corpus_folder, plan_of):
    license_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Apache License, Version 2.0": "Apache-2.0",
        "MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        row["doc_id"]: [
            name for phrase, name in license_by_phrase.items() if phrase in row["text"]
        ]
        for row in read_table_rows(corpus_folder, "documents")
    }
    result_df = license_notices(spark, corpus_folder)
    assert dict(result_df.select("doc_id", "licenses").collect()) == expected
    assert any(expected.values()) and "Python" not in plan_of(result_df)
