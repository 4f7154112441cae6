"""Test license detection. Copyright holders are fictional; some notices are deliberately altered."""

from rollbook.llm.__main__ import main
from rollbook.llm.license_rules import (
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
)
from rollbook.llm.licenses import scan_licenses
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support.tables import to_multiset, read_rows

BSD_GRANT = """ * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright\n * notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to
 * endorse or promote products derived from this software without prior written permission.
"""
BSD_DISCLAIMER = ' *\n * THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
CUSTOM_CLAUSE = " * 3. This licence ends on Tuesdays.\n"
LGPL_HEADER = """# This program is free software: you can redistribute it and/or modify it under the terms
# of the GNU Lesser General Public License as published by the Free Software Foundation, either
# version 2.1 of the License, or (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this.
The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

CASES = [
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER,
        ["All-Rights-Reserved"],
        "reserved",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + CUSTOM_CLAUSE
        + BSD_DISCLAIMER,
        ["All-Rights-Reserved"],
        "reserved",
    ),
    (MIT, ["MIT"], "permissive"),
    (LGPL_HEADER, ["LGPL-2.1-or-later"], "copyleft"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"], "copyleft"),
    ("Released under the AGPLv3.", ["AGPL-3.0-only"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!! Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        "Text: CC BY-SA 4.0. Photos: CC BY-NC-ND 4.0.",
        ["CC-BY-NC-ND", "CC-BY-SA"],
        "non_commercial",
    ),
    ("This is not licensed under the MIT License.", [], None),
    ("She studied at MIT and lost her driving licence.", [], None),
    (
        f"{LONG_TEXT}\nLicensed under the Apache License, Version 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
]


def test_rules_use_exactly_the_defined_patterns_and_categories():
    assert {name for rule in LICENSE_RULES for name in rule.sentences.split()} == set(
        SENTENCE_PATTERNS
    )
    assert {rule.terms for rule in LICENSE_RULES} == set(LICENSE_CATEGORIES)


def test_detects_licenses_by_sentence_sequence(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    results = sorted(scan_licenses(create_documents_df(spark, rows)).collect())
    assert [(row.licenses, row.terms) for row in results] == [
        case[1:] for case in CASES
    ]
    assert results[0].unmatched == []
    assert results[3].unmatched == [
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "unknown",
        "as_is",
    ]
    assert results[4].sentence_ids == ["mit_grant", "mit_notice", "as_is"]


def test_detects_no_licenses_in_edge_case_rows_or_empty_input(spark):
    result_df = scan_licenses(create_documents_df(spark, EDGE_CASE_ROWS))
    assert to_multiset(result_df) == to_multiset(
        (doc_id, [], None, [], []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_cli_detects_license_notices_in_documents(spark, medium_data, tmp_path):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
    }
    main(["document_licenses", medium_data, f"{tmp_path}/found"])
    licenses_by_doc = {
        row.doc_id: row.licenses
        for row in spark.read.parquet(f"{tmp_path}/found").collect()
    }
    for row in read_rows(medium_data, "documents"):
        expected = {
            name for notice, name in license_by_notice.items() if notice in row["text"]
        }
        assert (
            expected
            <= set(licenses_by_doc[row["doc_id"]])
            <= set(license_by_notice.values())
        )
        has_license_keyword = any(
            word in row["text"].lower() for word in ("under", "rights")
        )
        assert has_license_keyword or not licenses_by_doc[row["doc_id"]]
