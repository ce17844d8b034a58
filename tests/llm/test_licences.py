"""Tests for licence detection on realistic notices. The copyright holders are fictitious."""

import pytest

from kerbstone.llm import queries
from kerbstone.llm.licence_rules import Rule
from kerbstone.llm.licences import scan_licences
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_data_dir, get_executed_plan, read_rows

BSD_HEADER = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = " * No name may be used to endorse or promote products derived from this software.\n"
WARRANTY_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS", WITHOUT WARRANTIES.\n'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
GNU_NOTICE = """# You can redistribute it and/or modify it under the terms of the GNU Lesser General
# Public License as published by the Free Software Foundation; either version 2.1 of the
# License, or (at your option) any later version."""

NOTICES = {
    BSD_HEADER
    + NON_ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD_HEADER + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    f"{BSD_HEADER} * 3. A licence fee is due.\n{WARRANTY_DISCLAIMER}": (
        ["All-Rights-Reserved"],
        "reserved",
    ),
    f"{MIT_GRANT}Some other remark. {MIT_NOTICE}": (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    GNU_NOTICE: (["LGPL-2.1-or-later"], "copyleft"),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "distributed under GPLv2+": (["GPL-2.0-or-later"], "copyleft"),
    "Released under the GPL.": (["GPL"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0;": (["Apache-2.0"], "permissive"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 Licence": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "Licenced under CC BY 2.5": (["CC-BY-2.5"], "permissive"),
    "Licence: CC0": (["CC0-1.0"], "public-domain"),
    "Released under the MIT License. Photos licensed under CC BY-SA 3.0.": (
        ["CC-BY-SA-3.0", "MIT"],
        "copyleft",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "I understand that MIT is in a domain of its own.": ([], "none"),
}


def test_detects_licences_and_terms_in_notices(spark):
    actual = sorted(scan_licences(documents(spark, enumerate(NOTICES))).collect())
    assert [(row.licences, row.terms) for row in actual] == list(NOTICES.values())
    assert actual[1].sentence_ids[:3] == [
        "copyright",
        "all-rights-reserved",
        "bsd-grant",
    ]


def test_earlier_rule_consumes_matched_sentences(spark):
    sentences = {"a": "first license", "b": "second license"}
    rule_ab = Rule("Both", "copyleft", "a b")
    rule_a = Rule("One", "permissive", "a")
    docs = documents(spark, [(1, "First license. Second license.")])
    assert scan_licences(docs, sentences, [rule_ab, rule_a]).first().licences == [
        "Both"
    ]
    assert scan_licences(docs, sentences, [rule_a, rule_ab]).first().licences == ["One"]
    with pytest.raises(ValueError, match="unknown sentences"):
        scan_licences(docs, sentences, [Rule("Lost", "permissive", "c")])


def test_handles_edge_case_rows_and_notice_at_end_of_long_document(spark):
    long_row = (
        None,
        f"{generate_text(1, 90_000)}\n{' ' * 50_000}\nReleased under the MIT License.",
    )
    result_df = scan_licences(
        documents(spark, [*make_edge_case_rows(), long_row, long_row])
    ).select("doc_id", "terms")
    assert_rows(
        result_df,
        [(doc_id, "none") for doc_id, _ in make_edge_case_rows()]
        + [(None, "permissive")] * 2,
    )


def test_query_scans_sample_data_without_python_udfs_or_shuffle(spark):
    data_dir = get_data_dir("sf0.01")
    licence_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = [
        (
            row["doc_id"],
            [
                name
                for phrase, name in licence_by_phrase.items()
                if phrase in row["text"]
            ],
        )
        for row in read_rows(data_dir, "documents")
    ]
    result_df = queries.declared_licences(spark, data_dir).select("doc_id", "licences")
    assert_rows(result_df, expected)
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
