"""Tests for licence detection. The notices are abridged and their authors are fictional."""

import random
import re

from acquaint.llm.licence_rules import RULES, SENTENCE_PATTERNS
from acquaint.llm.licence_scan import find_licences
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import to_multiset, get_executed_plan

MIT = [
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of it.",
    "The above copyright notice and this permission notice shall be\nincluded in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
BSD = [
    "Copyright (c) 2020 Ann Example. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\nmodification, are free:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither name may be used to endorse or promote products derived from this software.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".',
]
GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation; either version {} of the"
    " License, or any later version."
)


def to_block_comment(lines: list[str]) -> str:
    return "\n".join(lines).replace("\n", "\n * ")


def classify_licences(spark, texts) -> list[tuple]:
    results = (
        find_licences(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [(row.category, *row.licences) for row in results]


def test_detects_licences_by_sentence_sequence(spark):
    modified_mit = [*MIT[:2], "The Software shall be used for fun.", MIT[2]]
    cases = {
        " ".join(MIT): ("permissive", "MIT"),
        to_block_comment(MIT): ("permissive", "MIT"),
        f"{MIT[0]} {generate_prose(1, 9)}. {MIT[1]} {MIT[2]}": ("permissive", "MIT"),
        " ".join(MIT[::2]): ("permissive", "MIT-0"),
        " ".join(MIT[::-1]): ("unknown",),
        " ".join(modified_mit): ("unknown",),
        to_block_comment(BSD): ("permissive", "BSD-3-Clause"),
        to_block_comment(BSD[:4] + BSD[5:]): ("permissive", "BSD-2-Clause"),
        GNU.format("General", "2"): ("copyleft", "GPL-2.0"),
        GNU.format("Lesser General", "2.1"): ("copyleft", "LGPL-2.1"),
        "It is licensed under the GNU General Public License, version 3.": (
            "copyleft",
            "GPL-3.0",
        ),
        "Released under GPLv3+": ("copyleft", "GPL-3.0"),
        "Subject to the terms of the Mozilla Public License, v. 2.0.": (
            "copyleft",
            "MPL-2.0",
        ),
        "// SPDX-License-Identifier: Apache-2.0": ("permissive", "Apache-2.0"),
        "LICENCED | UNDER | THE | APACHE | LICENCE, | VERSION | 2.0.": (
            "permissive",
            "Apache-2.0",
        ),
        "Licensed under CC BY 4.0.": ("permissive", "CC-BY"),
        "Licensed under CC BY-NC 4.0.": ("restricted", "CC-BY-NC"),
        "Licensed under CC BY-NC-SA 4.0.": ("restricted", "CC-BY-NC-SA"),
        f"{' '.join(MIT)} Art: all rights reserved": (
            "proprietary",
            "MIT",
            "All-Rights-Reserved",
        ),
        f"{generate_prose(2, LONG_DOC_WORD_COUNT)}\nReleased under the MIT License."
        * 2: ("permissive", "MIT"),
        "This is not licensed under the MIT License.": ("unknown",),
        "They studied software under a tree at MIT.": ("none",),
    }
    results = (
        find_licences(make_documents_df(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.category, *row.licences) for row in results] == list(cases.values())
    assert results[5].sentence_ids == ["mit_grant", "mit_notice", "unknown", "as_is"]


def test_detects_long_licences_by_opening_text_not_title_alone(spark):
    verbatim_clause = "Everyone is permitted to copy and distribute verbatim copies\nof this license text."
    lgpl_title = "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"
    gfdl_title = "GNU Free Documentation License\nVersion 1.3, 3 November 2008"
    apache_title = "Apache License\nVersion 2.0, January 2004"
    apache_terms = '1. Definitions. "License" shall mean the terms and conditions for use, reproduction.'
    epl_terms = (
        "THE PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE."
    )
    cases = {
        f"{lgpl_title}\n\nCopyright (C) 2007 Example, Inc.\n{verbatim_clause}": (
            "copyleft",
            "LGPL-3.0",
        ),
        " ".join(f"{lgpl_title} {verbatim_clause}".split()): ("copyleft", "LGPL-3.0"),
        f"{gfdl_title}\n\n{verbatim_clause}": ("copyleft", "GFDL-1.3"),
        f"{apache_title}\n\n{apache_terms}": ("permissive", "Apache-2.0"),
        f"Eclipse Public License - v 1.0\n\n{epl_terms}": ("copyleft", "EPL-1.0"),
        f"They discussed the {apache_title}.": ("unknown",),
        f"{verbatim_clause}\n\n{lgpl_title}": ("unknown",),
    }
    assert classify_licences(spark, cases) == list(cases.values())


def test_rights_reserved_within_open_source_licence_is_not_proprietary(spark):
    psf_notice = 'PSF hereby grants Licensee a nonexclusive license if "All Rights Reserved" is kept.'
    mpl_header = [
        "This file is subject to the Mozilla Public License Version 1.1.",
        "You may obtain a copy of the License from its authors.",
        'Software distributed under the License is distributed on an "AS IS" basis.',
        "See the License for the specific language governing rights and limitations.",
        "Portions are Copyright (C) 2001 Ann Example. All Rights Reserved.",
    ]
    cases = {
        psf_notice: ("permissive", "PSF-2.0"),
        to_block_comment(mpl_header): ("copyleft", "MPL-1.1"),
        f"{psf_notice} Art: all rights reserved.": (
            "proprietary",
            "PSF-2.0",
            "All-Rights-Reserved",
        ),
    }
    assert classify_licences(spark, cases) == list(cases.values())


def test_random_sentence_sequences_match_reference_implementation(spark):
    bsd_ids = [
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "bsd_endorsement",
        "as_is",
    ]
    mit_ids = ["mit_grant", "mit_notice", "as_is"]
    extra_sentences = {
        "under_ISC": "Released under the ISC licence.",
        "unknown": "Ask for permission.",
    }
    text_by_id = dict(zip(bsd_ids + mit_ids, BSD + MIT)) | extra_sentences

    def find_reference_licences(sentence_ids: list[str]) -> list[str]:
        remaining, matched = list(sentence_ids), {}
        for rule in RULES:
            for start, end in [
                (i, i + len(rule.sentences)) for i in range(len(remaining))
            ]:
                if tuple(remaining[start:end]) == rule.sentences:
                    matched[rule.licence] = True
                    start -= remaining[start - 1 : start] == ["rights_reserved"]
                    remaining[start:end] = ["used"] * (end - start)
        return list(matched)

    rng, sequences = random.Random(1), []
    for i in range(400):
        fragments = rng.choices(
            [bsd_ids, mit_ids, *[[name] for name in text_by_id]], k=i % 9
        )
        sequences.append(
            [name for fragment in fragments for name in fragment if rng.random() < 0.9]
        )
    texts = [
        to_block_comment(
            [f"{text_by_id[name]} {generate_prose(name, 5)}." for name in seq]
        )
        for seq in sequences
    ]
    results = (
        find_licences(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sentence_ids for row in results] == sequences
    assert [row.licences for row in results] == [
        find_reference_licences(seq) for seq in sequences
    ]


def test_rules_use_known_sentences_and_do_not_shadow_later_rules():
    sequences = [f" {' '.join(rule.sentences)} " for rule in RULES]
    assert {name for rule in RULES for name in rule.sentences} == set(SENTENCE_PATTERNS)
    assert not [
        a for i, a in enumerate(sequences) for b in sequences[i + 1 :] if a in b
    ]


def test_edge_case_rows_have_no_licence_and_plan_has_no_python_udf_or_shuffle(
    odd_docs, no_docs
):
    result_df = find_licences(odd_docs)
    rows = [
        (row.doc_id, row.category, *row.licences, *row.sentence_ids)
        for row in result_df.collect()
    ]
    assert to_multiset(*rows) == to_multiset(
        *[(row[0], "none") for row in make_edge_case_rows()]
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    assert find_licences(no_docs).collect() == []
