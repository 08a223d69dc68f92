"""Test that license detection ignores formatting but rejects altered terms. All copyright holders are fictitious."""

from __future__ import annotations

import random
import textwrap
from importlib.resources import files

from tallyline.llm import queries
from tallyline.llm.known_licenses import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from tallyline.llm.licenses import scan_licenses
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    read_documents,
)

RESULT_COLUMNS = ["doc_id", "license_ids", "license_category", "is_license_text"]


def format_as_comment(text: str, width: int) -> str:
    variant_text = (
        text.replace("icense", "icence")
        .replace(" and ", " & ")
        .replace("http:", "https:")
    )
    lines = ["Copyright (c) 2031 Imaginary Widgets", "All rights reserved.", ""]
    for clause in (
        variant_text.replace("\n1.", "\n(a)").replace("\n2.", "\n*").split("\n")
    ):
        lines += textwrap.wrap(clause.swapcase(), width)
    return "\r\n".join(f" # {line}" for line in lines)


def test_detects_all_known_licenses_when_reformatted(spark):
    cases = [
        (name, format_as_comment(text, width))
        for name, text in LICENSE_TEXTS.items()
        for width in range(30, 121, 3)
    ]
    docs = assign_doc_ids(text for _, text in cases)
    result_df = scan_licenses(documents(spark, docs)).select(
        "doc_id", "license_ids", "is_license_text"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, [name], True) for (doc_id, _), (name, _) in zip(docs, cases)],
    )


def test_detects_full_license_texts_unless_terms_are_altered(spark):
    licenses_by_category = {
        "public_domain": ["CC0-1.0", "Unlicense"],
        "permissive": ["Apache-2.0", "CC-BY-3.0"],
        "copyleft": [
            "CC-BY-SA-3.0",
            "CC-BY-SA-4.0",
            "GPL-2.0",
            "GPL-3.0",
            "LGPL-2.1",
            "LGPL-3.0",
            "MPL-2.0",
        ],
    }
    cases = {}
    for category, names in licenses_by_category.items():
        for name in names:
            text = (files("tallyline.llm") / "license_texts" / f"{name}.txt").read_text(
                encoding="utf-8"
            )
            terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
            with_copyright = text.replace(
                "[yyyy] [name of copyright owner]", "2031 Imaginary Widgets"
            )
            commented = "\r\n".join(
                f" # {line}"
                for line in text.replace("icense", "icence").upper().split("\n")
            )
            cases |= dict.fromkeys(
                [text, terms, with_copyright, commented], ([name], category, True)
            )
            # The altered terms are synthetic. The MPL still matches because its own notice paragraph is intact.
            cases[text.replace(" any ", " no ")] = (
                ([name], category, False) if name == "MPL-2.0" else ([], None, False)
            )
    docs = assign_doc_ids(cases)
    result_df = scan_licenses(documents(spark, docs))
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [(doc_id, *cases[text]) for doc_id, text in docs],
    )


def test_matches_only_complete_passages(spark):
    filler = generate_text(random.Random(1), 30_000)
    cases = {
        f"The MIT License (MIT)\n\n© Nobody Real\n{LICENSE_TEXTS['MIT']}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"{filler}\n\n{LICENSE_TEXTS['MPL-2.0'].strip()}\n \n{filler}": (
            ["MPL-2.0"],
            "copyleft",
            False,
        ),
        "code\n// SPDX-License-Identifier: GPL-2.0": (["GPL-2.0"], "copyleft", False),
        "Released under the MIT licence\nALL RIGHTS RESERVED": (
            [ALL_RIGHTS_RESERVED, "MIT"],
            "proprietary",
            False,
        ),
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"): ([], None, False),
        "This is not licensed under the MIT License.": ([], None, False),
        "Copyright 2031 Imaginary Widgets": ([], None, False),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], None, False)),
    }
    docs = [*assign_doc_ids(cases), *[(None, next(iter(cases)))] * 2]
    result_df = scan_licenses(documents(spark, docs))
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [(doc_id, *cases[text]) for doc_id, text in docs],
    )


def test_handles_custom_catalogue_and_empty_input(spark):
    entries = [
        ("House-1", "proprietary", "Ask us first."),
        ("Blank", "permissive", "..."),
        ("Null", None, None),
    ]
    catalogue_df = create_df(
        spark, "license_id string, category string, text string", entries
    )
    result_df = scan_licenses(
        documents(spark, [(1, "ask us, FIRST"), (2, "")]), catalogue_df
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [(1, ["House-1"], "proprietary", True), (2, [], None, False)],
    )
    assert scan_licenses(documents(spark, []), catalogue_df).collect() == []


def test_document_licenses_query_matches_reference(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        ALL_RIGHTS_RESERVED: "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name for name, notice in notices.items() if notice in text.split("\n")
            ),
        )
        for doc_id, text in read_documents(sample_dir)
    ]
    assert any(names for _, names in expected)
    assert_rows_equal(
        queries.document_licenses(spark, str(sample_dir)).select(
            "doc_id", "license_ids"
        ),
        expected,
    )
