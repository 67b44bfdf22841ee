"""Tests for license scanning on a synthetic file tree."""

import re

import pytest

from logtally.llm.license_templates import ALL_RIGHTS_RESERVED, build_default_templates
from logtally.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, with_colliding_columns

FILES_SCHEMA = "doc_id bigint, path string, text string"
APACHE_HEADER = """# Copyright 2024 Example Ltd. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os
"""
GNU_HEADER = """/*
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */"""
ISC_FILE = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS"."""

# Maps each path to (text, expected license, path of the file that declares the license).
TREE = {
    "a/LICENSE": ("Released under the MIT Licence.", "MIT", "a/LICENSE"),
    "a/main.py": ("print()", "MIT", "a/LICENSE"),
    "/a//x/./y/deep.py": (None, "MIT", "a/LICENSE"),
    "a/own.py": (APACHE_HEADER, "Apache-2.0", "a/own.py"),
    "a/own.c": (GNU_HEADER, "LGPL-2.1", "a/own.c"),
    "a/license.py": ("A driving license is needed under the law.", "MIT", "a/LICENSE"),
    "a/late.md": (
        "Words. " * 50_000 + "Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "a/late.md",
    ),
    "a/lib/COPYING.txt": (ISC_FILE, "ISC", "a/lib/COPYING.txt"),
    "a/lib/LICENSE-OTHER": (
        "All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "a/lib/LICENSE-OTHER",
    ),
    "a/lib/b/c.py": ("", "ISC", "a/lib/COPYING.txt"),
    "a/library/c.py": ("", "MIT", "a/LICENSE"),
    "a/secret/licence.md": (
        "Ask our lawyers first.",
        UNKNOWN_LICENSE,
        "a/secret/licence.md",
    ),
    "a/secret/plan.txt": ("", UNKNOWN_LICENSE, "a/secret/licence.md"),
    "ab/stray.py": ("", None, None),
}


def test_files_use_declared_license_or_inherit_nearest(spark, stored_plans):
    paths = list(TREE)
    rows = [(n, path, TREE[path][0]) for n, path in enumerate(paths)]
    edge_case_rows = [
        (100 + n, None if n % 2 else "", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    files_df = with_colliding_columns(
        make_df(
            spark,
            FILES_SCHEMA,
            [*rows, *rows, *edge_case_rows, (None, "LICENSE", ISC_FILE)],
        )
    )
    actual = collect_by_doc_id(
        scan_licenses(files_df), "license", "stated_in", "inherited"
    )
    assert actual == {
        n: (
            license_name,
            source_path and paths.index(source_path),
            source_path not in (None, paths[n]),
        )
        for n, (_, license_name, source_path) in enumerate(TREE.values())
    } | {n: (None, None, False) for n, _, _ in edge_case_rows}
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_each_template_matches_its_own_license(spark):
    templates = build_default_templates(spark).collect()
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(n, f"{n}/LICENSE", row.text) for n, row in enumerate(templates)],
    )
    actual = collect_by_doc_id(scan_licenses(files_df), "license", "similarity")
    assert actual == {n: (row.license, 1.0) for n, row in enumerate(templates)}


def test_root_license_matches_custom_template_with_expected_cosine(spark):
    templates_df = make_df(
        spark, "license string, text string", [("A", "x"), ("B", "y"), (None, "z")]
    )
    files_df = make_df(spark, FILES_SCHEMA, [(1, "LICENSE", "x z"), (2, "a/b/c", "")])
    actual = collect_by_doc_id(
        scan_licenses(files_df, templates_df, min_similarity=0.5),
        "license",
        "similarity",
    )
    # "x" has weight ln 3. "z" and "x z" appear in no valid template, so each has weight 1.
    expected_cosine = pytest.approx(1.098612 / (1.098612**2 + 2) ** 0.5, abs=1e-6)
    assert actual == {1: ("A", expected_cosine), 2: ("A", expected_cosine)}


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, FILES_SCHEMA, [])).count() == 0
