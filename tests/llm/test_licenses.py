"""Tests for license scanning on synthetic repositories."""

import math
from collections import Counter
from itertools import pairwise
from textwrap import fill, indent

import pytest

from tarnhouse.llm.license_templates import PROPRIETARY, TEMPLATES
from tarnhouse.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import documents, generate_prose
from tests.support import assert_rows

COPYRIGHT_NOTICE = (
    "Copyright (c) 2021 Made-Up Widgets and Partners. All rights reserved.\n"
)


def get_license_text(license_name: str) -> str:
    return max((text for name, text in TEMPLATES if name == license_name), key=len)


def files(spark, rows):
    return documents(spark, rows, "repo string, path string")


def test_license_is_declared_or_inherited_from_nearest_directory(spark):
    gpl_text = (
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n"
        + generate_prose(5000, "terms")
    )
    cases = [
        (
            "r",
            "LICENSE",
            f"{COPYRIGHT_NOTICE}\n{get_license_text('MIT')}",
            "MIT",
            "license_file",
            "LICENSE",
        ),
        ("r", "a/b/c/plain.py", "print()", "MIT", "inherited", "LICENSE"),
        ("r", "a/license.py", COPYRIGHT_NOTICE, "MIT", "inherited", "LICENSE"),
        ("r", "vendor/COPYING", gpl_text, "GPL-3.0", "license_file", "vendor/COPYING"),
        ("r", "/vendor//./deep/x", None, "GPL-3.0", "inherited", "vendor/COPYING"),
        ("r", "vendored/x", "", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "vendor/y",
            generate_prose(30_000, 0) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "vendor/y",
        ),
        (
            "r",
            "own/Licence.md",
            "Ask us first.",
            UNRECOGNISED,
            "license_file",
            "own/Licence.md",
        ),
        (
            "r",
            "own/x",
            "A driving licence is a permission.",
            UNRECOGNISED,
            "inherited",
            "own/Licence.md",
        ),
        (
            "r",
            "two/LICENSE-MIT",
            "MIT License",
            "MIT",
            "license_file",
            "two/LICENSE-MIT",
        ),
        (
            "r",
            "two/LICENSE-ISC",
            "ISC License",
            "ISC",
            "license_file",
            "two/LICENSE-ISC",
        ),
        *[("r", "two/x", "", "ISC", "inherited", "two/LICENSE-ISC")] * 2,
        (
            "r",
            None,
            "Welcome! All rights reserved. Goodbye.",
            PROPRIETARY,
            "header",
            None,
        ),
        ("r", None, "", None, None, None),
        ("other", "x", "", None, None, None),
        (None, "LICENSE", None, UNRECOGNISED, "license_file", "LICENSE"),
        (None, "x", "", None, None, None),
    ]
    result_df = scan_licenses(
        files(spark, [(None, text, repo, path) for repo, path, text, *_ in cases])
    )
    assert_rows(
        result_df.select("repo", "path", "license", "origin", "declared_in"),
        [c[:2] + c[3:] for c in cases],
    )


def test_distinguishes_similar_licenses_in_comment_headers(spark):
    licenses = sorted({name for name, _ in TEMPLATES})
    headers = [
        (
            0,
            indent(COPYRIGHT_NOTICE + get_license_text(name), "// ")
            + "\nint main() {}",
            "r",
            name,
        )
        for name in licenses
    ]
    assert_rows(
        scan_licenses(files(spark, headers)).select("path", "license"),
        zip(licenses, licenses, strict=True),
    )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "free license for all all all"),
        ("B", "closed license for none"),
    ]
    notice = "a free free license for all"

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tf_idf(text: str) -> dict:
        doc_freq = {
            term: max(
                1, sum(term in count_terms(template) for _, template in templates)
            )
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * math.log1p(2 / doc_freq[term])
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(templates[0][1]).get(term, 0)
        for term, weight in compute_tf_idf(notice).items()
    )
    (result,) = scan_licenses(
        files(spark, [(1, notice, "r", "x")]), templates
    ).collect()
    assert (result.license, result.similarity) == ("A", pytest.approx(cosine))


def scan_in_isc_repo(spark, texts) -> list[tuple]:
    """Scan each text as a file in an ISC-licensed repository and return its license, origin and similarity."""
    rows = [
        (-1, "ISC License", "r", "LICENSE"),
        *((i, text, "r", f"f{i}") for i, text in enumerate(texts)),
    ]
    result_df = (
        scan_licenses(files(spark, rows)).filter("doc_id >= 0").orderBy("doc_id")
    )
    return [
        tuple(row)
        for row in result_df.select("license", "origin", "similarity").collect()
    ]


def test_detects_one_line_notices_within_unrelated_text(spark):
    unrelated_text = (
        "You need write permission on the output folder before the job starts."
    )
    notices = {
        f"Released under the MIT License. {unrelated_text}": "MIT",
        "// SPDX-License-Identifier: MIT\n// Reads the settings and builds a tree of widgets\nint x;": "MIT",
        f"# Builds widgets. Licensed under the Apache\n# License, Version 2.0. {unrelated_text}": "Apache-2.0",
        f"# {unrelated_text}\n# All rights reserved.": PROPRIETARY,
        f"{COPYRIGHT_NOTICE.strip()} MIT License.": "MIT",
    }
    results = scan_in_isc_repo(spark, notices)
    assert [row[:2] for row in results] == [
        (name, "header") for name in notices.values()
    ]
    assert [row[2] for row in results[:2]] == [1, 1]


def test_partial_match_does_not_override_full_notice(spark):
    notices = {
        indent(
            f"All rights reserved.\n{get_license_text('BSD-3-Clause')}\nBuilds widgets.",
            "# ",
        ): "BSD-3-Clause",
        "// All rights reserved.\n// SPDX-License-Identifier: MIT": "MIT",
        "# Widgets is released under the GNU Lesser\n# General Public License, version 3.": "LGPL-3.0",
    }
    assert [row[0] for row in scan_in_isc_repo(spark, notices)] == list(
        notices.values()
    )


def test_detects_every_template_as_header(spark):
    results = scan_in_isc_repo(
        spark, [indent(text, "# ") + "\nimport widgets" for _, text in TEMPLATES]
    )
    assert results == [(name, "header", 1) for name, _ in TEMPLATES]


def test_custom_templates_match_without_legal_keywords(spark):
    templates = [("A", "Share it as you please"), ("B", "Teaware 2")]
    rows = [
        (0, f"{generate_prose(50, 0)}\n{text}.", "r", name) for name, text in templates
    ]
    assert_rows(
        scan_licenses(files(spark, rows), templates).select("path", "license"),
        [("A", "A"), ("B", "B")],
    )


def test_detects_license_names_but_ignores_name_fragments(spark):
    names = [
        "Creative Commons Attribution-NonCommercial 4.0",
        "Copyright 2021 Made-Up Widgets, CC BY-NC 4.0",
    ]
    fragments = ["Mit.", "# Version 2.0", "limits = [0, 1.0]"]
    results = [row[:2] for row in scan_in_isc_repo(spark, names + fragments)]
    assert results == [("CC-BY-NC-4.0", "header")] * len(names) + [
        ("ISC", "inherited")
    ] * len(fragments)


def test_line_wrapped_notices_match_in_full(spark):
    comment_styles = ('"""{}"""', "<!--\n{}\n-->", "/* {} */", "\n{}\n")
    cases = [
        (
            name,
            f"{generate_prose(60, 1)} widgets\n{style.format(fill(get_license_text(name), width))}\nwidgets {generate_prose(60, 2)}",
        )
        for name in sorted({name for name, _ in TEMPLATES})
        for style in comment_styles
        for width in (50, 70, 72)
    ]
    clauses = "\n\n".join(
        fill(clause, 70)
        for clause in get_license_text("BSD-3-Clause")
        .replace(" 3. ", "|3. ")
        .split("|")
    )
    cases.append(
        (
            "BSD-3-Clause",
            f'"""\n{clauses}\n"""\n{generate_prose(200, 3)}\n\n{generate_prose(200, 4)} Ask for permission.',
        )
    )
    assert scan_in_isc_repo(spark, [text for _, text in cases]) == [
        (name, "header", 1) for name, _ in cases
    ]
