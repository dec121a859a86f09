"""Tests for licence detection, checked against brute-force template matching."""

import re
import textwrap

import pytest

from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    edge_case_records,
    generate_prose,
)
from tests.support import collect_as_dict, get_physical_plan, rows
from tillbook.llm import queries
from tillbook.llm.licence_scan import scan_licences
from tillbook.llm.licence_templates import standard_templates

TEMPLATES = standard_templates()
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [(name, bigrams(text)) for name, text in TEMPLATES]


def best_by_brute_force(text):
    text_bigrams = bigrams(text)
    dice_scores = [
        (name, 2 * len(text_bigrams & other) / (len(text_bigrams) + len(other)))
        for name, other in TEMPLATE_BIGRAMS
    ]
    return min(dice_scores, key=lambda match: (-match[1], match[0]))


@pytest.mark.parametrize("min_dice", [0.6, 0.8, 1.0])
def test_pruning_bounds_cause_no_false_negatives(spark, min_dice):
    single_line_templates = [
        " ".join(re.findall(r"\w+", text)) for text in LONGEST_TEMPLATES.values()
    ]
    texts = [
        replace_random_words(text, n, len(text) * n // 160)
        for text in single_line_templates
        for n in range(8)
    ]
    texts += [
        text[: len(text) * n // 10]
        for text in single_line_templates
        for n in (4, 5, 6, 7, 8)
    ]
    scanned_df = scan_licences(
        create_documents_df(spark, enumerate(texts)), min_dice=min_dice
    )
    best_matches = map(best_by_brute_force, texts)
    expected = {
        doc_id: [match] if match[1] >= min_dice else []
        for doc_id, match in enumerate(best_matches)
    }
    assert collect_as_dict(scanned_df, "doc_id", "licences") == expected


def test_detects_embedded_licences_without_false_positives(spark):
    header = textwrap.indent(textwrap.fill(LONGEST_TEMPLATES["Apache-2.0"], 60), " * ")
    cases = {
        f"/* Copyright 2020 A. Person\n{header}\n */\n{generate_prose(1, 900)}": [
            "Apache-2.0"
        ],
        f"{generate_prose(2, 900)}\n{LONGEST_TEMPLATES['MIT']}{generate_prose(3, 900)}": [
            "MIT"
        ],
        LONGEST_TEMPLATES["BSD-2-Clause"].replace("\n", "\r\n"): ["BSD-2-Clause"],
        LONGEST_TEMPLATES["BSD-3-Clause"].replace("the copyright holder", "Acme"): [
            "BSD-3-Clause"
        ],
        LONGEST_TEMPLATES["LGPL-3.0"]: ["LGPL-3.0"],
        "Hi. All rights reserved. Released under the MIT licence.": [
            "All-Rights-Reserved",
            "MIT",
        ],
        f"{generate_prose(4, 60_000)}\nLICENSED UNDER CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "// SPDX-License-Identifier: GPL-2.0": ["GPL-2.0"],
        "This work is licensed under the Acme License.": ["Other"],
        "They studied at MIT, and were released under the terms of their driving license.": [],
    }
    records = [*enumerate(cases), (0, next(iter(cases))), (None, "All rights reserved")]
    scanned_df = scan_licences(
        create_documents_df(spark, records + edge_case_records())
    )
    expected = dict(enumerate(cases.values())) | {
        doc_id: [] for doc_id, _ in edge_case_records()
    }
    expected[None] = ["All-Rights-Reserved"]
    assert collect_as_dict(scanned_df, "doc_id", "licences.licence") == expected
    assert scanned_df.count() == len(records + edge_case_records())
    assert not re.search("Python|Arrow|UDF|Join", get_physical_plan(scanned_df))


def test_detects_single_line_and_concatenated_licences(spark):
    names = [
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-3.0",
        "ISC",
        "MIT",
        "Zlib",
    ]
    cases = [[name] for name in names] + [
        ["BSD-3-Clause", "MIT"],
        ["Apache-2.0", "ISC", "Zlib"],
    ]
    texts = [
        "\n".join(
            [
                f"{generate_prose(1, 300)}.",
                *map(LONGEST_TEMPLATES.get, case),
                generate_prose(2, 300),
            ]
        )
        for case in cases
    ]
    texts += [" ".join(text.split()) for text in texts]
    scanned_df = scan_licences(create_documents_df(spark, enumerate(texts)))
    assert [
        sorted(licences)
        for _, licences in rows(scanned_df, "doc_id", "licences.licence")
    ] == cases * 2


def test_handles_custom_templates_and_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, "Do as you please.")])
    custom_templates = [
        ("b", "do as you please"),
        ("a", "Do as you please!"),
        ("c", "do"),
        ("d", None),
    ]
    assert rows(scan_licences(docs_df, custom_templates), "licences") == [
        ([("a", 1.0)],)
    ]
    assert rows(scan_licences(docs_df, []), "licences") == [([],)]
    assert scan_licences(create_documents_df(spark, []), custom_templates).count() == 0


def test_query_finds_all_licence_lines_in_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, sf_dir, "documents"), "doc_id", "text"
    ):
        licence_lines = re.findall(r"(?im)^.*(?:licens|rights).*", text)
        expected.append(
            (
                doc_id,
                best_by_brute_force(licence_lines[0])[0] if licence_lines else None,
            )
        )
    assert (
        rows(queries.licence_findings(spark, sf_dir), "doc_id", "licence") == expected
    )
