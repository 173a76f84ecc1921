"""Test patience alignment against brute force, and license detection on texts with known notices."""

import textwrap
from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from foresift.llm.license_templates import (
    MOZILLA_1_1_HEADER,
    GNU_HEADER,
    LGPL_PREAMBLE,
    MIT_TERMS,
    TEMPLATES,
    LicenseTemplate,
)
from foresift.llm.licenses import (
    align_words,
    longest_increasing_subsequence,
    scan_licenses,
)
from foresift.llm.reports import license_notices
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows

APACHE_NOTICE = "Licensed under the Apache License, Version 2.0"
WORDS_STRATEGY = st.lists(st.sampled_from("abcdefg"), max_size=14)


def rises(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


def notices(spark, texts, **options):
    docs_df = make_dataframe(spark, [make_document(0, text) for text in texts])
    return [row.notices for row in scan_licenses(docs_df, **options).collect()]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert rises(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(rises, combinations(pairs, len(subsequence) + 1)))


@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align_words(text, template)
    assert rises(pairs) and all(text[a] == template[b] for a, b in pairs)
    assert len(align_words(template, template)) == len(template)


@given(*[st.lists(st.sampled_from("abcdefgh"), unique=True)] * 2)
def test_distinct_words_align_as_longest_common_subsequence(text, template):
    common_lengths = (
        n
        for n in range(9)
        if set(combinations(text, n)) & set(combinations(template, n))
    )
    assert len(align_words(text, template)) == max(common_lengths)


def test_extra_word_in_license_name_changes_match(spark):
    expected_by_text = {
        GNU_HEADER.format(name="GNU Library General Public License", version=2): [
            "LGPL-2.0"
        ],
        GNU_HEADER.format(name="GNU Unheard General Public License", version=2): [],
        "may also mean the GNU Lesser General Public License, Version 2.1, or later": [],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "Photo: CC BY-SA 3.0": ["CC-BY-SA-3.0"],
    }
    actual = [
        [notice.license for notice in doc_notices]
        for doc_notices in notices(spark, expected_by_text)
    ]
    assert actual == list(expected_by_text.values())


def test_distinguishes_license_from_other_versions_and_base_license(spark):
    expected_by_text = {
        f"{LGPL_PREAMBLE} listed below.": ["LGPL-3.0"],
        MOZILLA_1_1_HEADER.replace("file", "directory"): ["MPL-1.1"],
        MOZILLA_1_1_HEADER.replace("1.1", "1.0"): [],
    }
    actual = [
        [notice.license for notice in doc_notices]
        for doc_notices in notices(spark, expected_by_text)
    ]
    assert actual == list(expected_by_text.values())


def test_alignment_anchors_on_words_unique_within_gaps():
    assert align_words("x a y K z a w".split(), "a K a".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
    ]


def test_each_template_matches_only_its_own_license(spark):
    rewrapped = [textwrap.fill(template.text, 30).upper() for template in TEMPLATES]
    texts = [
        f"{generate_text(1, 50)}\n{notice} {generate_text(2, 9)}"
        for notice in rewrapped
    ]
    actual = [
        [notice[:2] for notice in doc_notices] for doc_notices in notices(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in TEMPLATES]


def test_edited_repeated_and_scattered_notices(spark):
    edited_text = MIT_TERMS.replace("free of charge", "at no cost at all").replace(
        "merge, ", ""
    )
    texts = [
        edited_text,
        f"İ {APACHE_NOTICE}. {APACHE_NOTICE}. All rights reserved.",
        f" {generate_text(1, 20)} ".join(APACHE_NOTICE.split()),
        " ".join(reversed(APACHE_NOTICE.split())),
        APACHE_NOTICE.replace("2.0", "1.1"),
        MIT_TERMS[: len(MIT_TERMS) * 2 // 3],
    ]
    (edited_notice,), repeated_notices, *other_results = notices(spark, texts)
    assert edited_notice.license == "MIT" and 0.9 < edited_notice.coverage < 1
    matched_texts = [texts[1][notice.start : notice.end] for notice in repeated_notices]
    assert matched_texts == [APACHE_NOTICE, APACHE_NOTICE, "All rights reserved"]
    assert other_results == [[]] * 4


def test_custom_templates_break_ties_by_name(spark):
    templates = [LicenseTemplate(name, "for our eyes only") for name in "BA"]
    assert notices(spark, ["For our eyes only"], templates=templates) == [
        [("A", 1.0, 0, 17)]
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(1, f"{generate_text(1, 100_000)} {APACHE_NOTICE}"),
    ]
    result_df = scan_licenses(add_conflicting_columns(make_dataframe(spark, rows)))
    expected = [(row[0], ["Apache-2.0"] * (row[0] == 1)) for row in rows]
    assert_rows_equal(result_df.select("doc_id", "notices.license"), expected)
    assert notices(spark, []) == []


def test_license_report_on_sample_data(spark, sample_dir):
    license_by_phrase = {
        APACHE_NOTICE: "Apache-2.0",
        "Released under the MIT License": "MIT",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-all-rights-reserved",
    }
    results_by_id = {
        row.doc_id: row for row in license_notices(spark, sample_dir).collect()
    }
    for row in read_table_rows(sample_dir, "documents"):
        detected = {notice.license for notice in results_by_id[row["doc_id"]].notices}
        assert detected >= {
            name for phrase, name in license_by_phrase.items() if phrase in row["text"]
        }
        assert (
            not detected
            or "licen" in row["text"].lower()
            or "rights" in row["text"].lower()
        )
    assert {row.license for row in results_by_id.values()} == {
        None,
        *license_by_phrase.values(),
    }
