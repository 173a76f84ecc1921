"""Test the fill-in-the-middle transform against string slicing and verify lossless round trips."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foresift.llm.fill_in_middle import (
    Utf8OffsetIndex,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

RESULT_COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
EDGE_CASE_TEXTS = [
    "  two  words\t\n",
    "é€\N{GRINNING FACE} a\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}b 漢字 ",
    "has <M> inside",
    "<P <S> <M",
    "< P> S> <<< M> <P <",
    "\N{GRINNING FACE}",
]


def expected_fim_row(doc_id, text, unit):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    units = tokens if unit == "token" else list(text)
    digest = hashlib.sha256(
        f"42:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if form_hash % 100 < 80 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


@given(st.text(st.characters(codec="utf-8")))
def test_offset_index_converts_all_offsets_and_stores_only_non_ascii(text):
    index = Utf8OffsetIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert np.array_equal(index.to_bytes(char_offsets), byte_offsets)
    assert np.array_equal(index.to_chars(byte_offsets), char_offsets)
    assert len(index) == sum(not character.isascii() for character in text)


@pytest.mark.parametrize("unit", ["token", "character"])
def test_output_matches_string_slicing_and_round_trips(spark, unit):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40, "ru"),
        generate_text(2, 40, "de"),
        None,
        "",
        " ",
        generate_text(3, 30_000),
    ]
    rows = make_edge_case_documents() + [
        make_document(i, texts[i % len(texts)]) for i in range(300)
    ]
    result_df = fill_in_middle(
        add_conflicting_columns(make_dataframe(spark, rows)), unit=unit
    )
    restored_df = result_df.select(
        *RESULT_COLUMNS, restore_text(result_df.output, result_df.form)
    )
    expected = [expected_fim_row(doc_id, text, unit) for doc_id, text, *_ in rows]
    assert_rows_equal(restored_df, expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected)
    assert get_physical_plan(restored_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(restored_df)


def test_output_columns_overwrite_same_named_input_columns(spark):
    rows = [(i, "a b c d", "x") for i in range(9)]
    docs_df = make_dataframe(spark, rows, "n int, output string, form string")
    sentinels = Sentinels("[PRE]", "[SUF]", "[MID]")
    result_df = fill_in_middle(
        docs_df, "n", "output", "token", 100, 0, sentinels=sentinels
    )
    restored_col = restore_text(result_df.output, result_df.form, sentinels)
    summary_df = result_df.select(
        "n", "form", F.left("output", F.lit(5)), restored_col
    ).distinct()
    assert_rows_equal(summary_df, [(4, "psm", "[PRE]", "a b c d")])


def test_replaces_invalid_utf8_before_splitting(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    docs_df = spark.range(20).selectExpr(
        "id as doc_id", "cast(x'61c320ff62' as string) as text"
    )
    result_df = fill_in_middle(docs_df, unit="character", percent=100)
    restored_df = result_df.select(
        "n", restore_text(result_df.output, result_df.form)
    ).distinct()
    assert_rows_equal(restored_df, [(5, "a� �b")])


def test_empty_input_returns_no_rows(spark):
    assert (
        fill_in_middle(make_dataframe(spark, [])).select(RESULT_COLUMNS).collect() == []
    )


@pytest.mark.parametrize(
    "marks", [("ab", "bc", "x"), ("aa", "b", "c"), ("<a>", "a", "c"), "xxy"]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="read back"):
        Sentinels(*marks)
