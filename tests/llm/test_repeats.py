"""Tests for suffix sorting against ``sorted``, and substring deduplication against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm import suffix_array
from foresift.llm.repeats import remove_repeated_substrings
from foresift.llm.reports import repeated_passages
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows

FRAGMENTS = [b"\0", b"\0" * 9, b"a", b"ab" * 7, b"\xff", b"the same long phrase"]


def brute_force_remove_repeats(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]

    def hash_windows(text):
        return (
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        )

    counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removed_mask[start : start + min_length] = True
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask.tobytes())]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def run_repeat_removal(docs, min_length, **options):
    rows = remove_repeated_substrings(docs, min_length, **options).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1).map(b"".join), st.integers(8, 300)
)
def test_suffix_array_is_sorted(text, depth):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "SUFFIXES_PER_STEP", 7)
        order = suffix_array.build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


def test_match_boundaries_and_edge_case_rows(spark):
    passage, short_passage, split_passage = (
        generate_text(seed, 200)[:size] for seed, size in enumerate([400, 399, 400])
    )
    rows = make_edge_case_documents() + [
        make_document(1, f"A{passage}B"),
        make_document(2, passage),
        make_document(3, f"C{short_passage}D E{short_passage}F"),
        make_document(4, split_passage),
        make_document(5, split_passage[:200]),
        make_document(6, split_passage[200:]),
        make_document(7, "y" * 400),
        make_document(8, "z" * 401),
        make_document(
            9, f"é{generate_text(9, 60, 'ru')}é ũ{generate_text(9, 60, 'ru')}è"
        ),
        make_document(10, make_edge_case_documents()[5][1][262_000:263_000]),
    ]
    actual = run_repeat_removal(
        add_conflicting_columns(make_dataframe(spark, rows)), 400
    )
    assert_rows_equal(actual, brute_force_remove_repeats(rows, 400))
    assert {row[0] for row in actual if row[2]} == {-9, -7, -6, 1, 2, 8, 9, 10}


def test_skewed_anchors_are_split_without_losing_matches(spark):
    passage = generate_text(0, 25)
    rows = [
        make_document(
            n,
            generate_text(n, 12)
            + passage[n % 40 : len(passage) - n % 23]
            + generate_text(n + 500, 12),
        )
        for n in range(1, 200)
    ]
    rows += [
        make_document(n, generate_text(n % 3 + 1_000, 30)) for n in range(200, 260)
    ]
    assert_rows_equal(
        run_repeat_removal(make_dataframe(spark, rows), 50, max_anchor_segments=12),
        brute_force_remove_repeats(rows, 50),
    )


def test_sample_report_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(rows, 400)
    ]
    rows = repeated_passages(spark, sample_dir).collect()
    assert_rows_equal([row[:5] for row in rows], expected)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    for row in rows:
        remaining = bytearray(texts[row.doc_id])
        for start, end in reversed(row.spans):
            del remaining[start:end]
        assert (row.text, row.removed) == (
            remaining.decode(errors="replace"),
            row.n_removed > 0,
        )


def test_empty_table(spark):
    assert run_repeat_removal(make_dataframe(spark, []), 400) == []
