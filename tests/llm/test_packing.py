"""Tests for sequence packing: parity with a sequential packer and lossless token ID round trips."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foresift.llm import packing
from foresift.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from foresift.llm.reports import packed_pieces
from foresift.llm.tokenizing import (
    default_tokenizer_path,
    load_encoder,
    tokenize_and_chunk,
)
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows

FRAGMENTS = [
    "<|endoftext|>",
    "the",
    "'s",
    "  ",
    "\n" * 129,
    *" \n\ta1.'é\xa0\x85\x1c\u2003\u3000中",
]


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            yield doc_id, start, len(piece), zlib.crc32(piece), len(ids)


def get_sequence_lengths(pieces):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@given(st.lists(st.integers(1, 32), max_size=120))
def test_plan_matches_worst_fit_decreasing(lengths):
    bins = []
    for length in sorted(lengths, reverse=True):
        bins.sort()
        if bins and bins[0] + length <= 32:
            bins[0] += length
        else:
            bins.append(length)
    patterns = list(plan_patterns(Counter(lengths), 32).elements())
    assert sorted(map(sum, patterns)) == sorted(bins)
    assert sorted(length for pattern in patterns for length in pattern) == sorted(
        lengths
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = load_encoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(texts)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_encodes_long_run_of_newlines():
    text = "a" + "\n" * 1_100_000 + "b"
    expected = (
        Tokenizer.from_file(default_tokenizer_path())
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert load_encoder(default_tokenizer_path()).encode([text])[0].tolist() == expected


def test_packing_efficiency_on_sample_data(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal([piece[:5] for piece in pieces], expected_pieces(rows))
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.97 * 1024


def test_round_trip_with_edge_case_rows_and_skewed_lengths(spark):
    rows = make_edge_case_documents() + [make_document(7, generate_text(7, 100))] * 400
    pieces = tokenize_and_chunk(add_conflicting_columns(make_dataframe(spark, rows)))
    packed_df = pack_pieces(add_conflicting_columns(pieces))
    actual = []
    for sequence in assemble_sequences(packed_df, pad_id=9).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == 1024 or (
            len(ids) == sequence.n_tokens and len(ids).bit_count() == 1
        )
        assert (ids[sequence.n_tokens :] == 9).all()
        for offset, length, doc_id, start in sequence.pieces:
            actual.append(
                (doc_id, start, length, zlib.crc32(ids[offset : offset + length]))
            )
    assert_rows_equal(actual, [piece[:4] for piece in expected_pieces(rows)])


def test_slot_join_fan_out_is_bounded_for_skewed_lengths(spark, monkeypatch):
    joined_dfs = []
    original_beside_slots = packing._beside_slots

    def beside_slots_spy(*args):
        joined_dfs.append(original_beside_slots(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(packing, "_beside_slots", beside_slots_spy)
    pieces = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 1, 1 + pmod(hash(id), 1024)) as length"
    )
    packed_rows = pack_pieces(pieces).collect()
    assert len(packed_rows) == 40_000 and max(get_sequence_lengths(packed_rows)) == 1024
    assert joined_dfs[0].count() < 2 * len(packed_rows)


def test_empty_table_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_chunk(make_dataframe(spark, [])))
        ).collect()
        == []
    )


def test_power_of_two_length_is_not_padded(spark):
    packed_df = pack_pieces(
        tokenize_and_chunk(make_dataframe(spark, [make_document(1, "a b c")]))
    )
    assert len(assemble_sequences(packed_df).first().ids) == 4 * 4


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.range(7, 10).toDF("length"), capacity=8)
