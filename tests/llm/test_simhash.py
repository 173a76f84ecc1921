"""Tests for SimHash grouping and the Gray-order index against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from foresift.llm.gray_index import find_spanning_edges
from foresift.llm.reports import near_duplicate_groups
from foresift.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, read_table_rows


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def classes(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def near_classes(fingerprints, max_distance=3):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    )
    return classes(fingerprints, pairs)


def expected_groups(rows):
    doc_hashes = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    components = near_classes({simhash for _, simhash in doc_hashes})
    docs_with_id = [pair for pair in doc_hashes if pair[0] is not None]
    return [
        (
            doc_id,
            simhash,
            min(
                (
                    other_id
                    for other_id, other_hash in docs_with_id
                    if other_hash in components[simhash]
                ),
                default=None,
            ),
        )
        for doc_id, simhash in doc_hashes
    ]


@pytest.mark.parametrize(("distance", "page_size"), [(3, 5), (6, 4_096)])
def test_connected_components_match_brute_force(spark, distance, page_size):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1, 2**63]
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    fingerprints = set(fingerprints)
    fingerprints_df = make_dataframe(
        spark,
        [(to_signed_int64(simhash),) for simhash in fingerprints],
        "fingerprint bigint",
    )
    signed_edges = find_spanning_edges(fingerprints_df, distance, page_size).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    assert classes(fingerprints, edges) == near_classes(fingerprints, distance)


def test_dense_cluster_produces_few_edges(spark):
    cluster_df = spark.range(4_096).toDF("fingerprint")
    edges = find_spanning_edges(cluster_df, 3).collect()
    assert len(classes(range(4_096), edges)[0]) == 4_096
    assert len(edges) < 40 * 4_096


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{simhash:016x}", group_id)
        for doc_id, simhash, group_id in expected_groups(rows)
    ]
    assert_rows_equal(near_duplicate_groups(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    text = generate_text(1, 2_000)
    rows = make_edge_case_documents() + [
        make_document(None, text),
        make_document(3, text + " more"),
        make_document(4, text.upper()),
        make_document(5, "É b"),
        make_document(6, "é\tB"),
    ]
    docs = add_conflicting_columns(make_dataframe(spark, rows))
    expected = expected_groups(rows)
    assert_rows_equal(
        group_near_duplicates(docs),
        [
            (doc_id, to_signed_int64(simhash), group_id)
            for doc_id, simhash, group_id in expected
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, None, -9, -9, -7, -6, -5, -4, -3, 3, 5, 6, 2**63 - 1]
    assert_rows_equal(deduplicated_df.select("doc_id"), zip(expected_ids))


def test_empty_table(spark):
    assert group_near_duplicates(make_dataframe(spark, [])).collect() == []
