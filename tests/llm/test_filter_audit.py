"""Test the filter audit against a brute-force run of every filter permutation."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from foresift.llm.filter_audit import (
    audit_filters,
    select_cheapest_orders,
    common_filters,
    compute_filter_metrics,
)
from foresift.llm.reports import filter_interactions
from foresift.llm.shapley import shapley_weights
from foresift.operators import joins
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def get_failed_filters(row, rows):
    doc_id = row[0]
    text = row[1] or ""
    words = split_words(row[1])
    earlier_texts = [
        other[1] or ""
        for other in rows
        if None not in (other[0], doc_id) and other[0] < doc_id
    ]
    failed = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": text in earlier_texts,
    }
    return {name for name in failed if failed[name]}


def run_filter_permutations(part, docs, good_ids, toxic_ids):
    steps, total_removed = [], Counter()
    for order in permutations("ABCDE"):
        remaining = docs
        for step, name in enumerate(order, start=1):
            removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
            remaining = [doc for doc in remaining if name not in doc[1]]
            n_redundant = sum(name in failed for _, failed in docs) - len(removed_ids)
            n_unique = sum(failed == {name} for _, failed in docs)
            removed_per_label = (
                sum(doc_id in labelled_ids for doc_id in removed_ids)
                for labelled_ids in (good_ids, toxic_ids)
            )
            counts = (
                len(remaining),
                len(removed_ids),
                n_redundant,
                n_unique,
                *removed_per_label,
            )
            steps.append(((part, "".join(order), step, *counts), name))
            total_removed[name] += len(removed_ids)
    return [(*row, total_removed[name], name) for row, name in steps]


@pytest.mark.parametrize("n_players", [1, 2, 3, 5, 6])
def test_shapley_weights_give_mean_marginal_contribution(n_players):
    coalition_values = [0, *random.Random(1).choices(range(1_000), k=2**n_players - 1)]
    contributions = Counter()
    for order in permutations(range(n_players)):
        for position, player in enumerate(order):
            coalition_mask = sum(1 << predecessor for predecessor in order[:position])
            contributions[player] += (
                coalition_values[coalition_mask | 1 << player]
                - coalition_values[coalition_mask]
            )
    shapley_values = [
        sum(map(Fraction.__mul__, row, coalition_values))
        for row in shapley_weights(n_players)
    ]
    assert shapley_values == [
        Fraction(contributions[i], math.factorial(n_players)) for i in range(n_players)
    ]


def test_report_matches_brute_force_permutations(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 5)
    rng = random.Random(2)
    rows = make_edge_case_documents()
    for doc_id in range(300):
        text = generate_text(rng.randrange(4), rng.choice([20, 90])) * rng.choice(
            [1, 1, 2]
        )
        text = rng.choice([text, text, text.upper()]) + rng.choice(["", "", " #"])
        rows.append(
            make_document(
                doc_id, text, source=rng.choice(["web", "web", "news", None, ""])
            )
        )
    # These texts are exactly at the thresholds of filters A, B and C, so they pass.
    boundary_texts = [
        " ".join(f"w{i % n_distinct}" for i in range(n_words))
        for n_distinct, n_words in [(50, 50), (65, 100)]
    ]
    boundary_texts.append(boundary_texts[0].ljust(380, "é") + "A" * 20)
    rows += [
        make_document(1_000 + i, text, source="limits")
        for i, text in enumerate(boundary_texts)
    ]
    labels = [
        (i, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for i in range(-9, 400, 2)
    ]
    labels += [(1, 1, 0), (1, 0, 1), (1, 0, 1), (None, 1, 1)]
    add_conflicting_columns(make_dataframe(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = make_dataframe(spark, labels, "doc_id bigint, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    docs_by_part = defaultdict(list)
    for row in rows:
        docs_by_part[row[3] or ""].append((row[0], get_failed_filters(row, rows)))
    assert not any(failed for _, failed in docs_by_part["limits"])
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    expected = [
        row
        for part in docs_by_part
        for row in run_filter_permutations(
            part, docs_by_part[part], good_ids, toxic_ids
        )
    ]
    assert_rows_equal(filter_interactions(spark, str(tmp_path)), expected)


def test_audits_custom_predicates_and_treats_null_as_false(spark):
    input_df = make_dataframe(
        spark, [(1, 7), (2, 7), (6, 7), (9, 7), (None, 7)], "step int, part int"
    )
    filters = {"e": F.col("step") % 2 == 0, "b": F.col("step") > 5}
    report_df = audit_filters(input_df, filters, "part").filter("filter_order = 'be'")
    assert_rows_equal(
        report_df,
        [("7", "be", 1, 3, 2, 0, 1, 3, "b"), ("7", "be", 2, 2, 1, 1, 1, 3, "e")],
    )


def test_cheapest_order_balances_cost_and_selectivity(spark):
    values = {"large": [7, 9, 11, 12], "even": [1, 2, 4, 6], "clean": [1, 3]}
    input_df = make_dataframe(
        spark, [(n, part) for part in values for n in values[part]], "n int, p string"
    )
    report_df = audit_filters(
        input_df, {"e": F.col("n") % 2 == 0, "b": F.col("n") > 5}, "p"
    )
    expected = [
        ("large", "be", 12.0, 13.0),
        ("even", "eb", 7.0, 15.0),
        ("clean", "be", 8.0, 8.0),
    ]
    assert_rows_equal(select_cheapest_orders(report_df, {"b": 3}), expected)


def test_metrics_ignore_conflicting_columns(spark):
    docs_df = make_dataframe(
        spark, [make_document(2, "Ab ab # ab é"), make_document(1, "Ab ab # ab é")]
    )
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["part", "digest", "first", "n"], F.lit("clash"))
    )
    expected = [(1, "web", 5, 4, 1, 12, 1, False), (2, "web", 5, 4, 1, 12, 1, True)]
    assert_rows_equal(compute_filter_metrics(conflicting_df), expected)


def test_empty_input_returns_no_rows(spark):
    metrics_df = compute_filter_metrics(make_dataframe(spark, []))
    assert audit_filters(metrics_df, common_filters(), "part").collect() == []
