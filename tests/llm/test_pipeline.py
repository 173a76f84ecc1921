"""End-to-end pipeline tests that check each stage against the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces, get_sequence_lengths
from tests.support import assert_rows_equal


def run_on(spark, data_dir, rows, trusted_ids):
    add_conflicting_columns(make_dataframe(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = make_dataframe(
        spark, [(n, 1) for n in trusted_ids], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    intermediate_stages = corpus_pipeline.STAGES[:-1]
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}") for name, _ in intermediate_stages
    ]
    assert all(df.dtypes == make_dataframe(spark, []).dtypes for df in stage_dfs)
    return [df.collect() for df in (*stage_dfs, pieces)]


def test_each_stage_applies_its_transformation(spark, tmp_path):
    clean_rows = [
        make_document(n, generate_text(n + 100, 1_500), source="abc"[n % 3])
        for n in range(30)
    ]
    # The low-quality text and the email address are synthetic.
    dirty_rows = [
        make_document(30, generate_text(30, 300).replace(" ", " | ")),
        make_document(31, "too short"),
        make_document(32, clean_rows[0][1]),
        make_document(33, clean_rows[1][1] + " end"),
        make_document(34, generate_text(34, 80) + " ann@example.org", source="a"),
    ]
    rows = clean_rows + dirty_rows + make_edge_case_documents()
    filtered, deduplicated, masked, mixed, pieces = run_on(
        spark, tmp_path, rows, [-6, *range(15)]
    )

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids(filtered) == Counter(
        [*range(30), 32, 33, 34, -6, -9, -9, -9, None, None]
    )
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([32, 33, -9])
    assert set(masked) - set(deduplicated) == {
        make_document(34, generate_text(34, 80) + " [EMAIL]", source="a")
    }
    assert count_ids(masked) == count_ids(deduplicated)
    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 3
    assert_rows_equal([piece[:5] for piece in pieces], expected_pieces(mixed))
    assert max(get_sequence_lengths(pieces)) == 1024


def test_empty_tables(spark, tmp_path):
    assert run_on(spark, tmp_path, [], []) == [[]] * 5
