"""Table store and streaming behavior under late data, replayed batches and failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from foresift.operators import lookups
from foresift.sources.deliveries import split_into_batches
from foresift.sources.filesystem import HadoopFolder
from foresift.sources.inputs import load_table
from foresift.sources.store import TableStore
from foresift.streaming.campaigns import stream_campaign_scoring, stream_word_counts
from foresift.streaming.photos import stream_image_duplicates
from foresift.streaming.prices import stream_latest_quotes, stream_price_macd
from tests.support import assert_rows_equal, get_physical_plan


def test_failed_upsert_leaves_store_readable_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    schema = "key int, time int, value string"
    initial_df = spark.createDataFrame(
        [(1, 1, "old"), (2, 1, "kept"), (3, 5, "newer")], schema
    )
    updates_df = spark.createDataFrame([(1, 2, None), (3, 4, "late")], schema)
    store = TableStore(spark, f"{tmp_path}/table")
    store.create(initial_df.schema, ["key"], ["time"])
    assert store.read().isEmpty()
    store.upsert(initial_df)
    initial_folders = set(store.folders())

    def fail_publish(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFolder, "publish_text", fail_publish)
        store.upsert(updates_df)
    assert_rows_equal(store.read(), initial_df)
    for _ in range(2):
        store.upsert(updates_df)
    assert_rows_equal(store.read(), [(1, 2, None), (2, 1, "kept"), (3, 5, "newer")])
    assert initial_folders < set(store.folders())


def test_small_upserts_do_not_rewrite_base_files(spark, tmp_path):
    df = spark.range(100_000).selectExpr("id", "0 as time", "xxhash64(id) as value")
    store = TableStore(spark, f"{tmp_path}/table")
    store.create(df.schema, ["id"], ["time"])
    store.upsert(df)
    [base_folder] = store.folders()
    for time in range(1, 10):
        store.upsert(df.filter("id % 1000 = 0").withColumn("time", F.lit(time)))
    assert store.folders()[0] == base_folder and len(store.folders()) == 3
    assert spark.read.parquet(*store.folders()[1:]).count() == 200
    store.compact()
    assert "Exchange" not in get_physical_plan(store.read())
    assert_rows_equal(store.read().groupBy("time").count(), [(0, 99_900), (9, 100)])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_campaign_scoring, "campaigns"),
        (stream_word_counts, "campaigns"),
        (stream_latest_quotes, "fx_quotes"),
        (stream_price_macd, "price_bars"),
        (stream_image_duplicates, "product_images"),
    ],
)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, job, table
):
    inbox = f"{tmp_path}/inbox"
    output = f"{tmp_path}/out"
    publish = HadoopFolder.publish_text
    first_batch, second_batch = split_into_batches(
        load_table(spark, awkward_dir, table), 2
    )
    second_batch.write.parquet(inbox)
    job(spark, awkward_dir, output, inbox)
    first_batch.write.mode("append").parquet(inbox)

    def publish_then_fail(*args):
        publish(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFolder, "publish_text", publish_then_fail)
        job(spark, awkward_dir, output, inbox)
    assert_rows_equal(job(spark, awkward_dir, output, inbox), job(spark, awkward_dir))


def test_scoring_resumes_with_saved_model(spark, awkward_dir, sample_dir, tmp_path):
    inbox = f"{tmp_path}/inbox"
    output = f"{tmp_path}/out"
    batches = split_into_batches(load_table(spark, awkward_dir, "campaigns"), 2)
    for batch_df, source in zip(batches, [awkward_dir, sample_dir]):
        batch_df.write.mode("append").parquet(inbox)
        scores_df = stream_campaign_scoring(spark, source, output, inbox)
    single_run_df = stream_campaign_scoring(spark, awkward_dir)
    assert_rows_equal(scores_df.drop("sentiment"), single_run_df.drop("sentiment"))


def test_stream_scoring_with_lexicon_too_large_to_inline(
    spark, awkward_dir, monkeypatch
):
    inline_scores_df = stream_campaign_scoring(spark, awkward_dir)
    monkeypatch.setattr(lookups, "MAX_INLINE_ENTRIES", 0)
    assert_rows_equal(stream_campaign_scoring(spark, awkward_dir), inline_scores_df)


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    totals = [
        stream_word_counts(spark, awkward_dir, str(tmp_path)).agg(F.sum("n")).first()
        for _ in range(2)
    ]
    assert totals[0] == totals[1]
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == 3
