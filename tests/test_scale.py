"""Requirements for running jobs on a cluster: query plan shape and fault tolerance."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from foresift import session
from foresift.jobs import get_all_jobs
from foresift.operators import joins, pairs
from foresift.operators.bounded import collect_bounded, local_table
from tests.support import get_partition_sizes, get_physical_plan

JOBS = get_all_jobs()
SHUFFLE_RE = re.compile(r"\bExchange \w+")


@pytest.mark.parametrize(
    "name",
    ["sentiment_score", "campaign_features", "campaign_label_codes"],
)
def test_row_level_features_use_no_shuffle_or_python_udf(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert not SHUFFLE_RE.search(plan)
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [("image_fingerprints", 0), ("keyword_vocabulary", 1), ("price_indicator_job", 2)],
)
def test_number_of_shuffles(spark, sample_dir, name, n_shuffles):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert len(SHUFFLE_RE.findall(plan)) == n_shuffles
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    ("name", "in_scan"),
    [
        ("sentiment_score", "ReadSchema: struct<project_id:string,description:string>"),
        ("price_date_slice", "GreaterThanOrEqual(bar_date,2017-06-01)"),
        ("latest_fx_quotes", "In(symbol,"),
        ("catalog_csv_scan", "EqualTo(folder,catalog_csv)"),
        ("image_fingerprints", "EqualTo(n_channels,3)"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, in_scan, capsys
):
    JOBS[name](spark, sample_dir).explain("formatted")
    assert in_scan in capsys.readouterr().out


def test_plan_stays_small_with_many_shuffle_partitions(spark, sample_dir):
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", 50_000)
    assert (
        len(get_physical_plan(JOBS["quote_macd"](large_session, sample_dir))) < 100_000
    )


def test_streaming_join_with_large_lookup_spreads_hot_key_across_tasks(
    spark, tmp_path, monkeypatch, without_automatic_help
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    (inbox := tmp_path / "inbox").mkdir()
    for n in range(8):
        (inbox / str(n)).write_text("the\n" * 100 + "rare\nunlisted\n")
    words_df = spark.readStream.text(str(inbox)).toDF("word")
    lookup_df = local_table(
        spark, [("the", 1), ("rare", 2), ("unused", 3)], "word string, score int"
    )
    joined_df = joins.join_lookup(words_df, lookup_df, "word").withColumn(
        "task", F.spark_partition_id()
    )
    rows = []
    writer = joined_df.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    expected = {("the", 1): 800, ("rare", 2): 8, ("unlisted", None): 8}
    assert Counter(row[:2] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(session.CHECKPOINT_DIR_KEY) in session.new_scratch_path(
        spark, "table"
    )


def test_shared_dir_reflects_config_change(spark, tmp_path):
    def configure_session(checkpoint_dir):
        return SparkSession.builder.config(
            session.CHECKPOINT_DIR_KEY, checkpoint_dir
        ).getOrCreate()

    original_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    try:
        updated_session = configure_session(f"file://{tmp_path}/")
        assert (
            str(tmp_path)
            in session.get_shared_dir(updated_session)
            == session.get_shared_dir(updated_session)
        )
    finally:
        configure_session(original_dir)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


@pytest.mark.parametrize("gather", [pairs.pairs_within, pairs.as_tiles])
def test_partition_size_stays_bounded_with_many_group_members(
    spark, monkeypatch, gather
):
    sizes, original_tiles = [], pairs._tiles

    def spy_tiles(partitioned_df):
        sizes.extend(get_partition_sizes(partitioned_df))
        return original_tiles(partitioned_df)

    monkeypatch.setattr(pairs, "_tiles", spy_tiles)
    monkeypatch.setattr(pairs, "SORTED_PER_TASK", 500, raising=False)
    df = spark.range(16_000, numPartitions=2).selectExpr(
        "id div 2 as group", "id as member"
    )
    assert gather(df).count() == 8_000
    assert sum(sizes) == 16_000 and max(sizes) < 750
