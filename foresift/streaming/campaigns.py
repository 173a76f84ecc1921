"""Streaming jobs for campaign scoring and word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foresift.models.naive_bayes import NaiveBayesModel
from foresift.operators.words import word_frequency
from foresift.plans.campaign_models import fit_text_size_model, predict_by_text_size
from foresift.plans.campaign_text import with_graded_sentiment
from foresift.sources.inputs import Source, load_stop_words, load_table
from foresift.streaming.feed import StreamingJob

SCORE_SCHEMA = (
    "project_id string, probability double, final_status int, sentiment bigint"
)


def stream_campaign_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append a prediction and a sentiment score for each incoming test campaign.

    The first call fits a naive Bayes model on the source campaigns and saves it. Every call scores
    with the saved model.
    """
    job = StreamingJob(spark, output)
    model_store = job.store("model")
    if not model_store.exists():
        model_store.replace(
            fit_text_size_model(load_table(spark, source, "campaigns")).table(spark)
        )
    campaigns_df = job.arrivals("campaigns", inbox, source)
    predictions_df = predict_by_text_size(
        campaigns_df, NaiveBayesModel.from_table(model_store.read())
    )
    score_store = job.store("scores")
    schema = StructType.fromDDL(SCORE_SCHEMA)
    score_store.create(schema)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Score sentiment per micro-batch, where the lookup works for a lexicon of any size.
        score_store.append(
            with_graded_sentiment(batch_df, source).select(schema.names), batch_id
        )

    job.drain(predictions_df.writeStream.foreachBatch(score_batch))
    return score_store.read()


def stream_word_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain running word counts over the descriptions of incoming campaigns."""
    job = StreamingJob(spark, output)
    campaigns_df = job.arrivals("campaigns", inbox, source)
    counts_df = word_frequency(
        campaigns_df, "description", load_stop_words(spark, source)
    )
    store = job.store("word_counts")
    # Spark's state store holds the totals. They only increase, so the highest count is the latest.
    store.create(counts_df.schema, ["word"], ["n"])

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.upsert(batch_df)

    job.drain(counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch))
    return store.read()
