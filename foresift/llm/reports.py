"""Reports that run each corpus operator on a full table and return one compact row per result.

Long outputs are reported as digests, which makes runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.llm.fill_in_middle import fill_in_middle, restore_text
from foresift.llm.filter_audit import (
    audit_filters,
    common_filters,
    compute_filter_metrics,
)
from foresift.llm.jaccard import JaccardJoin
from foresift.llm.language import fit_language_model, identify_languages
from foresift.llm.licenses import scan_licenses
from foresift.llm.likeness import fit_likeness_model
from foresift.llm.main_text import extract_main_text
from foresift.llm.mixing import assign_cyclic_weights, add_size_and_quality, mix_sources
from foresift.llm.neighbours import find_nearest_neighbours
from foresift.llm.packing import pack_pieces
from foresift.llm.personal_data import RECOGNIZERS, find_personal_data
from foresift.llm.quality import evaluate_quality
from foresift.llm.repeats import remove_repeated_substrings
from foresift.llm.simhash import group_near_duplicates
from foresift.llm.tables import SOURCE_WEIGHTS, read_table, read_trusted_ids
from foresift.llm.tokenizing import tokenize_and_chunk
from foresift.session import materialize_as_parquet, ensure_min_partitions

QUERY_STRIDE = 50
N_FOLDS = 5


def _read_documents(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *others)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token sequences."""
    chunks_df = tokenize_and_chunk(_read_documents(spark, data_dir), tokenizer)
    digest = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks_df.select("doc_id", "start", "length", digest, "doc_tokens")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = ensure_min_partitions(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages_df).select("page_id", "url", "text", n_chars)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's base PII matches by kind, and list all detected spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", lambda span: span.base)
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_base_spans(recognizer.kind).alias(f"n_{recognizer.kind}")
            for recognizer in RECOGNIZERS
            if recognizer.base
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    docs_df = _read_documents(spark, data_dir, "source")
    metrics_df = materialize_as_parquet(add_size_and_quality(docs_df).drop("text"))
    mixed_df = mix_sources(
        metrics_df, assign_cyclic_weights(metrics_df, SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license (null if none) and all its license notices."""
    best_match = F.get("notices", 0)
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        best_match.license.alias("license"),
        F.coalesce(best_match.coverage, F.lit(0.0)).alias("coverage"),
        F.size("notices").cast("bigint").alias("n_notices"),
        "notices",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it resembles the trusted documents."""
    docs_df = _read_documents(spark, data_dir)
    scored_df = evaluate_quality(
        docs_df, fit_likeness_model(docs_df, read_trusted_ids(spark, data_dir))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio", "threshold"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours (excluding self) of vectors whose id is a multiple of 50."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and report what remains of each document.

    ``text`` holds the remaining content, with U+FFFD in place of partially removed characters.
    """
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("removed"),
        "spans",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds.

    Documents with a null id belong to no fold: they are scored but excluded from training.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    docs_df = _read_documents(spark, data_dir, "lang").withColumn("held_out", fold == 0)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of four-word shingles."""
    jaccard_join = JaccardJoin(
        _read_documents(spark, data_dir), shingle_words=4, percent=85
    )
    return jaccard_join.groups().select("doc_id", "n_shingles", "component_id")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half the documents, with digests to verify the round trip."""
    restored_text = restore_text(F.col("output"), F.col("form"))
    return fill_in_middle(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text, 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals and label losses per source for each ordering of five common filters.

    A document with multiple label rows counts as good (or toxic) if any row has that label.
    """
    label_aggs = (
        F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")
    )
    labels_df = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    metrics_df = compute_filter_metrics(_read_documents(spark, data_dir, "source"))
    loss_conditions = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filters(
        metrics_df.join(labels_df, "doc_id", "left"),
        common_filters(),
        "part",
        loss_conditions,
    )
