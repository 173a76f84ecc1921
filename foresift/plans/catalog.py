"""Product catalog jobs: export parsing, upserts, topic modelling and TF-IDF."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.strings import normalize_text, strip_accents
from foresift.functions.tokens import array_or_empty, whitespace_tokens
from foresift.models.topics import TopicModel, fit_topics
from foresift.operators.columns import project_columns
from foresift.operators.ranking import latest_per_key
from foresift.operators.terms import DEFAULT_VOCABULARY_SIZE, hashed_tf_idf, tf_idf
from foresift.operators.words import remove_stop_words
from foresift.session import materialize, ensure_min_partitions
from foresift.sources.exports import (
    parse_delimited,
    parse_json_arrays,
    read_delimited,
    read_json_arrays,
)
from foresift.sources.inputs import (
    CATALOG_EXPORT_COLUMNS,
    Inputs,
    Source,
    load_files,
    load_stop_words,
    load_table,
)
from foresift.sources.outputs import resolve_output_dir, write_outputs
from foresift.sources.store import TableStore

KEY = "product_id"
JSON_FIELDS = (
    "ProductId",
    "Name",
    "Description",
    "Category",
    "Features",
    "MediumImage",
)


def get_latest_values(catalog: DataFrame, column: str) -> DataFrame:
    """Return ``column`` from each product's latest record, breaking ties by the greatest value."""
    latest = latest_per_key(
        catalog.select(KEY, "exported_at", column), [KEY], ["exported_at"]
    )
    return latest.drop("exported_at")


def catalog_csv_scan(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = CATALOG_EXPORT_COLUMNS,
    separator: str = ";",
) -> DataFrame:
    """Read delimited catalog exports as strings, one row per line regardless of field count."""
    if input_dir := Inputs.of(source).files:
        return read_delimited(spark, input_dir, columns, separator).drop("exported_at")
    return parse_delimited(load_files(spark, source, "catalog_csv"), columns, separator)


def catalog_name_cleaning_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Read JSON catalog exports, normalize product names to ASCII and report unreadable files."""
    if input_dir := Inputs.of(source).files:
        parsed = read_json_arrays(spark, input_dir, JSON_FIELDS)
    else:
        parsed = parse_json_arrays(
            load_files(spark, source, "catalog_json"), JSON_FIELDS
        )
    write_outputs(spark, output, {"unreadable_files": parsed.unreadable})
    column_mapping = {"ProductId": KEY, "Category": "category", "Name": "name"}
    return project_columns(
        parsed.objects, ["file_path", *column_mapping], column_mapping
    ).withColumns(
        {
            "plain_name": strip_accents(F.col("name")),
            "clean_name": normalize_text(F.col("name")),
        }
    )


def merge_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a batch of exports into the catalog in ``output_dir``, and return the merged table."""
    store = TableStore(exports.sparkSession, f"{output_dir}/catalog")
    store.create(exports.schema, [KEY], ["exported_at"])
    store.upsert(exports)
    return store.read()


def catalog_export_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert exports into the catalog in ``output``, keeping the latest record per product."""
    exports = load_table(spark, source, "catalog_products")
    return merge_exports(exports, resolve_output_dir(spark, output))


def _fit_product_name_topics(
    spark: SparkSession, source: Source, n_topics: int, max_terms: int
) -> TopicModel:
    names = ensure_min_partitions(
        load_table(spark, source, "catalog_products").select("name")
    )
    stop_words = load_stop_words(spark, source, "portuguese")
    documents = remove_stop_words(names, whitespace_tokens(F.col("name")), stop_words)
    return fit_topics(
        documents.select("tokens"), "tokens", n_topics, max_terms=max_terms
    )


def catalog_topics_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_topics: int = 10,
    n_terms: int = 3,
    max_terms: int = DEFAULT_VOCABULARY_SIZE,
) -> DataFrame:
    """Fit topics on product names, write all term weights and return each topic's top terms."""
    model = _fit_product_name_topics(spark, source, n_topics, max_terms)
    write_outputs(spark, output, {"term_weights": model.term_weights()})
    return model.top_terms(n_terms)


def catalog_topic_matrix(
    spark: SparkSession,
    source: Source,
    n_topics: int = 10,
    max_terms: int = DEFAULT_VOCABULARY_SIZE,
) -> DataFrame:
    """Return the topic-term probabilities of a topic model fitted on the product names."""
    return _fit_product_name_topics(spark, source, n_topics, max_terms).term_weights()


def catalog_hashed_tfidf_job(
    spark: SparkSession, source: Source, n_buckets: int = 20
) -> DataFrame:
    """Compute TF-IDF for product names using feature hashing, which needs no vocabulary."""
    records = load_table(spark, source, "catalog_products").select(KEY, "name")
    tokens = whitespace_tokens(F.col("name"))
    names = records.filter(F.col("name").isNotNull()).distinct()
    weighted = hashed_tf_idf(names, tokens, n_buckets, corpus=records)
    counts = F.posexplode(vector_to_array(F.col("counts"))).alias("bucket", "tf")
    exploded = weighted.select(
        KEY, "name", vector_to_array(F.col("weights")).alias("weights"), counts
    )
    weight = F.col("weights")[F.col("bucket")].alias("weight")
    return exploded.filter("tf > 0").select(
        KEY, "name", "bucket", F.col("tf").cast("int"), weight
    )


def catalog_description_tfidf(spark: SparkSession, source: Source) -> DataFrame:
    """Compute TF-IDF for each product's latest description, after normalizing the text."""
    products = get_latest_values(
        load_table(spark, source, "catalog_products"), "description"
    )
    terms = F.regexp_extract_all(normalize_text(F.col("description")), F.lit(r"\S+"), 0)
    return tf_idf(
        materialize(products.select(KEY, array_or_empty(terms).alias("terms"))),
        KEY,
        "terms",
    )
