"""Market basket analysis: frequent itemsets, association rules and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.operators.baskets import mine_itemsets, recommend_items
from foresift.sources.inputs import Source, load_table
from foresift.sources.outputs import write_outputs

ITEMS_COLUMN = "item_ids"


def frequent_itemsets(
    spark: SparkSession, source: Source, min_support: float = 0.5
) -> DataFrame:
    """Find all itemsets with a support of at least ``min_support``."""
    return mine_itemsets(
        load_table(spark, source, "baskets"), ITEMS_COLUMN, min_support
    ).table()


def association_rules(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.5,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Mine association rules from frequent itemsets, with support, confidence and lift."""
    itemsets = mine_itemsets(
        load_table(spark, source, "baskets"), ITEMS_COLUMN, min_support
    )
    return itemsets.rules(min_confidence)


def long_tail_rules(
    spark: SparkSession, source: Source, min_support: float = 0.02
) -> DataFrame:
    """Mine association rules at low support to find bundles beyond the most popular items."""
    return association_rules(spark, source, min_support)


def basket_recommendation_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_support: float = 0.5,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Recommend additional items for each basket, and write the itemsets and rules used."""
    baskets = load_table(spark, source, "baskets")
    itemsets = mine_itemsets(baskets, ITEMS_COLUMN, min_support)
    rules = itemsets.rules(min_confidence)
    write_outputs(spark, output, {"itemsets": itemsets.table(), "rules": rules})
    recommendations = recommend_items(baskets, "basket_id", ITEMS_COLUMN, rules)
    return recommendations.withColumn("n_recommended", F.array_size("recommended"))
