"""Frequent itemsets, association rules and recommendations for market basket analysis.

A basket is the set of non-null items in an array. Support and confidence thresholds are compared
as exact fractions, so results exactly at a threshold are never lost to floating-point rounding.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.tokens import array_or_empty
from foresift.operators.joins import join_row_results, join_skewed
from foresift.session import (
    materialize_as_parquet,
    materialize,
    get_shuffle_partitions,
    ensure_min_partitions,
)

MAX_INLINE_RULES = 100
SALT_BASKETS = 10_000
SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class FrequentItemsets:
    """Frequent itemsets: each sorted ``itemset`` and its ``n_baskets`` out of ``total`` baskets."""

    counts: DataFrame
    total: int

    def table(self) -> DataFrame:
        """Return each itemset with its size (``n_goods``), basket count and ``support``."""
        return self.counts.select(
            "itemset",
            F.array_size("itemset").alias("n_goods"),
            "n_baskets",
            (F.col("n_baskets") / self.total).alias("support"),
        )

    def rules(self, min_confidence: float) -> DataFrame:
        """Generate single-consequent association rules with support, confidence and lift."""
        threshold = Fraction(str(min_confidence))
        n_baskets = F.col("n_baskets")
        n_antecedent = F.col("n_antecedent")
        candidates_df = self.counts.withColumn(
            "consequent", F.explode("itemset")
        ).withColumn("antecedent", F.array_remove("itemset", F.col("consequent")))
        item_counts_df = self.counts.filter(F.array_size("itemset") == 1).select(
            F.col("itemset")[0].alias("consequent"), n_baskets.alias("n_consequent")
        )
        return (
            candidates_df.join(
                self.counts.toDF("antecedent", "n_antecedent"), "antecedent"
            )
            .filter(
                n_baskets * threshold.denominator >= n_antecedent * threshold.numerator
            )
            .join(item_counts_df, "consequent")
            .select(
                "antecedent",
                "consequent",
                "n_baskets",
                (n_baskets / self.total).alias("support"),
                (n_baskets / n_antecedent).alias("confidence"),
                (n_baskets / n_antecedent / (F.col("n_consequent") / self.total)).alias(
                    "lift"
                ),
            )
        )


def mine_itemsets(
    baskets: DataFrame, items_col: str, min_support: float
) -> FrequentItemsets:
    """Find all itemsets with at least ``min_support`` among the non-null baskets."""
    non_null_df = baskets.select(items_col).filter(F.col(items_col).isNotNull())
    items_df = ensure_min_partitions(non_null_df).select(
        F.array_distinct(F.array_compact(items_col)).alias("items")
    )
    total = non_null_df.count()
    min_count = max(math.ceil(total * Fraction(str(min_support))), 1)
    # MLlib computes ceil(support * total) in floating point; subtracting 0.5 from the count
    # makes it round to exactly min_count.
    freq_df = (
        FPGrowth(minSupport=(min_count - 0.5) / max(total, 1))
        .fit(items_df)
        .freqItemsets
    )
    counts_df = freq_df.select(
        F.sort_array("items").alias("itemset"), F.col("freq").alias("n_baskets")
    )
    return FrequentItemsets(materialize(counts_df), total)


def join_candidate_rules(items_df: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """Join each basket to every ``rule`` whose first antecedent item is among its ``items``.

    The join key is salted to spread hot items across tasks, with rules replicated for each salt.
    """
    keyed_rules_df = rules.withColumn("item", F.col("rule.antecedent")[0])
    exploded_df = items_df.withColumn("item", F.explode(F.array_distinct("items")))
    counts_df = (
        exploded_df.groupBy("item").count().join(keyed_rules_df, "item", "left_semi")
    )
    max_salts = F.lit(
        SALTS_PER_PARTITION * get_shuffle_partitions(items_df.sparkSession)
    )
    n_salts = F.least(F.ceil(F.col("count") / SALT_BASKETS), max_salts)
    counts_df = materialize(counts_df.withColumn("n_salts", n_salts))
    salted_df = join_skewed(exploded_df, counts_df, ["item"], "count")
    salted_df = salted_df.withColumn("salt", F.pmod(F.xxhash64(key), "n_salts"))
    salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
    replicated_df = materialize_as_parquet(
        keyed_rules_df.join(counts_df, "item").select("item", "rule", salts)
    )
    return salted_df.join(replicated_df, ["item", "salt"])


def recommend_items(
    baskets: DataFrame, key: str, items_col: str, rules: DataFrame
) -> DataFrame:
    """Return each basket's ``recommended`` items: consequents of matching rules not already in it.

    Up to ``MAX_INLINE_RULES`` rules are evaluated against every basket without a join. With more
    rules, each basket is joined only to those whose first antecedent item it contains.
    """
    rules = materialize(
        rules.select(F.struct("antecedent", "consequent").alias("rule"))
    )
    items_df = baskets.select(
        key, array_or_empty(F.array_compact(items_col)).alias("items")
    )

    def is_applicable(rule: Column) -> Column:
        has_antecedent = F.forall(
            rule["antecedent"], lambda item: F.array_contains("items", item)
        )
        return ~F.array_contains("items", rule["consequent"]) & has_antecedent

    if rules.count() <= MAX_INLINE_RULES:
        with_rules_df = items_df.withColumn(
            "rules", rules.agg(F.collect_list("rule")).scalar()
        )
        recommendations = F.array_distinct(
            F.filter("rules", is_applicable)["consequent"]
        )
        return with_rules_df.select(
            key, F.sort_array(recommendations).alias("recommended")
        )
    recommendations = (
        join_candidate_rules(items_df, key, rules)
        .filter(is_applicable(F.col("rule")))
        .groupBy(key)
        .agg(F.sort_array(F.collect_set("rule.consequent")).alias("recommended"))
    )
    all_baskets_df = join_row_results(items_df.select(key), recommendations, key)
    return all_baskets_df.withColumn(
        "recommended", array_or_empty(F.col("recommended"))
    )
