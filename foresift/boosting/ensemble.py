"""Scoring, inspection and persistence for a fitted ensemble of boosted trees."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foresift.boosting.binning import Block, BinEdges
from foresift.boosting.forest import (
    LEAF,
    NODE_SCHEMA,
    Forest,
    sort_nodes,
    build_node_table,
)
from foresift.boosting.settings import BoostSettings
from foresift.functions.numbers import sigmoid
from foresift.models.matrix import FEATURE_COLUMNS
from foresift.operators.bounded import local_table
from foresift.session import ship_package

SUMMARY_SCHEMA = """
    settings string, base_margin double, edges array<array<double>>, count_edges array<bigint>"""
USAGE_SCHEMA = "feature_index int, n_splits bigint, gain double, cover double"


@dataclass(frozen=True)
class BoostedModel:
    """Tree ensemble that scores ``FeatureMatrix`` rows by adding leaf values to ``base_margin``."""

    settings: BoostSettings
    base_margin: float
    edges: BinEdges
    nodes: np.ndarray
    names: DataFrame

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return int(self.nodes["tree"].max()) + 1

    def first_trees(self, n_trees: int) -> "BoostedModel":
        """Return the model truncated to at most its first ``n_trees`` trees."""
        return replace(self, nodes=self.nodes[self.nodes["tree"] < n_trees])

    def staged_margins(self, tree_counts: Sequence[int]) -> Column:
        """Return an array column of the margin at each tree count, computed in a single pass."""
        if not all(0 <= count <= self.n_trees for count in tree_counts):
            raise ValueError(
                f"The model has {self.n_trees} trees, not {max(tree_counts)}."
            )
        ship_package(self.names.sparkSession)
        forest = Forest(self.nodes)
        edges = self.edges
        base_margin = self.base_margin

        @F.arrow_udf("array<double>")
        def margins(numbers: pa.Array, indices: pa.Array, counts: pa.Array) -> pa.Array:
            block = Block.of(numbers, indices, counts, edges)
            totals = np.full((len(tree_counts), block.n_rows), base_margin)
            for tree in range(max(tree_counts)):
                totals[np.greater(tree_counts, tree)] += forest.predict([tree], block)
            offsets = np.arange(block.n_rows + 1, dtype=np.int32) * len(tree_counts)
            return pa.ListArray.from_arrays(offsets, totals.T.ravel())

        return margins(*FEATURE_COLUMNS)

    def margin(self) -> Column:
        """Return the raw margin of the full ensemble."""
        return self.staged_margins([self.n_trees])[0]

    def probability(self, margin: Column | None = None) -> Column:
        """Return the probability of label 1 from ``margin``, or by default the full ensemble."""
        return sigmoid(
            self.settings.odds_scale * (self.margin() if margin is None else margin)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``margin`` and ``probability`` columns."""
        scored = df.withColumn("margin", self.margin()).drop(*FEATURE_COLUMNS)
        return scored.withColumn("probability", self.probability(F.col("margin")))

    def tree_table(self) -> DataFrame:
        """Return one row per node. Values below ``threshold`` go left; leaves set ``leaf_value``."""
        rules = zip(self.nodes["feature_index"], self.nodes["bin"])
        thresholds = [
            np.nan if rule[0] == LEAF else self.edges.threshold(*rule) for rule in rules
        ]
        nodes = pd.DataFrame(self.nodes).assign(threshold=thresholds)
        nodes_df = local_table(
            self.names.sparkSession, nodes, f"{NODE_SCHEMA}, threshold double"
        )
        is_leaf = F.col("feature_index") == LEAF
        return nodes_df.join(self.names, "feature_index", "left").select(
            F.col("tree").alias("tree_no"),
            "node_id",
            "depth",
            is_leaf.alias("is_leaf"),
            "feature",
            "threshold",
            F.when(~is_leaf, F.col("gain")).alias("gain"),
            "cover",
            F.when(is_leaf, F.col("value")).alias("leaf_value"),
            F.when(~is_leaf, F.col("missing_right")).alias("missing_right"),
        )

    def importance(self) -> DataFrame:
        """Rank the features used in splits, with normalized gain, cover and split frequency.

        Normalized gain is also known as relative influence.
        """
        splits = self.nodes[self.nodes["feature_index"] != LEAF]
        per_index = (
            pd.DataFrame(splits[["feature_index", "gain", "cover"]])
            .assign(n_splits=1)
            .groupby("feature_index", as_index=False)
            .sum()
        )
        per_feature = (
            local_table(self.names.sparkSession, per_index, USAGE_SCHEMA)
            .join(self.names, "feature_index", "left")
            .groupBy("feature")
            .agg(*(F.sum(name).alias(name) for name in ("n_splits", "gain", "cover")))
        )
        # An unpartitioned window is safe here: it holds at most one row per split in the model.
        global_window = Window.partitionBy()
        shares = {
            name: F.col(source) / F.sum(source).over(global_window)
            for name, source in {
                "gain": "gain",
                "cover": "cover",
                "frequency": "n_splits",
            }.items()
        }
        rank = F.row_number().over(global_window.orderBy(F.desc("gain"), "feature"))
        return per_feature.withColumns(shares).withColumn("importance_rank", rank)

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's DataFrames, keyed by the relative Parquet paths ``load`` expects."""
        spark = self.names.sparkSession
        edges = self.edges.numbers, self.edges.counts
        summary = (json.dumps(asdict(self.settings)), self.base_margin, *edges)
        return {
            "model/summary": local_table(spark, [summary], SUMMARY_SCHEMA),
            "model/nodes": local_table(spark, pd.DataFrame(self.nodes), NODE_SCHEMA),
            "model/features": self.names,
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load a model whose ``tables`` were written under the job output directory ``path``."""
        summary, nodes, names = (
            spark.read.parquet(f"{path}/model/{name}")
            for name in ("summary", "nodes", "features")
        )
        settings, base_margin, numeric_edges, count_edges = summary.first()
        edges = BinEdges(numeric_edges, np.array(count_edges, np.int64))
        node_table = sort_nodes(build_node_table(nodes.toArrow().to_pandas()))
        return cls(
            BoostSettings(**json.loads(settings)), base_margin, edges, node_table, names
        )
