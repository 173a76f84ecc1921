"""Extract a web page's main text using a minimum cut between content and boilerplate.

A logistic classifier gives each block a cost for either label. Edges between neighbouring blocks
penalize differing labels, with higher weights for blocks that are closer in the DOM tree. The
minimum-cost labelling keeps short lines inside an article and drops isolated lines outside it.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.llm.block_features import (
    NON_ARTICLE_MARKS,
    extract_block_features,
    find_sibling_groups,
)
from foresift.llm.html_blocks import Block, parse_blocks
from foresift.llm.min_cut import min_cut_labels
from foresift.llm.texts import Texts, add_text_metrics
from foresift.operators.columns import named
from foresift.session import materialize

CAPACITY_PER_NAT = 100

# Each feature's contribution to the log-odds that a block is content. These weights are hand-tuned
# for common layouts; use ``fit_block_weights`` to learn them from pages with known article text.
BLOCK_WEIGHTS = {
    "bias": -5.5,
    "log_length": 0.6,
    "mostly_links": -8.0,
    "ends_sentence": 0.5,
    "paragraph": 0.5,
    "heading": 0.5,
    "title": 7.0,
    "code": 0.5,
    "article": 5.0,
    "main": 1.0,
    "in_densest_part": 4.0,
    "under_title": 1.5,
    "in_repeated_card": -11.0,
    "beside_article": -3.0,
    "in_other_article": -14.0,
    "header": -6.0,
    "named": -15.0,
    "form": -20.0,
    "furniture": -30.0,
}


def build_smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges linking each block to the previous block and to its previous sibling.

    Blocks that the markup already separates, such as an ad and the text around it, get no edge,
    so there is no penalty for labelling them differently.
    """
    block_marks = [block.element.marks & NON_ARTICLE_MARKS for block in blocks]
    last_sibling = {}
    for index, (block, marks, group) in enumerate(
        zip(blocks, block_marks, find_sibling_groups(blocks))
    ):
        if index and marks == block_marks[index - 1]:
            yield index - 1, index, 4 / (2 + block.steps)
        if (group, marks) in last_sibling:
            yield last_sibling[group, marks], index, 2.5
        last_sibling[group, marks] = index


def extract_page_text(
    html: str, weights: Mapping[str, float] = BLOCK_WEIGHTS, smoothness: float = 1.0
) -> str:
    """Return the text of a single page's content blocks, joined with spaces."""
    blocks = parse_blocks(html)
    # The cut depends only on the difference between the labels' negative log-probabilities,
    # which is the log-odds.
    log_odds = (
        sum(weights.get(name, 0.0) * value for name, value in features.items())
        for features in extract_block_features(blocks)
    )
    edge_scale = CAPACITY_PER_NAT * smoothness
    labels = min_cut_labels(
        [round(CAPACITY_PER_NAT * logit) for logit in log_odds],
        (
            (a, b, round(edge_scale * edge_weight))
            for a, b, edge_weight in build_smoothness_edges(blocks)
        ),
    )
    return " ".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    weights: Mapping[str, float] = BLOCK_WEIGHTS,
    smoothness: float = 1.0,
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, ads, forms and comments.

    ``smoothness`` scales the edge weights; at 0 only the classifier is used. Null, empty and
    boilerplate-only pages produce an empty string, and malformed HTML is parsed leniently. Ties
    are labelled as boilerplate. Pages are processed independently, so duplicate rows get the same
    result and empty input gives empty output. Each page is held in memory in full, at a few hundred
    bytes per element. An existing ``text`` column is replaced; other columns are preserved.
    """

    def extract_batch(texts: Texts) -> list[list[str]]:
        return [
            [extract_page_text(page, weights, smoothness) for page in texts.decoded()]
        ]

    return add_text_metrics(pages, html, "text string", extract_batch)


def fit_block_weights(
    pages: DataFrame, html: str = "html", article: str = "article", l2: float = 1e-3
) -> dict[str, float]:
    """Fit the block classifier on all pages with non-null ground-truth ``article`` text.

    A block is labelled as content if its text occurs in the article.
    """
    feature_names = [name for name in BLOCK_WEIGHTS if name != "bias"]

    def featurize_page(page: str) -> list[tuple[str, list[float]]]:
        blocks = parse_blocks(page)
        vectors = (
            [float(features.get(name, 0)) for name in feature_names]
            for features in extract_block_features(blocks)
        )
        return [(f" {block.text} ", vector) for block, vector in zip(blocks, vectors)]

    labelled_df = (
        pages.select(named(html), named(article)).toDF("html", "known").dropna()
    )
    labelled_df = labelled_df.withColumn("known", F.format_string(" %s ", "known"))
    schema = "blocks array<struct<text string, features array<double>>>"
    blocks_df = add_text_metrics(
        labelled_df,
        "html",
        schema,
        lambda texts: [list(map(featurize_page, texts.decoded()))],
    )
    training_df = blocks_df.select("known", F.inline("blocks")).select(
        F.col("known").contains(F.col("text")).cast("int").alias("label"),
        array_to_vector(F.col("features")).alias("features"),
    )
    model = LogisticRegression(regParam=l2).fit(materialize(training_df))
    return {
        "bias": model.intercept,
        **dict(zip(feature_names, model.coefficients.tolist())),
    }
