"""Count hashed n-grams by class across a corpus for fitting multinomial models."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from foresift.llm.texts import Batches, Texts, use_small_arrow_batches, to_utf8_bytes

CELLS_PER_ROW = 8_192
BLOCK_FIELDS = "first bigint, cells array<bigint>"


def _sum_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in blocks:
        total += batch["cells"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
    yield pa.record_batch({"first": batch["first"][:1], "cells": [total]})


def count_by_class(
    docs: DataFrame,
    text: str,
    class_index: Column,
    shape: tuple[int, int],
    bucket_fn: Callable[[Texts], tuple[np.ndarray, np.ndarray | None]],
) -> np.ndarray:
    """Return a class-by-bucket count matrix of the given ``shape``.

    ``bucket_fn`` maps a batch of texts to bucket indices and their counts (``None`` counts each
    index once). Each task pre-aggregates its partition and emits blocks of the matrix, so neither
    the shuffle size nor the result size depends on the number of documents in a class.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            labels = batch["class_no"].to_numpy()
            for label in np.unique(labels):
                for texts in Texts.of(batch["text"].filter(labels == label)).chunks():
                    counts[label] += np.bincount(
                        *bucket_fn(texts), minlength=shape[1]
                    ).astype(np.int64)
        for offset in range(0, counts.size, CELLS_PER_ROW):
            if (block := counts.ravel()[offset : offset + CELLS_PER_ROW]).any():
                yield pa.record_batch({"first": [offset], "cells": [block]})

    use_small_arrow_batches(docs.sparkSession)
    block_sums = (
        docs.select(class_index.alias("class_no"), to_utf8_bytes(text).alias("text"))
        .mapInArrow(count_partition, BLOCK_FIELDS)
        .groupBy("first")
        .applyInArrow(_sum_blocks, BLOCK_FIELDS)
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    for offset, block in zip(block_sums["first"].to_pylist(), block_sums["cells"]):
        totals.ravel()[offset : offset + len(block)] = block.values
    return totals
