"""Approximate nearest neighbours by query-aware collision counting (Huang et al., 2015).

Each hash function is a random projection, stored as a sorted array. A vector collides with a
query if its projection falls in a window centred on the query's. Virtual rehashing widens the
windows incrementally, and only vectors that collide in enough projections are verified. The
search stops once k verified vectors are within the current search radius. Collision counts carry
over between iterations, so each one scans only the newly covered ranges, unless they are very wide.

All rows are indexed, in shards of bounded size. Each task searches a bundle of shards for a block
of queries, and a query's k-th nearest distance so far bounds its search in the next shard. A query
without such a bound starts at the median radius needed by earlier queries.
"""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from foresift.functions.numbers import finite
from foresift.operators.columns import named
from foresift.session import get_shuffle_partitions

SHARD_ROWS = 8_192
MIN_BUNDLES = 32
# Approximate number of vector elements in a full item bundle or query block.
VALUES_PER_SIDE = 1 << 23
QUERIES_PER_STEP = 64
FIRST_RADIUS = 0.25
RADIUS_GROWTH = 2.0
DIAMETER = 2.0
# Keeps rounding errors from pushing an exact duplicate of the query outside its windows.
MIN_RADIUS = 1e-6
# Above this fraction of a shard's entries, a vectorized full scan is faster than range scans.
MAX_WALKED_SHARE = 1 / 8
# Window half-width in radii. This value best distinguishes a radius from a slightly larger one.
WINDOW_RADII = 1.4
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def random_directions(dimension: int, count: int, seed: int) -> np.ndarray:
    """Sample blockwise-orthogonal directions that project a unit vector with variance 1."""
    rng, bases = np.random.default_rng(seed), []
    for offset in range(0, count, dimension):
        gaussian = rng.standard_normal((dimension, min(dimension, count - offset)))
        bases.append(np.linalg.qr(gaussian).Q.T)
    return np.concatenate(bases) * math.sqrt(dimension)


def collision_threshold(n_projections: int, miss_rate: float) -> int:
    """Return the minimum collision count for a false negative rate up to about ``miss_rate``."""
    normal = NormalDist()
    collision_prob = 2 * normal.cdf(WINDOW_RADII) - 1
    stddev = math.sqrt(n_projections * collision_prob * (1 - collision_prob))
    return math.ceil(
        n_projections * collision_prob + normal.inv_cdf(miss_rate) * stddev
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.clip(2 - 2 * cosines, 0, DIAMETER**2))


class SortedProjections:
    """One sorted array per projection. ``edges`` are a window's start and end index in each."""

    def __init__(self, projections: np.ndarray) -> None:
        self.n_projections, self.n_vectors = projections.shape
        order = projections.argsort(axis=1)
        index_dtype = np.min_scalar_type(self.n_vectors)
        self._values = np.take_along_axis(projections, order, axis=1)
        self._owners = order.astype(index_dtype).ravel()
        self._places = np.empty(order.shape, index_dtype)
        np.put_along_axis(self._places, order, np.arange(self.n_vectors), axis=1)

    def edges(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Return the window edges around ``centres``, indexed by query, side and projection."""
        bounds = centres[:, :, None] + half_widths[:, None] * [-1, 1]
        return np.stack(list(map(np.searchsorted, self._values, bounds)), axis=2)

    def walk(self, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Count one query's collisions in the ranges covered by ``outer`` but not by ``inner``."""
        offsets = self.n_vectors * np.arange(self.n_projections)
        starts, ends = ([[outer[0], inner[1]], [inner[0], outer[1]]] + offsets).reshape(
            2, -1
        )
        collisions = [
            self._owners[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(collisions), minlength=self.n_vectors)

    def sweep(self, edges: np.ndarray) -> np.ndarray:
        """Count collisions over the entire windows of several queries using a full scan."""
        counts = np.zeros(
            (len(edges), self.n_vectors), np.min_scalar_type(self.n_projections)
        )
        for positions, (start, end) in zip(
            self._places, edges[None].T.astype(self._places.dtype)
        ):
            # Positions are unsigned, so those before the window underflow and fail the check too.
            counts += (positions - start < end - start).view(np.uint8)
        return counts


class QueryWindows:
    """Expanding search windows and per-vector collision counts for a batch of queries."""

    def __init__(self, projections: SortedProjections, centres: np.ndarray) -> None:
        self._projections = projections
        self._centres = centres
        self._edges = projections.edges(centres, np.zeros(centres.shape[1]))
        shape = len(self._edges), projections.n_vectors
        self._counts = np.zeros(shape, np.min_scalar_type(projections.n_projections))

    def widen(self, radii: np.ndarray) -> np.ndarray:
        """Expand the windows to ``radii`` and return the collision counts per query and vector."""
        projections = self._projections
        inner = self._edges
        counts = self._counts
        self._edges = outer = projections.edges(self._centres, WINDOW_RADII * radii)
        n_entries = projections.n_projections * projections.n_vectors
        needs_full_scan = (
            np.abs(outer - inner).sum(axis=(1, 2)) > MAX_WALKED_SHARE * n_entries
        )
        for query in np.flatnonzero(~needs_full_scan):
            counts[query] += projections.walk(inner[query], outer[query]).astype(
                counts.dtype
            )
        if needs_full_scan.any():
            counts[needs_full_scan] = projections.sweep(outer[needs_full_scan])
        return counts

    def keep(self, mask: np.ndarray) -> None:
        """Retain only the queries selected by ``mask``."""
        self._centres = self._centres[:, mask]
        self._edges, self._counts = self._edges[mask], self._counts[mask]


class CollisionIndex:
    """Collision-counting index holding one shard's vectors and their sorted projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._directions = directions
        self._norms = np.linalg.norm(vectors, axis=1)
        self._projections = SortedProjections(directions @ vectors.T / self._norms)
        self._first_radius = FIRST_RADIUS

    def windows(self, queries: np.ndarray) -> QueryWindows:
        """Create empty windows centred on the query projections."""
        centres = self._directions @ queries.T / np.linalg.norm(queries, axis=1)
        return QueryWindows(self._projections, centres)

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        max_radii: np.ndarray,
        k: int,
        threshold: int,
    ) -> list[tuple]:
        """Return each query's id, neighbour ids (excluding its own) and cosine similarities.

        ``max_radii`` bounds each query's search. A value below ``DIAMETER`` is a radius already
        known to be sufficient, so the windows start at that width.
        """
        radii = np.where(max_radii < DIAMETER, max_radii, self._first_radius).clip(
            min=MIN_RADIUS
        )
        results, windows = [], self.windows(queries)
        while len(ids):
            is_candidate = windows.widen(radii) >= threshold
            is_candidate = (is_candidate | (radii >= DIAMETER)[:, None]) & (
                self._ids != ids[:, None]
            )
            required_radii = max_radii.copy()
            for row in np.flatnonzero(
                (is_candidate.sum(axis=1) >= k) | (radii >= max_radii)
            ):
                neighbour_ids, cosines = self._verify(
                    queries[row], np.flatnonzero(is_candidate[row]), k
                )
                if len(neighbour_ids) == k:
                    required_radii[row] = min(
                        _cosine_to_euclidean(cosines[-1]), max_radii[row]
                    )
                if required_radii[row] <= radii[row]:
                    results.append(
                        (ids[row].repeat(len(neighbour_ids)), neighbour_ids, cosines)
                    )
            is_active = required_radii > radii
            radii = np.minimum(radii * RADIUS_GROWTH, required_radii)[is_active]
            ids = ids[is_active]
            queries = queries[is_active]
            max_radii = max_radii[is_active]
            windows.keep(is_active)
        if kth_cosines := [
            cosines[-1] for _, _, cosines in results if len(cosines) == k
        ]:
            self._first_radius = max(
                _cosine_to_euclidean(np.median(kth_cosines)), FIRST_RADIUS
            )
        return results

    def _verify(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike a matrix product, a row-wise sum gives identical vectors identical cosines.
        dot_products = (self._vectors[rows] * query).sum(axis=1)
        cosines = dot_products / (self._norms[rows] * math.sqrt((query * query).sum()))
        order = np.lexsort([self._ids[rows], -cosines])
        top_k = order[
            np.sort(np.unique(self._ids[rows[order]], return_index=True)[1])[:k]
        ]
        return self._ids[rows[top_k]], cosines[top_k]


def _to_scaled_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors, scaling each vector by a power of two so squares cannot overflow."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return rows["id"].to_numpy(), np.ldexp(vectors.astype(float), -exponents)


def search_bundle(
    bundle: pa.Table, block: pa.Table, directions: np.ndarray, k: int, threshold: int
) -> pa.Table:
    """Index and search a bundle one ``shard`` at a time, keeping a running top ``k`` per query."""
    (ids, vectors), top_k = _to_scaled_matrix(block), None
    # Earlier queries set the initial radius of later ones, so sort to be independent of shuffle order.
    order = np.lexsort([*vectors.T, ids])
    ids, vectors = ids[order], vectors[order]
    max_radii = np.full(len(ids), DIAMETER)
    for shard in np.unique(bundle["shard"]):
        index = CollisionIndex(
            *_to_scaled_matrix(bundle.filter(pc.field("shard") == shard)), directions
        )
        results = []
        for start in range(0, len(ids), QUERIES_PER_STEP):
            batch = slice(start, start + QUERIES_PER_STEP)
            results += index.search(
                ids[batch], vectors[batch], max_radii[batch], k, threshold
            )
        shard_results = pd.DataFrame(
            dict(zip(RESULT_SCHEMA.names, map(np.concatenate, zip(*results))))
        )
        ranked = pd.concat([top_k, shard_results]).sort_values(
            ["score", "vec_id"], ascending=[False, True]
        )
        top_k = (
            ranked.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
        )
        kth_scores = top_k.groupby("query_id").nth(k - 1).set_index("query_id")["score"]
        max_radii = _cosine_to_euclidean(
            kth_scores.reindex(ids, fill_value=-1.0).to_numpy()
        )
    return pa.Table.from_pandas(top_k, RESULT_SCHEMA, preserve_index=False)


def _distinct_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return the valid rows, deduplicated because hashing cannot spread identical rows."""
    rows = df.select(
        named(key).cast("bigint").alias("id"), named(vector).alias("vector")
    )
    all_finite = F.forall("vector", lambda value: finite(value).isNotNull())
    is_valid = (
        F.col("id").isNotNull()
        & all_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return rows.where(is_valid).distinct().withColumn("dimension", F.size("vector"))


def _count_rows_and_chunks(df: DataFrame, vector: str) -> tuple[int, int]:
    """Return the row count and the number of chunks of ``VALUES_PER_SIDE`` vector elements."""
    n_rows, n_values = df.agg(F.count("*"), F.sum(F.array_size(named(vector)))).first()
    return n_rows, math.ceil((n_values or 1) / VALUES_PER_SIDE)


def find_nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    n_projections: int = 128,
    miss_rate: float = 0.05,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Find the top ``k`` items for each query by cosine similarity.

    Returns ``query_id``, ``rank``, the key column and ``score``. Scores are exact, in double
    precision, and ties are broken by the smaller key. A true neighbour is missed with probability
    below about ``miss_rate``; more projections mean fewer candidates to verify. If there are fewer
    than ``k`` candidates, all are returned.

    Both inputs need an integer ``key`` and a ``vector`` column; other columns are ignored. Rows are
    dropped if the key is null, or if the vector is null, zero or contains a null or non-finite
    value. A query is compared only with vectors of the same dimension and never matches its own
    key. Rows sharing a key are treated as one item or query, scored by the closest row. Empty input
    produces empty output.
    """
    (n_items, n_item_chunks), (_, n_blocks) = (
        _count_rows_and_chunks(df, vector) for df in (items, queries)
    )
    n_shards = max(math.ceil(n_items / shard_rows), n_item_chunks)
    n_bundles = min(max(n_item_chunks, MIN_BUNDLES), n_shards)
    threshold = collision_threshold(n_projections, miss_rate)

    def hash_to_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("id", "vector"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def group_by_buckets(rows: DataFrame, **bucket_columns: Column) -> GroupedData:
        group_keys = ["dimension", "bundle", "block"]
        bucketed = _distinct_valid_vectors(rows, key, vector).withColumns(
            bucket_columns
        )
        return bucketed.repartition(
            get_shuffle_partitions(rows.sparkSession), *group_keys
        ).groupBy(*group_keys)

    def search(bundle: pa.Table, block: pa.Table) -> pa.Table:
        if not len(bundle) or not len(block):
            return RESULT_SCHEMA.empty_table()
        directions = random_directions(
            block["dimension"][0].as_py(), n_projections, seed
        )
        return search_bundle(bundle, block, directions, k, threshold)

    shard = hash_to_bucket(n_shards)
    bundles = group_by_buckets(
        items, shard=shard, bundle=shard % n_bundles, block=explode_buckets(n_blocks)
    )
    blocks = group_by_buckets(
        queries, block=hash_to_bucket(n_blocks), bundle=explode_buckets(n_bundles)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        bundles.cogroup(blocks)
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec_id").alias(key), "score")
    )
