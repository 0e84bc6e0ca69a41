"""Exact top-k inner-product search using norm buckets (LEMP; Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine. Once a query has k results, its k-th best
score and a bucket's maximum norm give the minimum cosine required in that bucket. If that exceeds
1, the bucket is skipped. Otherwise vectors are pruned by norm or by a single coordinate, and the
remaining candidates are scored exactly.

Vectors are partitioned into shards by descending norm, and queries into blocks. The first shard
sets each query's score threshold, and the query is then sent only to shards that could reach it.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import materialize
from tallyhouse.llm.texts import concat_ranges, find_run_starts
from tallyhouse.sources.tables import create_literal_df

# Approximate per-task limit on vector components, applied to items and queries separately.
MAX_TILE_COMPONENTS = 4_000_000

_MIN_SHARD_ROWS, _SHARDS = 4096, 64
_BUCKET_ROW_BOUNDS = (32, 1024)
_QUERIES_PER_BATCH = 1024
# Norms within one bucket, or within one norm band of the table, lie within this ratio.
_BUCKET_NORM_RATIO = 0.9
# Approximate cost of a dot product of gathered vectors, relative to one inside a matmul.
_GATHER_COST = 8
# Bounds are widened by this tolerance so that floating-point error never prunes a valid result.
_EPSILON = 1e-6
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x); null if any is null, NaN or infinite."""
    components = vector.cast("array<double>")
    all_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


class _TileVectors:
    """A tile's query or item vectors, zero-padded to a fixed width, in descending norm order."""

    def __init__(self, table: pa.Table, width: int) -> None:
        self.rows = table.sort_by([("norm", "descending"), ("id", "ascending")])
        self.ids, self.norms = self.rows["id"].to_numpy(), self.rows["norm"].to_numpy()
        mask = (
            np.arange(width)
            < pc.list_value_length(self.rows["vector"]).to_numpy()[:, None]
        )
        self.values = np.zeros(mask.shape, np.int64)
        self.values[mask] = pc.list_flatten(self.rows["vector"]).to_numpy()

    def directions(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the selected vectors normalised to unit length; zero vectors stay zero."""
        return self.values[indices] / np.maximum(self.norms[indices], 1)[:, None]


def _multiply(
    operation, left: np.ndarray, right: np.ndarray, bound: float
) -> np.ndarray:
    """Compute exact integer products, using float64 when no sum can exceed 53 bits."""
    if bound < 2**52:
        return operation(left.astype(np.float64), right.astype(np.float64)).astype(
            np.int64
        )
    exact = operation(left.astype(object), right.astype(object))
    return np.clip(exact, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _bucket_by_norm(norms: np.ndarray) -> list[slice]:
    min_rows, max_rows = _BUCKET_ROW_BOUNDS
    buckets, start = [], 0
    while start < len(norms):
        num_similar = np.count_nonzero(
            norms[start : start + max_rows] >= _BUCKET_NORM_RATIO * norms[start]
        )
        buckets.append(
            slice(start, min(start + max(num_similar, min_rows), len(norms)))
        )
        start = buckets[-1].stop
    return buckets


def _coordinate_ranges(
    query_directions: np.ndarray, min_cosines: np.ndarray, bucket_directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the candidates that can reach each query's minimum cosine, using its largest coordinate.

    Returns the bucket's vector indices sorted by each coordinate in turn, and the start and size of
    each query's range in that array. This works because a vector close to the query makes nearly
    the same angle with the coordinate's axis.
    """
    focus_dims = np.abs(query_directions).argmax(axis=1)
    angle = np.arccos(
        np.clip(query_directions[np.arange(len(focus_dims)), focus_dims], -1, 1)
    )
    radius = np.arccos(np.clip(min_cosines, -1, 1))
    low = np.cos(np.minimum(angle + radius, np.pi)) - _EPSILON
    high = np.cos(np.maximum(angle - radius, 0)) + _EPSILON

    order = np.argsort(bucket_directions.T, axis=1)
    offsets = 4.0 * np.arange(len(order))
    keys = (
        np.take_along_axis(bucket_directions.T, order, axis=1) + offsets[:, None]
    ).ravel()
    starts, ends = (
        np.searchsorted(keys, offsets[focus_dims] + bound) for bound in (low, high)
    )
    return order.ravel(), starts, ends - starts


class _TopKSearch:
    """Running top-k results for a batch of queries in a tile, updated one bucket at a time."""

    def __init__(
        self, queries: _TileVectors, items: _TileVectors, k: int, exclude_self: bool
    ) -> None:
        self.queries = queries
        self.items = items
        self.k = k
        self.skip_own = exclude_self
        self.thresholds = queries.rows["threshold"].to_numpy().copy()
        self.threshold_ids = np.full(len(queries.ids), _INT64_INFO.max)
        self.best = np.empty((3, 0), np.int64)

    def probe(self, bucket: slice) -> None:
        """Prune one bucket with the cheaper strategy for each query, then score the candidates."""
        queries = self.queries
        norms = self.items.norms[bucket]
        min_scores = self.thresholds - _EPSILON * np.abs(
            self.thresholds.astype(np.float64)
        )
        min_cosines = min_scores / np.maximum(queries.norms * norms[0], _EPSILON)
        active = np.flatnonzero(min_cosines <= 1)
        min_norms = min_scores[active] / np.maximum(queries.norms[active], _EPSILON)
        candidate_counts = np.searchsorted(-norms, -min_norms, side="right")
        values = self.items.values[bucket]
        bound = queries.norms[0] * norms[0]

        prune_by_norm = np.ones(len(active), bool)
        # Below this cosine, coordinate ranges match too many vectors to be worth computing.
        if len(selective := np.flatnonzero(min_cosines[active] > math.sqrt(0.5))):
            query_idx = active[selective]
            order, starts, sizes = _coordinate_ranges(
                queries.directions(query_idx),
                min_cosines[query_idx],
                self.items.directions(bucket),
            )
            is_cheaper = sizes * _GATHER_COST < candidate_counts[selective]
            prune_by_norm[selective[is_cheaper]] = False
            rows = np.repeat(query_idx[is_cheaper], sizes[is_cheaper])
            columns = order[concat_ranges(starts[is_cheaper], sizes[is_cheaper])]
            for batch in _batch_slices(
                len(rows), MAX_TILE_COMPONENTS // 4 // values.shape[1] + 1
            ):
                operands = queries.values[rows[batch]], values[columns[batch]]
                scores = _multiply(np.vecdot, *operands, bound)
                self._offer(rows[batch], bucket.start + columns[batch], scores)

        if prune_by_norm.any():
            query_idx = active[prune_by_norm]
            candidates = values[: candidate_counts[prune_by_norm].max()]
            scores = _multiply(
                np.matmul, queries.values[query_idx], candidates.T, bound
            )
            cutoffs = self.thresholds[query_idx]
            if (
                len(candidates) > self.k
                and (is_unset := cutoffs == _INT64_INFO.min).any()
            ):
                cutoffs[is_unset] = np.partition(scores[is_unset], -self.k - 1)[
                    :, -self.k - 1
                ]
            rows, columns = np.nonzero(scores >= cutoffs[:, None])
            self._offer(query_idx[rows], bucket.start + columns, scores[rows, columns])

    def _offer(self, rows: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        ids = self.items.ids[items]
        thresholds = self.thresholds[rows]
        qualifies = (scores > thresholds) | (scores == thresholds) & (
            ids <= self.threshold_ids[rows]
        )
        if self.skip_own:
            qualifies &= ids != self.queries.ids[rows]
        merged = np.hstack([self.best, np.stack([rows, ids, scores])[:, qualifies]])
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        sizes = np.diff(find_run_starts(merged[0]), append=merged.shape[1])
        ranks = concat_ranges(np.ones_like(sizes), sizes)
        self.best = merged[:, ranks <= self.k]
        rows, ids, scores = merged[:, ranks == self.k]
        self.thresholds[rows], self.threshold_ids[rows] = scores, ids


def _batch_slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]


def _search_tiles(
    queries: DataFrame, items: DataFrame, k: int, exclude_self: bool, width: int
) -> DataFrame:
    """Return each query's top k results within every (block, shard) tile it is assigned to."""

    def search_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        vectors = _TileVectors(item_table, width)
        for batch in _batch_slices(len(query_table), _QUERIES_PER_BATCH):
            search = _TopKSearch(
                _TileVectors(query_table[batch], width), vectors, k, exclude_self
            )
            for bucket in _bucket_by_norm(vectors.norms):
                search.probe(bucket)
            results.append(
                np.vstack([search.queries.ids[search.best[0]], search.best[1:]])
            )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    tiles = queries.groupBy("block", "shard").cogroup(items.groupBy("block", "shard"))
    return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    ).filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    return materialize(deduplicated.withColumn("norm", norm))


def _norm_band(norm: Column) -> Column:
    """Bin norms on a log scale; 64-bit components allow only a few hundred bands."""
    return F.floor(F.log(1 / _BUCKET_NORM_RATIO, F.greatest(norm, F.lit(1.0))))


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    max_tile_components: int = MAX_TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's top k inner products as query_id, rank (1-based), vec_id and score.

    Both inputs need ``vec_id`` and an integer ``vector`` (see ``quantize``); other columns are
    ignored. Ties go to the smaller id, and ``exclude_self`` skips the query's own id. Rows with a
    null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest
    vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range. If there are
    fewer than k candidates, all are returned; an empty input yields no rows. Only the norm
    histogram is broadcast, and the tile size never affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df = _prepare_vectors(queries)
    items = _prepare_vectors(vectors).withColumn("band", _norm_band(F.col("norm")))
    shape_aggs = F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    query_count, query_width = query_df.agg(*shape_aggs).first()
    histogram = sorted(items.groupBy("band").agg(*shape_aggs).collect(), reverse=True)
    width = max([1, query_width, *(size for *_, size in histogram)])

    bands, item_count = [], 0
    for band, count, _ in histogram:
        bands.append((band, item_count, count))
        item_count += count
    tile_rows = max(max_tile_components // width, 1)
    shard_rows = min(max(item_count // _SHARDS, _MIN_SHARD_ROWS), tile_rows)
    num_blocks = max(math.ceil(query_count / tile_rows), 1)
    bands_df = create_literal_df(
        vectors.sparkSession, bands, "band long, longer long, alike long"
    )
    items = items.join(F.broadcast(bands_df), "band").selectExpr(
        "id",
        "vector",
        "norm",
        f"(longer + pmod(xxhash64(id), alike)) div {shard_rows} AS shard",
        f"explode(sequence(0L, {num_blocks - 1}L)) AS block",
    )
    query_df = query_df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)))

    initial_queries = query_df.withColumns(
        {"shard": F.lit(0).cast("long"), "threshold": F.lit(_INT64_INFO.min)}
    )
    results = _search_tiles(
        initial_queries, items.filter("shard = 0"), k, exclude_self, width
    )
    if item_count > shard_rows:
        results = materialize(results)
        thresholds = results.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("threshold")
        )
        bounded_queries = query_df.join(thresholds, "id", "left").withColumn(
            "threshold", F.coalesce("threshold", F.lit(_INT64_INFO.min))
        )
        min_band = _norm_band(F.try_divide(F.col("threshold") * (1 - _EPSILON), "norm"))
        cumulative_counts = [
            sum(n for band, _, n in bands if band >= low)
            for low in range(bands[0][0] + 1)
        ]
        candidate_count = F.get(
            F.lit(np.array(cumulative_counts, np.int64)), min_band.cast("int")
        )
        routed_queries = (
            bounded_queries.withColumn(
                "last", F.floor((candidate_count - 1) / shard_rows)
            )
            .filter("last > 0")
            .withColumn("shard", F.expr("explode(sequence(1L, last))"))
        )
        results = results.union(
            _search_tiles(
                routed_queries, items.filter("shard > 0"), k, exclude_self, width
            )
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
