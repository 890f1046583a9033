"""Approximate top-N search by dot product, for inputs too large to score exhaustively.

Items are clustered into an inverted file (IVF) index of about sqrt(n) cells, capped by the number of
centroids that fit in ``broadcast_bytes``. Each query is scored only against the items in its top cells. The
number of probes needed depends on the data, so it is calibrated: an exact search on a sample of queries
determines how many cells must be probed to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    percentile,
    posexplode,
    xxhash64,
)

from basketlens.functions.arrays import top_n_per_row, to_lists, to_matrix
from basketlens.functions.draws import explode_shard_ids, assign_shard, uniform_draw
from basketlens.functions.scores import quantize_score
from basketlens.operators.blockwise import apply_cogrouped
from basketlens.operators.ordering import top_n_rows, top_per_group
from basketlens.operators.sets import union_all
from basketlens.runtime import (
    run_in_parallel,
    materialize,
    scoped_broadcast,
    create_small_table,
    compute_num_tasks,
)
from basketlens.settings import DEFAULT_SEED, Limits, SearchSettings

_ITEMS_PER_CENTROID = 128
_KMEANS_ITERATIONS = 6
_CELLS_PER_CHUNK = 1_000_000
_PROBES_PER_TASK = (1000, 300_000)

_CANDIDATES_SCHEMA = "query long, probe int, item long, score double"


def fit_centroids(
    vectors: DataFrame, k: int, seed: int = DEFAULT_SEED, **options: object
) -> np.ndarray:
    """Fit at most ``k`` centroids to the ``vector`` column; ``options`` are passed to Spark's ``KMeans``."""
    features = vectors.select(array_to_vector("vector").alias("features"))
    return np.array(KMeans(k=k, seed=seed, **options).fit(features).clusterCenters())


def assign_cells(
    vectors: DataFrame, centroids: np.ndarray, n: int, nearest: bool
) -> DataFrame:
    """Add ``cells`` to ``(id, vector)``: the top ``n`` centroids, by distance if ``nearest``, else by dot product."""
    centroids_bc = scoped_broadcast(vectors.sparkSession, centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norm_penalty = np.square(centroids_bc.value).sum(axis=1) / 2 * nearest
        chunk_size = max(1, _CELLS_PER_CHUNK // len(centroids_bc.value))
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                chunk = batch.slice(offset, chunk_size)
                cost = norm_penalty - to_matrix(chunk["vector"]) @ centroids_bc.value.T
                cells = np.argpartition(cost, n - 1, axis=1)[:, :n]
                order = np.argsort(
                    np.take_along_axis(cost, cells, axis=1), axis=1, kind="stable"
                )
                yield chunk.append_column(
                    "cells", to_lists(np.take_along_axis(cells, order, axis=1))
                )

    schema = f"{vectors.columns[0]} long, vector array<double>, cells array<long>"
    return materialize(vectors.mapInArrow(assign_partition, schema), "cells")


def _shards_per_cell(df: DataFrame, output_col: str) -> DataFrame:
    """Compute the shard count per ``cell``. Safe to broadcast, as the result is smaller than the centroids."""
    n_shards = ceil(count("*") / Limits.of(df.sparkSession).group_rows).alias(
        output_col
    )
    return broadcast(materialize(df.groupBy("cell").agg(n_shards), "cell-shards"))


def _top_n_in_group(
    asking: pa.Table, items: pa.Table, n: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``n`` items per probe. ``asking`` holds probes (``vector`` set) and exclusions (``item`` set)."""
    items = items.sort_by("item")
    item_ids = items["item"].to_numpy()
    item_vectors = to_matrix(items["vector"])
    exclusions = asking.filter(pc.is_valid(asking["item"])).select(["query", "item"])
    probes = asking.filter(pc.is_null(asking["item"])).combine_chunks()
    excluded_cols = np.searchsorted(item_ids, exclusions["item"].to_numpy())
    chunk_size = max(1, _CELLS_PER_CHUNK // len(item_ids))
    for offset in range(0, len(probes), chunk_size):
        chunk = probes.slice(offset, chunk_size)
        scores = to_matrix(chunk["vector"]) @ item_vectors.T
        masked_scores = scores.copy()
        excluded_rows = (
            pc.index_in(exclusions["query"], chunk["query"]).fill_null(-1).to_numpy()
        )
        masked_scores[
            excluded_rows[excluded_rows >= 0], excluded_cols[excluded_rows >= 0]
        ] = -np.inf
        row_idx, col_idx, _ = top_n_per_row(masked_scores, n)
        probe_keys = {
            name: chunk[name].to_numpy()[row_idx] for name in ("query", "probe")
        }
        yield pa.record_batch(
            {**probe_keys, "item": item_ids[col_idx], "score": scores[row_idx, col_idx]}
        )


class _IvfIndex:
    """Inverted file index of items by cell. Skewed cells are sharded by both item and query to limit group size."""

    def __init__(self, items: DataFrame, n_items: int):
        centroid_bytes = 8 * max(len(items.first()["vector"]), 2)
        max_centroids = Limits.of(items.sparkSession).broadcast_bytes // centroid_bytes
        n_cells = max(2, min(math.isqrt(n_items), max_centroids))
        is_sampled = (
            uniform_draw(DEFAULT_SEED, "item") * n_items < n_cells * _ITEMS_PER_CENTROID
        )
        self.centres = fit_centroids(
            items.filter(is_sampled),
            n_cells,
            initMode="random",
            maxIter=_KMEANS_ITERATIONS,
        )
        assigned = assign_cells(items, self.centres, 1, nearest=True)
        assigned = assigned.select("item", "vector", col("cells")[0].alias("cell"))
        self.shards = _shards_per_cell(assigned, "n_item_shards")
        item_shard = assign_shard(col("n_item_shards"), "item").alias("item_shard")
        self.items = assigned.join(self.shards, "cell").select(
            *assigned.columns, item_shard
        )

    def search(
        self,
        queries: DataFrame,
        n_queries: int,
        excluded: DataFrame,
        n_probes: int,
        n: int,
    ) -> DataFrame:
        """Return the top ``n`` items from each of the ``n_probes`` highest-scoring cells for each query."""
        routed = assign_cells(queries, self.centres, n_probes, nearest=False)
        probes = routed.select(
            "query", "vector", posexplode("cells").alias("probe", "cell")
        )
        item_shard = explode_shard_ids(col("n_item_shards")).alias("item_shard")
        requests = probes.join(self.shards, "cell").select(*probes.columns, item_shard)
        requests = requests.unionByName(
            excluded.join(self.items.drop("vector"), "item"), allowMissingColumns=True
        )
        shard_counts = _shards_per_cell(requests, "n_shards")
        n_shards = col("n_shards")
        return apply_cogrouped(
            requests.join(shard_counts, "cell").withColumn(
                "query_shard", assign_shard(n_shards, "query")
            ),
            self.items.join(shard_counts, "cell").withColumn(
                "query_shard", explode_shard_ids(n_shards)
            ),
            ["cell", "item_shard", "query_shard"],
            compute_num_tasks(
                queries.sparkSession, n_queries * n_probes, *_PROBES_PER_TASK
            ),
            partial(_top_n_in_group, n=n),
            _CANDIDATES_SCHEMA,
        )

    def search_exactly(
        self, queries: DataFrame, n_queries: int, excluded: DataFrame, n: int
    ) -> DataFrame:
        """Run ``search`` over all cells for a small subset of queries; ``excluded`` may cover other queries too."""
        query_exclusions = excluded.join(queries, "query", "left_semi")
        return self.search(queries, n_queries, query_exclusions, len(self.centres), n)


def _merge_top_n(candidates: DataFrame, n: int) -> DataFrame:
    ranked = top_per_group(candidates, ["query"], [desc("score"), "item"], n)
    return ranked.select("query", "rank", "item", "score")


def approximate_top_n(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    n: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``n`` items for each query as ``(query, rank, item, score)``.

    Args:
        queries: ``(query, vector)``, with a bigint id.
        items: ``(item, vector)``, with a bigint id.
        excluded: distinct ``(query, item)`` pairs that must not be returned.
        n: number of results per query. Fewer are returned only if fewer items are eligible.
        settings: target recall and calibration sample size. Scores are always exact dot products.
    """
    n_queries = queries.count()
    n_items = items.count()
    if n_queries == 0 or n_items == 0:
        return _merge_top_n(
            create_small_table(queries.sparkSession, [], _CANDIDATES_SCHEMA), n
        )

    query_sample = top_n_rows(
        queries, [xxhash64("query"), "query"], settings.calibration_queries
    )
    index, calibration_sample = run_in_parallel(
        queries.sparkSession,
        lambda: _IvfIndex(items, n_items),
        lambda: materialize(query_sample, "trial"),
    )
    candidates = index.search_exactly(
        calibration_sample, settings.calibration_queries, excluded, n
    )
    exact_top_n = top_per_group(
        candidates, ["query"], [quantize_score("score").desc(), "probe"], n
    )
    n_probes = 1 + math.ceil(
        exact_top_n.agg(percentile("probe", settings.recall)).first()[0] or 0
    )

    results = materialize(
        _merge_top_n(index.search(queries, n_queries, excluded, n_probes, n), n),
        "lists",
    )
    incomplete_queries = queries.join(
        results.filter(col("rank") == n), "query", "left_anti"
    )
    n_incomplete = incomplete_queries.count() if n_probes < len(index.centres) else 0
    if n_incomplete == 0:
        return results
    incomplete_queries = materialize(incomplete_queries, "short")
    fallback_results = _merge_top_n(
        index.search_exactly(incomplete_queries, n_incomplete, excluded, n), n
    )
    return union_all(
        results.join(incomplete_queries, "query", "left_anti"), fallback_results
    )
