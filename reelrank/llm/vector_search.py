"""Batch approximate maximum inner product search over an inverted file index.

The number of lists to probe is calibrated against brute-force search. Each query first scans its top-ranked
lists. Its k-th best score there becomes the pruning threshold for a parallel scan of the remaining lists.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelrank.llm.corpus import hash_sample
from reelrank.llm.dimension_scan import Scan, VectorSet, compute_critical_values
from reelrank.llm.text import run_bounds, run_indices, run_positions, make_struct_array
from reelrank.llm.vector_index import InvertedLists, Rotation, VectorIndex, row_ranges
from reelrank.operators.scale.arrays import (
    column,
    to_list_array,
    column_to_numpy,
    flatten_lists,
)
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.ranking import top_per_group
from reelrank.operators.scale.sizes import store
from reelrank.sources.scratch import materialize, scratch_scope

# Fraction of a query's probed lists scanned in the first pass, without a pruning threshold.
_INITIAL_PROBE_FRACTION = 1 / 16


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for nearest neighbour search.

    The probed lists contain a ``list_recall`` fraction of the true neighbours of ``trial_queries`` sampled queries.
    Each pruning test discards a true neighbour with probability at most ``significance``. A task processes about
    ``shard_rows`` candidates and ``task_queries`` queries, regardless of list size or the number of queries per list.
    """

    k: int = 20
    list_recall: float = 0.97
    significance: float = 0.002
    trial_queries: int = 256
    shard_rows: int = 8192
    task_queries: int = 4096


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``id`` and ``score``.

    ``queries`` must come from ``select_valid_vectors``. The score is the double-precision inner product of the
    original vectors, with ties broken by lowest id. A query never matches its own id, and matches all other rows if
    there are at most ``k``. Duplicate index rows are separate candidates; queries are deduplicated by id, keeping the
    maximum vector. Queries must not be longer than the longest indexed vector. An empty index returns no rows.
    """
    if not index.lists.sizes.any():
        return queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, id long, score double"
        )
    with scratch_scope() as keep:
        queries = materialize(
            queries.groupBy("id").agg(F.max("vector").alias("vector"))
        )
        n_probes = estimate_probe_count(index, queries, config)
        n_initial = math.ceil(n_probes * _INITIAL_PROBE_FRACTION)
        unbounded = queries.withColumn("floor", lit(-math.inf))
        initial_hits = materialize(
            _top_k_per_query(
                _scan_lists(index, unbounded, 0, n_initial, config), config.k
            )
        )
        thresholds = initial_hits.filter(col("rank") == config.k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        bounded = queries.join(thresholds, "id", "left").fillna({"floor": -math.inf})
        remaining_hits = _scan_lists(index, bounded, n_initial, n_probes, config)
        top_k = _top_k_per_query(
            initial_hits.drop("rank").unionByName(remaining_hits), config.k
        )
        return keep(materialize(top_k.select("query_id", "rank", "id", "score")))


def estimate_probe_count(
    index: VectorIndex, queries: DataFrame, config: SearchConfig
) -> int:
    """Estimate how many lists to probe to reach the target recall, using brute-force search on sampled queries."""
    rotation = index.rotation
    sample = hash_sample(queries, config.trial_queries).toArrow()
    ids = column_to_numpy(sample, "id")
    vectors = rotation.vectors(sample)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = vectors @ rotation.vectors(batch).T
            top_n = min(config.k + 1, batch.num_rows)
            row_indices = np.argpartition(-scores, top_n - 1, axis=1)[:, :top_n].ravel()
            query_indices = np.repeat(np.arange(len(ids)), top_n)
            hits = (
                batch.select(["id", "list"])
                .take(row_indices)
                .append_column("query_id", pa.array(query_indices))
            )
            hits = hits.append_column(
                "score", pa.array(scores[query_indices, row_indices])
            )
            yield hits.filter(column_to_numpy(hits, "id") != ids[query_indices])

    candidates = index.rows.select("id", "list", "vector")
    ground_truth = _top_k_per_query(
        candidates.mapInArrow(
            search_brute_force, "id long, list int, query_id long, score double"
        ),
        config.k,
    )
    ground_truth = ground_truth.select("query_id", "list").toArrow()
    if not ground_truth.num_rows:
        return len(index.lists.sizes)
    list_ranks = np.argsort(index.lists.by_promise(rotation.polar(vectors)[1]), axis=1)
    probe_depths = (
        list_ranks[
            column_to_numpy(ground_truth, "query_id"),
            column_to_numpy(ground_truth, "list"),
        ]
        + 1
    )
    return int(np.quantile(probe_depths, config.list_recall, method="higher"))


@dataclass(frozen=True)
class _Shards:
    """Equal-sized shards of the concatenated lists. Small lists share a shard, and large lists span several."""

    sizes: np.ndarray
    rows: int

    @classmethod
    def of(cls, lists: InvertedLists, max_rows: int) -> "_Shards":
        return cls(
            lists.sizes,
            math.ceil(lists.sizes.sum() / math.ceil(lists.sizes.sum() / max_rows)),
        )

    def added_to(self, df: DataFrame) -> DataFrame:
        spans = {
            "list": np.arange(len(self.sizes), dtype=np.int32),
            "first": run_bounds(self.sizes)[:-1],
        }
        spans = df.sparkSession.createDataFrame(pa.table({**spans, "size": self.sizes}))
        offset = col("first") + pmod(xxhash64("id"), col("size"))
        return df.join(broadcast(spans), "list").select(
            *df.columns, floor(offset / self.rows).alias("shard")
        )

    def holding(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``list_ids`` and shard ids, one entry per shard a list spans."""
        bounds = run_bounds(self.sizes)
        first_shard = bounds[list_ids] // self.rows
        counts = np.where(
            self.sizes[list_ids] > 0,
            (bounds[list_ids + 1] - 1) // self.rows - first_shard + 1,
            0,
        )
        return run_indices(counts), np.repeat(first_shard, counts) + run_positions(
            counts
        )


def _scan_lists(
    index: VectorIndex, queries: DataFrame, start: int, stop: int, config: SearchConfig
) -> DataFrame:
    """Return each query's top matches per shard, scanning its lists ranked from ``start`` up to ``stop``."""
    rotation = index.rotation
    shards = _Shards.of(index.lists, config.shard_rows)
    probes = materialize(
        _build_probes(queries, rotation, index.lists, shards, start, stop, config.k)
    )
    salt_counts = store(
        probes.groupBy("shard").agg(
            ceil(count("*") / config.task_queries).alias("parts")
        )
    )
    query_salt = pmod(xxhash64("id"), col("parts"))
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    salted_queries = (
        lookup_join(probes, salt_counts, "shard")
        .withColumn("part", query_salt)
        .drop("parts")
    )
    replicated_rows = (
        lookup_join(shards.added_to(index.rows), salt_counts, "shard")
        .withColumn("part", all_salts)
        .drop("parts")
    )
    block_ends = [dims.stop for dims in rotation.blocks.values()]
    critical_values = compute_critical_values(
        block_ends, block_ends[-1], config.significance
    )

    def scan_shard(shard_queries: pa.Table, rows: pa.Table) -> pa.Table:
        vectors = rotation.vectors(shard_queries)
        norms, directions = rotation.polar(vectors)
        blocks = [directions[:, dims].copy() for dims in rotation.blocks.values()]
        query_set = VectorSet(
            column_to_numpy(shard_queries, "id"), vectors, norms, blocks
        )
        scan = Scan(
            query_set,
            column_to_numpy(shard_queries, "floor").copy(),
            critical_values,
            config.k,
        )

        rows = rows.sort_by([("list", "ascending"), ("id", "ascending")])
        blocks = [
            column(rows, name).flatten().to_numpy().reshape(-1, dims.stop - dims.start)
            for name, dims in rotation.blocks.items()
        ]
        candidates = VectorSet(
            column_to_numpy(rows, "id"),
            rotation.vectors(rows),
            column_to_numpy(rows, "length"),
            blocks,
        )
        row_lists, (query_indices, probed) = column_to_numpy(
            rows, "list"
        ), flatten_lists(column(shard_queries, "lists"))
        for list_id in np.unique(row_lists):
            scan.visit(
                query_indices[probed.to_numpy() == list_id],
                candidates,
                np.flatnonzero(row_lists == list_id),
            )
        top_k = make_struct_array(
            id=scan.ids[scan.found], score=scan.scores[scan.found]
        )
        return pa.table(
            {
                "query_id": query_set.ids,
                "best": to_list_array(top_k, scan.found.sum(axis=1)),
            }
        )

    cogrouped = salted_queries.groupBy("shard", "part").cogroup(
        replicated_rows.groupBy("shard", "part")
    )
    hits = cogrouped.applyInArrow(
        scan_shard, "query_id long, best array<struct<id: long, score: double>>"
    )
    return hits.select("query_id", inline("best"))


def _build_probes(
    queries: DataFrame,
    rotation: Rotation,
    lists: InvertedLists,
    shards: _Shards,
    start: int,
    stop: int,
    k: int,
) -> DataFrame:
    """Return one row per query and ``shard``, with the ``lists`` to probe in that shard."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in row_ranges(batch.num_rows, len(lists.sizes))
        ):
            order = lists.by_promise(rotation.polar(rotation.vectors(chunk))[1])
            # Extend the first pass over small lists until it covers k rows besides the query's own.
            min_probes = (lists.sizes[order].cumsum(axis=1) <= k).sum(
                axis=1, keepdims=True
            ) + 1
            ranks = np.arange(order.shape[1])
            mask = (ranks < np.maximum(stop, min_probes)) & (
                ranks >= (np.maximum(start, min_probes) if start else 0)
            )
            probe, shard = shards.holding(order[mask])
            routes = pa.table(
                {
                    "row": np.nonzero(mask)[0][probe],
                    "shard": shard,
                    "list": order[mask][probe],
                }
            )
            routes = routes.group_by(["row", "shard"], use_threads=False).aggregate(
                [("list", "list")]
            )
            routed = chunk.take(column(routes, "row")).append_column(
                "shard", column(routes, "shard")
            )
            yield routed.append_column("lists", column(routes, "list_list"))

    query_schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
    return queries.mapInArrow(
        route_queries, f"{query_schema}, shard long, lists array<long>"
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits, ["query_id"], [desc("score"), "id"], k)
