"""Find near-duplicate documents with min-max hashing and verify them against full shingle sets.

No step enumerates all pairs in a bucket, and large buckets are never skipped:

1. Collapse documents with identical shingle sets into one node, and assign each node to one LSH bucket per band.
2. Compare one pivot per bucket with the other members. This alone connects most duplicate groups.
3. A bucket is resolved once its remaining members are all connected. Unresolved buckets contain documents that
   only share a passage, or duplicates too dissimilar to the pivot. Rebucket their nodes by their rarest
   shingles (prefix filtering), an exact filter that excludes matches on a common passage alone.
4. Compare further pivots in those buckets, only against members of other components, until all are resolved.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    row_number,
    when,
)

from reelrank.llm.minmax_hash import MinMaxHash
from reelrank.operators.scale.components import contract_components
from reelrank.operators.scale.joins import SaltedJoin, lookup_join
from reelrank.operators.scale.ranking import top_per_group
from reelrank.operators.scale.sizes import Measured, store
from reelrank.sources.scratch import materialize, release, scratch_scope

# The number of extra pivots from each bucket's smallest components grows by this factor per round, capped at the
# largest top-k limit that Spark applies before the shuffle.
_PIVOT_GROWTH = 8
_MAX_PIVOTS = 1000


def near_duplicates(
    docs: DataFrame, percent: int = 80, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least ``percent``. Each connected
    component is identified by its lowest ``doc_id``, which is the document kept. Null texts and texts with no words
    are never linked. Rows with a null id are dropped, and other columns are ignored. Duplicate rows are all returned;
    different texts with the same id may be treated as linked.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter(isnotnull("doc_id"))
    with scratch_scope() as keep:
        sketch_structs = texts.select("doc_id", hashing.sketch("text").alias("sketch"))
        sketches = materialize(sketch_structs.select("doc_id", "sketch.*"))
        grouped_sketches = sketches.filter("size > 0").groupBy(
            "digest", "size", "buckets"
        )
        nodes = materialize(
            grouped_sketches.agg(
                F.min("doc_id").alias("node"), count("*").alias("copies")
            )
        )
        roots = _find_components(nodes, texts, percent, hashing)

        min_node_ids = store(roots.groupBy("root").agg(F.min("node").alias("lowest")))
        labelled_nodes = lookup_join(
            nodes.drop("buckets"),
            lookup_join(roots, min_node_ids, "root"),
            "node",
            "left",
        )
        duplicate_nodes = labelled_nodes.filter("copies > 1 OR lowest != node")
        components = store(
            duplicate_nodes.select("digest", coalesce("lowest", "node").alias("lowest"))
        )
        labelled_docs = lookup_join(
            sketches.drop("buckets"), components, "digest", "left"
        )
        component_id = coalesce("lowest", "doc_id").alias("component_id")
        result = keep(
            materialize(
                labelled_docs.select(
                    "doc_id", col("size").alias("n_shingles"), component_id
                )
            )
        )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all columns, deduplicated on ``doc_id`` and ``text``."""
    components = near_duplicates(docs, percent, hashing)
    kept_counts = (
        components.groupBy("doc_id")
        .agg(count_if("kept").alias("copies"))
        .filter("copies != 1")
    )
    duplicate_ids = store(kept_counts)
    deduped_df = lookup_join(
        docs.filter(isnotnull("doc_id")), duplicate_ids, "doc_id", "anti"
    )
    repeated_ids = duplicate_ids.frame.filter("copies > 1")
    if not repeated_ids.isEmpty():
        deduped_df = deduped_df.unionByName(
            lookup_join(docs, repeated_ids, "doc_id", "semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduped_df.to(docs.schema)


def _find_components(
    nodes: DataFrame, texts: DataFrame, percent: int, hashing: MinMaxHash
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that shares an LSH bucket with another node."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = store(
        node_buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = materialize(lookup_join(node_buckets, shared_buckets, "bucket", "semi"))
    candidates = store(members.select("node", col("node").alias("root")).distinct())
    candidate_texts = lookup_join(
        texts.withColumnRenamed("doc_id", "node"), candidates, "node", "semi"
    )
    shingle_sets = materialize(
        candidate_texts.select("node", hashing.shingles("text").alias("shingles"))
    )

    graph = _CandidateGraph(shingle_sets, candidates, percent)
    members = graph.take_turn(
        members.withColumns({"reach": col("size"), "root": col("node")}), strays=0
    )
    if members.rows:
        members = graph.still_open(graph.by_rarest_shingles(members.frame))
        n_extra_pivots = 0
        while members.rows:
            previous_members = members
            members = graph.take_turn(members.frame, n_extra_pivots)
            n_extra_pivots = min(_MAX_PIVOTS, max(1, n_extra_pivots) * _PIVOT_GROWTH)
            release(previous_members.frame)
    return graph.roots.frame


@dataclass
class _CandidateGraph:
    """Tracks the candidates' shingle ``sets`` and the current ``roots`` of their connected components.

    Each member row holds a ``bucket`` and a ``node`` with its ``size`` and ``root``. Its ``reach`` is an upper bound
    on the overlap with any node that it must be compared with in that bucket.
    """

    sets: DataFrame
    roots: Measured
    percent: int

    def take_turn(self, members: DataFrame, strays: int) -> Measured:
        """Run one round of pivot comparisons, merge matches, and return the unresolved buckets without the pivots."""
        with scratch_scope() as keep:
            pivots = store(self._pivots(members, strays))
            pivot_aliases = {
                name: f"pivot_{name}" for name in ("node", "size", "reach", "root")
            }
            pairs = lookup_join(
                members, pivots.renamed(**pivot_aliases), "bucket"
            ).filter("root != pivot_root")
            candidates = pairs.filter(
                self._enough(
                    least("reach", "pivot_reach"), col("size"), col("pivot_size")
                )
            )
            self._merge(
                self._confirm(
                    store(
                        candidates.select(
                            "node", "root", "pivot_node", "pivot_root"
                        ).distinct()
                    )
                )
            )
            unresolved = self.still_open(
                lookup_join(members, pivots, ["bucket", "node"], "anti")
            )
            keep(self.roots.frame)
            keep(unresolved.frame)
        return unresolved

    def still_open(self, members: DataFrame) -> Measured:
        """Return the members that could still match another component in their bucket, with updated roots."""
        members = lookup_join(members.drop("root"), self.roots, "node")
        bucket_stats = members.groupBy("bucket").agg(
            F.min(when(self._can_be_smaller(), col("size"))).alias("least"),
            (F.min("root") != F.max("root")).alias("mixed"),
        )
        unresolved_buckets = store(
            bucket_stats.filter(col("mixed") & isnotnull("least")).drop("mixed")
        )
        can_match = (col("size") >= col("least")) & self._enough(
            col("reach"), col("size"), col("least")
        )
        return store(
            lookup_join(members, unresolved_buckets, "bucket")
            .filter(can_match)
            .drop("least")
        )

    def by_rarest_shingles(self, members: DataFrame) -> DataFrame:
        """Apply prefix filtering: rebucket nodes by their leading shingles, ordered by ascending frequency.

        Two sets have no overlap before their first shared shingle, so a matching pair has enough ``reach`` there.
        Shingles that occur in only one component sort first and need no bucket.
        """
        nodes = store(members.select("node", "root").distinct())
        shingle_sets = lookup_join(self.sets, nodes, "node").withColumn(
            "size", F.size("shingles").cast("long")
        )
        postings = shingle_sets.select(
            "node", "root", "size", explode("shingles").alias("bucket")
        )
        counts = postings.groupBy("bucket").agg(
            count("*").alias("n"), (F.min("root") != F.max("root")).alias("mixed")
        )
        shared_postings = lookup_join(
            postings.drop("root"), store(counts.filter("mixed").drop("mixed")), "bucket"
        )
        max_overlap = row_number().over(
            Window.partitionBy("node", "size").orderBy(desc("n"), "bucket")
        )
        ranked_postings = shared_postings.select(
            "bucket", "node", "size", max_overlap.cast("long").alias("reach")
        )
        return materialize(
            ranked_postings.filter(100 * col("reach") >= self.percent * col("size"))
        )

    def _pivots(self, members: DataFrame, strays: int) -> DataFrame:
        """Select each bucket's smallest set (easiest to match) and ``strays`` extra pivots from its smallest components."""
        pivots = top_per_group(
            members.filter(self._can_be_smaller()), ["bucket"], ["size", "node"], 1
        ).drop("rank")
        if not strays:
            return pivots
        with_component_size = lookup_join(
            members, store(self.roots.frame.groupBy("root").count()), "root"
        )
        extra_pivots = top_per_group(
            with_component_size, ["bucket"], ["count", "root", "node"], strays
        )
        return pivots.unionByName(extra_pivots.drop("count", "rank")).distinct()

    def _confirm(self, pairs: Measured) -> Measured:
        """Return the roots ``a`` and ``b`` of the pairs whose full shingle sets meet the similarity threshold."""
        pairs_df = pairs.frame
        for node_col, shingles_col in (
            ("node", "shingles"),
            ("pivot_node", "pivot_shingles"),
        ):
            shingle_sets = lookup_join(
                self.sets.toDF(node_col, shingles_col),
                pairs.ids(node_col),
                node_col,
                "semi",
            )
            pairs_df = SaltedJoin(pairs_df, [node_col]).join(shingle_sets)
        overlap = F.size(array_intersect("shingles", "pivot_shingles"))
        matches = pairs_df.filter(
            self._enough(overlap, F.size("shingles"), F.size("pivot_shingles"))
        )
        return store(matches.selectExpr("root AS a", "pivot_root AS b"))

    def _merge(self, edges: Measured) -> None:
        if edges.rows:
            old_roots = self.roots.frame
            remapped = lookup_join(
                old_roots,
                contract_components(edges)
                .renamed(root="new_root")
                .renamed(node="root"),
                "root",
                "left",
            )
            self.roots = store(
                remapped.select("node", coalesce("new_root", "root").alias("root"))
            )
            release(old_roots)

    def _enough(self, shared: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with ``shared`` shingles in common meet the Jaccard threshold."""
        return (100 + self.percent) * shared.cast("long") >= self.percent * (
            size.cast("long") + other_size
        )

    def _can_be_smaller(self) -> Column:
        """Check whether a member's overlap bound allows it to be the smaller set of a matching pair."""
        return self._enough(col("reach"), col("size"), col("size"))
