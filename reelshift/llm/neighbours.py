"""Cosine nearest-neighbour search, using one vantage-point tree per shard.

Rows are hash-partitioned by id, so duplicate vectors do not cause skew. Each task searches one tree
with one block of queries, and emits only the top k results per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshift.llm.staging import stage
from reelshift.llm.vantage_tree import VantageTree
from reelshift.operators.ranking import desc_with_tiebreakers, top_k_per_group
from reelshift.scratch import drop_scratch_tables


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index with one serialized `tree` per shard and vector `length`."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls, df: DataFrame, *, shard_components: int = 1 << 20, leaf_size: int = 64
    ) -> "VectorIndex":
        """Index each valid `embedding` by `vec_id`, in shards of about `shard_components` values."""
        vectors, num_shards = _partition_vectors(df, shard_components)

        def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
            tree = VantageTree.build(*_ids_and_matrix(shard), leaf_size)
            return pa.table(
                {"length": [key[0]], "shard": [key[1]], "tree": [tree.to_bytes()]}
            )

        shard_trees = vectors.groupBy("length", "part").applyInArrow(
            build_tree, "length int, shard long, tree binary"
        )
        staged_trees = stage(shard_trees, large_rows=True)
        drop_scratch_tables(vectors)
        return cls(staged_trees, num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        relaxation: float = 1.0,
        block_components: int = 1 << 19,
    ) -> DataFrame:
        """Return the `k` nearest neighbours of each query, or all candidates if there are fewer.

        With a `relaxation` of 1 the search is exact. Larger values prune more, and each returned
        distance is then at most `relaxation` times the true distance at that rank.

        Returns `query_id`, 1-based `rank`, `vec_id` and cosine similarity as `score`, with ties
        broken by smallest id. A query's own id is excluded. Rows are skipped if their id is null,
        or their vector is null, empty or zero or has a null or non-finite component. Duplicate ids
        keep the smallest vector, and vectors of different lengths are never compared.
        """
        if relaxation < 1 or k < 1:
            raise ValueError("relaxation and k must be at least 1")
        query_vectors, num_blocks = _partition_vectors(queries, block_components)

        def search_tree(trees: pa.Table, block: pa.Table) -> pa.Table:
            query_ids = np.zeros(0, int)
            ids = np.zeros((0, k), int)
            scores = np.zeros((0, k))
            if len(trees) and len(block):
                query_ids, vectors = _ids_and_matrix(block)
                tree = VantageTree.from_bytes(trees["tree"][0].as_py())
                ids, scores, _ = tree.search(query_ids, vectors, k, relaxation)
            hits = np.nonzero(scores > -np.inf)
            return pa.table(
                {
                    "query_id": query_ids[hits[0]],
                    "vec_id": ids[hits],
                    "score": scores[hits],
                }
            )

        group_keys = "length", "shard", "part"
        candidates = (
            self.trees.withColumn("part", _explode_range(num_blocks))
            .groupBy(*group_keys)
            .cogroup(
                query_vectors.withColumn("shard", _explode_range(self.shards)).groupBy(
                    *group_keys
                )
            )
            .applyInArrow(search_tree, "query_id long, vec_id long, score double")
        )
        nearest = top_k_per_group(
            candidates, k, ["query_id"], desc_with_tiebreakers("score", "vec_id")
        )
        return nearest.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def _partition_vectors(
    df: DataFrame, partition_components: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors with `length` and `part` columns, and the number of partitions."""
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    total_components = vectors.select(F.sum(F.array_size("vector"))).first()[0]
    num_partitions = math.ceil((total_components or 1) / partition_components)
    valid_vectors = (
        vectors.filter("""vec_id IS NOT NULL AND exists(vector, x -> x <> 0)
            AND forall(vector, x -> abs(x) < double('inf'))""")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumns(
            {
                "length": F.size("vector"),
                "part": F.pmod(F.xxhash64("vec_id"), num_partitions),
            }
        )
    )
    return stage(valid_vectors), num_partitions


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)
