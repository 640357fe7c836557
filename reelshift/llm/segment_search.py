"""Exhaustive search for the set similarity join: index, allocate, probe and verify exactly.

Sets are hash-partitioned into blocks, and each block builds its own inverted index. Every set has a
rank and only searches for higher-ranked matches, so sets of equal rank are never compared.

1. Aggregate each signature's posting list lengths and maximum ranks across blocks.
2. Allocate each set's probes to the shortest posting lists.
3. Send each query set once to every block that holds part of a list it probes, and verify it there.

Blocks exchange one record per distinct signature, so the postings of a hot signature are never
collected in one task. Candidate pairs are never materialized as rows, and a block that receives
many queries is replicated across several tasks.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.llm.arrays import (
    factorize,
    sizes_to_offsets,
    reduce_groups,
    argsort_fields,
    concat_ranges,
    segmented_sum,
)
from reelshift.llm.exchange import BUNDLE_SCHEMA, Exchange, Fields, per_part, receive
from reelshift.llm.segments import Segments, ShingleSets
from reelshift.llm.staging import stage
from reelshift.operators.skew import lookup_join
from reelshift.scratch import drop_scratch_tables

# Statistics per signature: the lengths of its subset and deletion-neighbour posting lists, the
# maximum rank in each, and the minimum rank across both.
_SIGNATURE_REDUCERS = (np.add, np.add, np.maximum, np.maximum, np.minimum)

# Each row is either a single probe or a bundle of a block's index keys.
_KEY_SCHEMA = f"key long, rank long, doc_id long, {BUNDLE_SCHEMA}"
_KEY_LOCATION_SCHEMA = "key long, part long, rank long"
_LINK_SCHEMA = "doc_id long, other_id long, similarity double"

# Target number of query shingles per verification task, as a multiple of the block size.
_PROBE_BLOCKS = 4


def signature_bits(exchange: Exchange) -> int:
    """Return a bit width that keeps collisions rare among a shard's roughly one million signatures."""
    return min(32 + exchange.parts.bit_length(), 62)


def find_similar_pairs(
    sets: DataFrame, threshold: Fraction, *, block_shingles: int, spanning: bool
) -> DataFrame:
    """Find similar pairs with different ranks in `sets` (`doc_id`, `shingles`, 1-based `rank`).

    Returns the lower-ranked `doc_id`, `other_id` and their Jaccard `similarity`. With `spanning`,
    a pair may be omitted if the returned pairs already connect its two ranks.
    """
    total_size = sets.select(F.sum(F.size("shingles") + 4)).first()[0]
    search = _Search(
        threshold, Exchange(math.ceil((total_size or 1) / block_shingles)), spanning
    )
    blocks = sets.withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), search.exchange.parts)
    )
    cost_requests = search.exchange.relay(per_part(search.ask_costs, blocks))
    cost_replies = search.exchange.relay(per_part(search.add_costs, cost_requests))
    keys = stage(per_part(search.allocate, blocks, cost_replies, schema=_KEY_SCHEMA))
    sizes = sets.groupBy("doc_id").agg(F.sum(F.size("shingles")).alias("size"))
    routes = stage(_route(search, keys).join(sizes, "doc_id"))
    drop_scratch_tables(keys)

    # Salt hot blocks: each `wave` of queries gets its own partition and a replica of the block.
    query_sizes = routes.select(F.explode("parts").alias("part"), "size")
    salt_count = F.ceil(F.sum("size") / (_PROBE_BLOCKS * block_shingles))
    salt_counts = stage(query_sizes.groupBy("part").agg(salt_count.alias("waves")))
    queries = (
        routes.join(sets, "doc_id")
        .select(*sets.columns, "probes", F.explode("parts").alias("part"))
        .join(salt_counts, "part")
        .withColumn("wave", F.pmod(F.xxhash64("doc_id", "part"), "waves"))
    )
    replicas = blocks.join(salt_counts, "part").withColumn(
        "wave", F.expr("explode(sequence(0, waves - 1))")
    )
    salted_part = F.col("part") + F.col("wave") * search.exchange.parts
    salted_inputs = (df.withColumn("part", salted_part) for df in (replicas, queries))
    pairs = stage(per_part(search.verify, *salted_inputs, schema=_LINK_SCHEMA))
    drop_scratch_tables(routes, salt_counts)
    return pairs


def _route(search: "_Search", keys: DataFrame) -> DataFrame:
    """Return each query `doc_id` with its `probes` and the blocks to route it to as `parts`."""
    probes = keys.filter("part IS NULL").select("key", "rank", "doc_id")
    shard = F.shiftright("key", 1) % search.exchange.parts
    probe_keys = probes.select("key").distinct().withColumn("part", shard)
    index_bundles = search.exchange.relay(
        keys.filter("part IS NOT NULL").drop(*probes.columns)
    )
    key_locations = (
        per_part(
            search.find_holders, probe_keys, index_bundles, schema=_KEY_LOCATION_SCHEMA
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("part", "rank")).alias("holders"))
    )
    higher_rank_parts = F.expr("filter(holders, holder -> holder.rank > rank).part")
    return (
        lookup_join(probes, key_locations, "key")
        .groupBy("doc_id")
        .agg(
            F.collect_set("key").alias("probes"),
            F.array_distinct(F.flatten(F.collect_set(higher_rank_parts))).alias(
                "parts"
            ),
        )
    )


@dataclass(frozen=True)
class _Search:
    """Per-partition functions for each step of the search."""

    threshold: Fraction
    exchange: Exchange
    spanning: bool

    def ask_costs(self, part: int, rows: pa.Table) -> pa.Table:
        block = _IndexedBlock(rows, self)
        groups = factorize(block.keys >> 1)
        ranks = block.ranks[block.owners]
        is_neighbour = block.keys & 1
        list_masks = 1 - is_neighbour, is_neighbour
        stats = _aggregate_by_signature(
            [*list_masks, ranks * list_masks[0], ranks * list_masks[1], ranks], groups
        )
        return self.exchange.ask(part, [block.keys[groups[0]] >> 1], *stats)

    def add_costs(self, part: int, bundles: pa.Table) -> pa.Table:
        senders, (signatures, *partial_stats) = receive(
            bundles, 1 + len(_SIGNATURE_REDUCERS)
        )
        groups = factorize(signatures)
        stats = _aggregate_by_signature(partial_stats, groups)
        # Zero out signatures with a single rank: they yield no pairs, and zeros cost nothing to send.
        stats *= stats[2:4].max(axis=0) > stats[4]
        return self.exchange.send(part, senders, stats[:, groups[1]])

    def allocate(self, part: int, rows: pa.Table, replies: pa.Table) -> pa.Table:
        """Return each `doc_id`'s probe keys, and the index keys of this `part` that could match."""
        block = _IndexedBlock(rows, self)
        first_indices, group_ids = factorize(block.keys >> 1)
        stats = self.exchange.answers(
            [block.keys[first_indices] >> 1], replies, len(_SIGNATURE_REDUCERS)
        )
        list_lengths = stats[:2]
        max_ranks = stats[2:4]
        min_ranks = stats[4]
        ranks = block.ranks[block.owners]

        posting_indices, steps = block.segments.probes()
        probe_keys = block.keys[posting_indices] ^ steps
        cells = block.cells[posting_indices]
        list_indices = probe_keys & 1, group_ids[posting_indices]
        costs = list_lengths[list_indices] * (
            max_ranks[list_indices] > ranks[posting_indices]
        )
        step_costs = (
            np.bincount(2 * cells + steps, costs).astype(np.int64).reshape(-1, 2)
        )
        is_selected = (costs > 0) & (
            steps < block.segments.allocate(*step_costs.T)[cells]
        )
        posting_indices = posting_indices[is_selected]
        probes = {
            "key": probe_keys[is_selected],
            "rank": ranks[posting_indices],
            "doc_id": block.ids[block.owners[posting_indices]],
        }

        matchable = np.flatnonzero(ranks > min_ranks[group_ids])
        key_groups = factorize(block.keys[matchable])
        keys = block.keys[matchable[key_groups[0]]]
        key_max_ranks = reduce_groups(np.maximum, ranks[matchable], key_groups)
        index_bundles = self.exchange.send(
            part, (keys >> 1) % self.exchange.parts, [keys, key_max_ranks]
        )
        return pa.concat_tables(
            [pa.table(probes), index_bundles], promote_options="default"
        )

    def find_holders(
        self, _part: int, probe_keys: pa.Table, index_bundles: pa.Table
    ) -> pa.Table:
        """Return the blocks that contain each probe key, with their maximum rank for that key."""
        blocks, (keys, ranks) = receive(index_bundles, 2)
        key_locations = pa.table(
            [*np.array([keys, blocks, ranks], np.int64)], ["key", "part", "rank"]
        )
        return key_locations.filter(
            pc.is_in(key_locations["key"], probe_keys["key"].combine_chunks())
        )

    def verify(self, _part: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries):
            verifier = _Verifier(_IndexedBlock(rows, self), self.threshold)
            find_matches = (
                verifier.spanning_partners if self.spanning else verifier.partners
            )
            columns = (
                queries[name] for name in ("doc_id", "rank", "probes", "shingles")
            )
            for doc_id, rank, probes, shingles in zip(*columns):
                query = shingles.values.to_numpy().view(np.uint64)
                candidates = verifier.candidates(
                    probes.values.to_numpy(), rank.as_py(), len(query)
                )
                matches, similarities = find_matches(query, candidates)
                query_ids = np.full(len(matches), doc_id.as_py())
                pairs.append((query_ids, verifier.ids[matches], similarities))
        fields = [np.concatenate(field) for field in zip(*pairs)]
        return pa.table(fields, ["doc_id", "other_id", "similarity"])


def _aggregate_by_signature(
    fields: Fields, groups: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.array(
        [
            reduce_groups(reducer, field, groups)
            for reducer, field in zip(_SIGNATURE_REDUCERS, fields)
        ]
    )


class _IndexedBlock:
    """A block's shingle sets and posting `keys`, with the cell and set index of each posting."""

    def __init__(self, rows: pa.Table, search: _Search):
        self.ids = rows["doc_id"].to_numpy()
        self.ranks = rows["rank"].to_numpy()
        self.sets = ShingleSets.of_lists(rows["shingles"])
        self.segments = Segments(
            self.sets, search.threshold, signature_bits(search.exchange)
        )
        self.keys, self.cells = self.segments.postings()
        self.owners = self.segments.cell_sets[self.cells]


class _Verifier:
    """Verifies query sets against one block's sets, which are identified by position."""

    def __init__(self, block: _IndexedBlock, threshold: Fraction):
        self.ids = block.ids
        self._ranks = block.ranks
        self._sizes = block.sets.sizes
        self._starts = sizes_to_offsets(self._sizes)
        self._p, self._q = threshold.as_integer_ratio()
        order = argsort_fields(block.keys)
        self._keys = block.keys[order]
        self._owners = block.owners[order]
        first_indices, self._codes = factorize(block.sets.shingles)
        self._universe = block.sets.shingles[first_indices]
        self._is_shared = np.zeros(len(first_indices), bool)
        self._components = block.ranks.copy()

    def candidates(self, probes: np.ndarray, rank: int, size: int) -> np.ndarray:
        """Return the higher-ranked sets that match any of the `probes` and pass the size filter."""
        starts, ends = (
            np.searchsorted(self._keys, probes, side) for side in ("left", "right")
        )
        hits = np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, ends - starts)])
        )
        sizes = self._sizes[hits]
        in_size_range = self._q * np.minimum(sizes, size) >= self._p * np.maximum(
            sizes, size
        )
        return hits[in_size_range & (self._ranks[hits] > rank)]

    def partners(
        self, query: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` that meet the Jaccard threshold for `query`, and their similarities."""
        positions = np.searchsorted(self._universe, query).clip(
            max=len(self._universe) - 1
        )
        positions = positions[self._universe[positions] == query]
        sizes = self._sizes[candidates]
        self._is_shared[positions] = True
        codes = self._codes[concat_ranges(self._starts[candidates], sizes)]
        intersection_sizes = segmented_sum(self._is_shared[codes], sizes)
        self._is_shared[positions] = False
        union_sizes = sizes + len(query) - intersection_sizes
        is_match = self._q * intersection_sizes >= self._p * union_sizes
        return candidates[is_match], (intersection_sizes / union_sizes)[is_match]

    def spanning_partners(
        self, query: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one match per connected component, and merge the matched components.

        One candidate per component is verified first. The rest are checked only if it fails.
        """
        components = self._components
        is_first = np.zeros(len(candidates), bool)
        is_first[np.unique(components[candidates], return_index=True)[1]] = True
        matches, similarities = self.partners(query, candidates[is_first])
        remaining = candidates[
            ~is_first & ~np.isin(components[candidates], components[matches])
        ]
        if len(remaining):
            extra_matches, extra_similarities = self.partners(query, remaining)
            first_per_component = np.unique(
                components[extra_matches], return_index=True
            )[1]
            matches = np.append(matches, extra_matches[first_per_component])
            similarities = np.append(
                similarities, extra_similarities[first_per_component]
            )
        if len(matches) > 1:
            components[np.isin(components, components[matches])] = components[
                matches[0]
            ]
        return matches, similarities
