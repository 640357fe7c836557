"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe.

See `segments` for the signature scheme. A first pass indexes only the complete subsets of every
document. A document with enough subsets unique to it (`Segments.needs`) provably has no match,
which prunes most documents. The remaining candidates are deduplicated to one set per class of
identical sets and passed to `segment_search`, which adds the one-deletion neighbourhoods and
verifies matches exactly.

A text's shingle set holds its distinct `width`-word n-grams, ASCII-lowercased, as 64-bit hashes. A
shorter text becomes a single shingle. A text that is null or has no words has an empty set and
matches nothing. Rows with a null id also match nothing. Rows that share an id are treated as one
document with the matches of all its texts. Columns other than `doc_id` and `text` are ignored.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.llm.arrays import (
    factorize,
    reduce_groups,
    run_start_mask,
    argsort_fields,
    segmented_sum,
)
from reelshift.llm.blocks import BLOCK_BYTES, Block, Corpus
from reelshift.llm.components import connected_components
from reelshift.llm.exchange import (
    Exchange,
    shuffle_and_apply,
    per_part,
    map_part_rows,
    receive,
)
from reelshift.llm.segment_search import find_similar_pairs, signature_bits
from reelshift.llm.segments import Segments, ShingleSets
from reelshift.llm.staging import stage
from reelshift.operators.frames import union_by_name
from reelshift.operators.ranking import number_rows, top_k_per_group
from reelshift.operators.skew import lookup_join
from reelshift.scratch import drop_scratch_tables

_SCREENED_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, leader long, shingles array<long>"

# Indexing one shingle and its neighbourhoods uses about as much task memory as this many text bytes.
_BYTES_PER_INDEXED_SHINGLE = 24


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`."""

    threshold: float = 0.75
    width: int = 5
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and width at least 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest connected id).

        Components are exact, without enumerating all pairs in a group. Each set is first verified
        against the set it shares the most subsets with. The search then looks only for edges
        between the resulting seed groups, always from the smaller group to the larger.
        """
        doc_classes, candidate_sets = self._classify(docs)
        seed_groups = connected_components(self._likeliest_links(candidate_sets))
        ranked_sets = stage(
            candidate_sets.select("doc_id", "shingles").join(
                _rank_groups(candidate_sets, seed_groups), "doc_id"
            )
        )
        drop_scratch_tables(candidate_sets)
        matches = self._search(ranked_sets, spanning=True)
        edge_dfs = (
            seed_groups,
            matches.select("doc_id", "other_id"),
            doc_classes.select("doc_id", "class_id"),
        )
        components = connected_components(
            union_by_name(df.toDF("a", "b") for df in edge_dfs)
        )
        drop_scratch_tables(ranked_sets, seed_groups, matches)
        return lookup_join(
            doc_classes, components.toDF("doc_id", "component"), "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matches as (members of each class of identical sets, matching class pairs).

        Members have `doc_id`, `n_shingles`, `class_id` (the smallest id with the same set) and
        `n_links` (the number of other rows matched). Pairs have `class_id`, a larger `other_id`
        and their `similarity`. The pair count is quadratic in the size of a near-duplicate group,
        so use `components` when only the groups are needed.
        """
        doc_classes, candidate_sets = self._classify(docs)
        ranks = number_rows(
            candidate_sets.select("doc_id").distinct(), ["doc_id"]
        ).toDF("doc_id", "rank")
        ranked_sets = stage(
            candidate_sets.select("doc_id", "shingles").join(ranks, "doc_id")
        )
        pairs = self._search(ranked_sets, spanning=False).withColumnRenamed(
            "doc_id", "class_id"
        )
        drop_scratch_tables(candidate_sets, ranked_sets)

        class_sizes = (
            doc_classes.filter("class_id IS NOT NULL").groupBy("class_id").count()
        )
        symmetric_pairs = union_by_name(
            [pairs, pairs.toDF("other_id", "class_id", "similarity")]
        )
        inter_class = lookup_join(
            symmetric_pairs, class_sizes.toDF("other_id", "count"), "other_id"
        )
        intra_class = class_sizes.withColumn("count", F.col("count") - 1)
        match_counts = (
            union_by_name([inter_class, intra_class])
            .groupBy("class_id")
            .agg(F.sum("count").alias("n_links"))
        )
        members = lookup_join(doc_classes, match_counts, "class_id", "left").fillna(
            0, ["n_links"]
        )
        return members.select(*doc_classes.columns, "n_links"), pairs

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per component, with its smallest id. Null-id rows are all kept."""
        canonical_ids = (
            self.components(docs).filter("doc_id = component_id").select("doc_id")
        )
        keyed_rows = docs.filter("doc_id IS NOT NULL").select(
            "doc_id", F.struct("*").alias("row")
        )
        deduplicated = top_k_per_group(
            keyed_rows, 1, ["doc_id"], [F.xxhash64("row.text")]
        )
        null_id_docs = docs.filter("doc_id IS NULL")
        return (
            deduplicated.join(canonical_ids, "doc_id", "left_semi")
            .select("row.*")
            .union(null_id_docs)
        )

    def _classify(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return every row with its `class_id`, and the shingle set of each candidate class."""
        corpus = Corpus.of(docs, block_bytes=self.block_bytes)
        exchange = corpus.exchange
        candidate_filter = _CandidateFilter(self._ratio, self.width, exchange)
        requests = map_part_rows(candidate_filter.ask, corpus.blocks)
        replies = shuffle_and_apply(
            exchange,
            requests,
            lambda rows: exchange.relay(per_part(candidate_filter.answer, rows)),
        )
        screened = stage(
            per_part(
                candidate_filter.conclude,
                corpus.blocks,
                replies,
                schema=_SCREENED_SCHEMA,
            )
        )
        drop_scratch_tables(corpus.blocks, replies)

        candidates = screened.filter("fingerprint IS NOT NULL")
        candidate_sets = stage(
            top_k_per_group(candidates, 1, ["fingerprint"], ["doc_id"])
        )
        classes = candidate_sets.select(
            "fingerprint", F.col("doc_id").alias("class_id")
        )
        members = lookup_join(
            candidates.drop("shingles", "leader"), classes, "fingerprint"
        )
        singletons = screened.filter("fingerprint IS NULL").withColumn(
            "class_id", F.col("doc_id")
        )
        doc_classes = stage(
            union_by_name([members, singletons]).select(
                "doc_id", "n_shingles", "class_id"
            )
        )
        drop_scratch_tables(screened)
        return doc_classes, candidate_sets

    def _likeliest_links(self, candidate_sets: DataFrame) -> DataFrame:
        leader_sets = candidate_sets.select(
            F.col("doc_id").alias("leader"), F.col("shingles").alias("others")
        )
        candidate_pairs = candidate_sets.filter("leader IS NOT NULL").select(
            "doc_id", "leader", "shingles"
        )
        p, q = self._ratio.as_integer_ratio()
        intersection_size = F.size(F.array_intersect("shingles", "others")).cast("long")
        size_sum = F.size("shingles").cast("long") + F.size("others")
        matches = lookup_join(candidate_pairs, leader_sets, "leader").filter(
            (p + q) * intersection_size >= p * size_sum
        )
        return matches.select("doc_id", "leader")

    def _search(self, ranked_sets: DataFrame, *, spanning: bool) -> DataFrame:
        block_shingles = max(self.block_bytes // _BYTES_PER_INDEXED_SHINGLE, 1)
        return find_similar_pairs(
            ranked_sets, self._ratio, block_shingles=block_shingles, spanning=spanning
        )


def _rank_groups(candidate_sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each `doc_id` with the `rank` of its group, ordering groups by ascending size."""
    members = (
        candidate_sets.select("doc_id")
        .distinct()
        .join(groups.toDF("doc_id", "group"), "doc_id", "left")
        .select("doc_id", F.coalesce("group", "doc_id").alias("group"))
    )
    group_ranks = number_rows(members.groupBy("group").count(), ["count", "group"])
    ranked_members = lookup_join(
        members, group_ranks, "group", skew_of=groups.toDF("doc_id", "group")
    )
    return ranked_members.select("doc_id", F.col("position").alias("rank"))


@dataclass(frozen=True)
class _CandidateFilter:
    """First-pass tasks that select candidates by finding which non-empty subsets are shared."""

    threshold: Fraction
    width: int
    exchange: Exchange

    def ask(self, partition_id: int, row: pa.Table) -> pa.Table:
        doc_ids, _, segments, cells = self._index(Block.from_row(row))
        keys = segments.subsets()[cells]
        key_groups = factorize(keys)
        min_doc_ids = reduce_groups(
            np.minimum, doc_ids[segments.cell_sets[cells]], key_groups
        )
        return self.exchange.ask(
            partition_id, [keys[key_groups[0]]], np.bincount(key_groups[1]), min_doc_ids
        )

    def answer(self, partition_id: int, bundles: pa.Table) -> pa.Table:
        senders, (keys, counts, doc_ids) = receive(bundles, 3)
        key_groups = factorize(keys)
        is_shared = (reduce_groups(np.add, counts, key_groups) > 1)[key_groups[1]]
        min_doc_ids = reduce_groups(np.minimum, doc_ids, key_groups)[key_groups[1]]
        return self.exchange.send(
            partition_id, senders, [is_shared, min_doc_ids * is_shared]
        )

    def conclude(
        self, _partition_id: int, row: pa.Table, replies: pa.Table
    ) -> pa.Table:
        block = Block.from_row(row)
        doc_ids, shingle_sets, segments, cells = self._index(block)
        keys = segments.subsets()[cells]
        first_indices, codes = factorize(keys)
        is_shared, min_doc_ids = self.exchange.answers(
            [keys[first_indices]], replies, 2
        )[:, codes]

        is_unique = np.zeros(len(segments.cell_sizes), bool)
        is_unique[cells] = is_shared == 0
        is_candidate = np.zeros(len(doc_ids), bool)
        is_candidate[
            segments.entry_sets[
                segmented_sum(is_unique, segments.entry_cells) < segments.needs
            ]
        ] = 1
        is_candidate &= np.asarray(block.doc_ids.is_valid())

        doc_indices = segments.cell_sets[cells]
        has_smaller_id = (is_shared == 1) & (min_doc_ids < doc_ids[doc_indices])
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_shingles": shingle_sets.sizes,
                "fingerprint": pa.array(
                    shingle_sets.fingerprints(), pa.binary(), mask=~is_candidate
                ),
                "leader": _mode_per_group(
                    doc_indices[has_smaller_id],
                    min_doc_ids[has_smaller_id],
                    len(doc_ids),
                ),
                "shingles": shingle_sets.to_lists(is_candidate),
            }
        )

    def _index(
        self, block: Block
    ) -> tuple[np.ndarray, ShingleSets, Segments, np.ndarray]:
        """Return a block's ids, shingle sets, segments, and non-empty cells with a non-null id."""
        shingle_sets = ShingleSets.of_block(block, self.width)
        segments = Segments(shingle_sets, self.threshold, signature_bits(self.exchange))
        has_doc_id = np.asarray(block.doc_ids.is_valid())[segments.cell_sets]
        cells = np.flatnonzero(has_doc_id & (segments.cell_sizes > 0))
        return block.doc_ids.fill_null(0).to_numpy(), shingle_sets, segments, cells


def _mode_per_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> pa.Array:
    """Return each group's most frequent value (the smallest on ties), or null if it is empty."""
    first_indices, codes = factorize(group_ids, values)
    sorted_indices = first_indices[
        argsort_fields(group_ids[first_indices], -np.bincount(codes))
    ]
    mode_indices = sorted_indices[run_start_mask(group_ids[sorted_indices])]
    modes = np.zeros(num_groups, np.int64)
    modes[group_ids[mode_indices]] = values[mode_indices]
    return pa.array(modes, mask=np.bincount(group_ids, minlength=num_groups) == 0)
