"""A word n-gram language model with Katz backoff, trained and evaluated without pruning.

    P(w | h) = d(c(h w)) / c(h)      if the n-gram h w was seen,
             = a(h) P(w | h')        otherwise, where h' is h without its first word.

d is the Good-Turing discounted count, and a(h) is the backoff weight that makes P( . | h) sum to
exactly 1, or 1 for an unseen h. If discounting frees no mass, c(h) is incremented so that no text
has zero probability. The mass freed from unigrams goes to a single out-of-vocabulary class.

A text is tokenized into ASCII-lowercased words followed by an end token. The vocabulary and each
order are sharded tables: none is broadcast, and only a few totals per order are collected.
"""

import json
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.files import Folder
from reelshift.llm.arrays import (
    chunk_slices,
    factorize,
    choose_int_dtype,
    sizes_to_offsets,
    reduce_groups,
    concat_ranges,
    segmented_sum,
)
from reelshift.llm.blocks import BLOCK_BYTES, BLOCK_SCHEMA, Block, Corpus
from reelshift.llm.exchange import Exchange, Fields, per_part, map_part_rows, receive
from reelshift.llm.sharded import (
    SHARD_SCHEMA,
    Keys,
    Layout,
    count_and_look_up,
    count_keys,
    look_up,
    find_key_indices,
    unpack_shard,
    pack_shard,
)
from reelshift.llm.staging import LARGE_ROW_OPTIONS, stage
from reelshift.operators.frames import prepend_literals, union_by_name
from reelshift.scratch import drop_scratch_tables

# Id 0 is reserved for unknown words. The start and end of a text share one boundary id.
_BOUNDARY, _FIRST_WORD = 1, 2

_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


@dataclass(frozen=True)
class Discounts:
    """Statistics for one order: distinct n-grams, total n-grams and counts of counts 1, 2, ..."""

    types: int
    tokens: int
    rare: tuple[int, ...]

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Apply Katz's Good-Turing discounts, skipping large counts and ratios outside (0, 1)."""
        n_r = np.array(self.rare, float)
        r = np.arange(1, len(self.rare))
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = len(n_r) * n_r[-1] / n_r[0]
            ratios = ((r + 1) * n_r[1:] / (r * n_r[:-1]) - correction) / (
                1 - correction
            )
        ratios = np.concatenate(
            [[1], np.where((ratios > 0) & (ratios < 1), ratios, 1), [1]]
        )
        return counts * ratios.take(counts, mode="clip")

    def freed(self) -> float:
        """Return the total count mass removed by discounting."""
        counts = np.arange(1, len(self.rare) + 1)
        return float((counts - self.discounted(counts)) @ self.rare)

    def total(self) -> int:
        """Return the count of the empty context."""
        return self.tokens + (self.freed() == 0)


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: a `vocabulary` mapping word hashes to ids, and `tables` from order 1 up.

    Each table record holds an n-gram's word ids and count. Below the highest order it also holds,
    for the n-gram as a context, the count adjustment (0 or 1) and the log10 backoff weight.
    """

    vocabulary: DataFrame
    tables: tuple[DataFrame, ...]
    discounts: tuple[Discounts, ...]
    shards: Exchange

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by `save`."""
        folder = Folder(spark, path)
        totals = json.loads(folder.read_text("totals.json"))
        discounts = tuple(
            Discounts(*sizes, tuple(rare)) for *sizes, rare in totals["discounts"]
        )
        vocabulary, *tables = (
            spark.read.parquet(folder / n) for n in _table_names(len(discounts))
        )
        return cls(vocabulary, tuple(tables), discounts, Exchange(*totals["shards"]))

    def save(self, path: str) -> None:
        """Copy the model from scratch space into a new folder."""
        folder = Folder(self.vocabulary.sparkSession, path)
        for name, table in zip(
            _table_names(len(self.tables)), [self.vocabulary, *self.tables]
        ):
            table.write.options(**LARGE_ROW_OPTIONS).parquet(folder / name)
        totals = {
            "shards": astuple(self.shards),
            "discounts": list(map(astuple, self.discounts)),
        }
        folder.create_text("totals.json", json.dumps(totals))

    def score(self, docs: DataFrame, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score new documents as held-out data, returning the same schema as `fit_and_score`."""
        hashed = Corpus.of(docs, F.lit(False), block_bytes=block_bytes)
        order = len(self.tables)
        reply_exchange = hashed.exchange
        ids = look_up(
            Layout(self.shards, 1),
            self.vocabulary,
            hashed.blocks,
            _word_lookup_keys,
            reply_exchange,
        )
        corpus = _encode_corpus(hashed, ids, self.shards)
        top_order = Layout(self.shards, order), self.tables[-1]
        counts = look_up(
            *top_order,
            corpus.blocks,
            partial(_ngram_lookup_keys, order),
            reply_exchange,
        )
        return self._score(corpus, counts)

    def release(self) -> None:
        """Drop the model's scratch tables. Previously returned scores remain readable."""
        drop_scratch_tables(self.vocabulary, *self.tables)

    def _score(self, corpus: Corpus, top_order_counts: DataFrame) -> DataFrame:
        order = len(self.tables)
        layouts = [
            Layout(self.shards, n, 3 if n < order else 1) for n in range(1, order + 1)
        ]
        replies = [prepend_literals(top_order_counts, n=order)]
        for n, (layout, table) in enumerate(zip(layouts, self.tables[:-1]), 1):
            key_fn = partial(_ngram_lookup_keys, n)
            matches = look_up(layout, table, corpus.blocks, key_fn, corpus.exchange)
            replies.append(prepend_literals(matches, n=n))
        task = partial(_score_block, layouts, self.discounts)
        return per_part(
            task, corpus.blocks, union_by_name(replies), schema=_SCORE_SCHEMA
        )


def fit(
    docs: DataFrame,
    *,
    order: int = 3,
    max_discounted: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a model on the `text` of all `docs`. Counts up to `max_discounted` are discounted."""
    count_model, corpus, top_order_counts = _count_ngrams(
        docs, None, order, max_discounted, block_bytes
    )
    drop_scratch_tables(corpus.blocks, top_order_counts)
    return _fit_backoff_weights(count_model, keep_longest=True)


def fit_and_score(
    docs: DataFrame,
    train_filter: Column | None = None,
    *,
    order: int = 3,
    max_discounted: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit a temporary model on the rows matching `train_filter`, then score every row of `docs`.

    Returns each row's `doc_id`, `held_out` flag, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (training set size), and two log10 probabilities of its full text: `base_score`
    from unigram counts with add-0.5 smoothing, and the model's `score`.

    Null text is treated as empty and has only the end token. Rows are counted and scored
    independently, so null and duplicate ids pass through. Without training rows every token is
    unknown and the scores are 0. Other columns are used only by `train_filter`.
    """
    count_model, corpus, top_order_counts = _count_ngrams(
        docs, train_filter, order, max_discounted, block_bytes
    )
    drop_scratch_tables(count_model.vocabulary)
    model = _fit_backoff_weights(count_model, keep_longest=False)
    scores = model._score(corpus, top_order_counts)
    model.release()
    return scores


def _count_ngrams(
    docs: DataFrame,
    train_filter: Column | None,
    order: int,
    max_discounted: int,
    block_bytes: int,
) -> tuple[KatzModel, Corpus, DataFrame]:
    """Return a model without backoff weights, the encoded corpus and its highest-order counts."""
    if order < 1:
        raise ValueError("order must be at least 1")
    hashed = Corpus.of(docs, train_filter, block_bytes=block_bytes)
    shards = hashed.exchange
    vocabulary, ids = count_and_look_up(
        Layout(shards, 1),
        hashed.blocks,
        _training_word_counts,
        shards,
        partial(_assign_word_ids, shards),
    )
    corpus = _encode_corpus(hashed, ids, shards)
    top_order_table, top_order_counts = count_and_look_up(
        Layout(shards, order),
        corpus.blocks,
        partial(_training_ngram_counts, order),
        shards,
    )
    tables = [
        count_keys(Layout(shards, n), corpus.blocks, partial(_training_ngram_counts, n))
        for n in range(1, order)
    ] + [top_order_table]
    discounts = tuple(_compute_discounts(table, max_discounted) for table in tables)
    return (
        KatzModel(vocabulary, tuple(tables), discounts, shards),
        corpus,
        top_order_counts,
    )


def _fit_backoff_weights(model: KatzModel, *, keep_longest: bool) -> KatzModel:
    """Add the backoff weights, from the lowest order up.

    The highest-order table can be dropped once aggregated if it is not needed for later lookups.
    """
    tables = list(model.tables)
    for n in range(2, len(tables) + 1):
        continuations = _count_continuations(
            tables[:n], len(model.discounts[0].rare), model.shards
        )
        if n == len(tables) and not keep_longest:
            drop_scratch_tables(tables[-1])
        weighted = _compute_context_weights(
            tables[: n - 1], continuations, model.discounts[:n], model.shards
        )
        drop_scratch_tables(tables[n - 2])
        tables[n - 2] = weighted
    return replace(model, tables=tuple(tables))


def _table_names(order: int) -> list[str]:
    return ["vocabulary", *(f"order_{n}" for n in range(1, order + 1))]


def _training_word_counts(row: pa.Table) -> tuple[Fields, np.ndarray]:
    block = Block.from_row(row)
    words = Keys(block.vocabulary, block.codes)
    return words.fields, words.counts(np.repeat(block.marks, block.sizes))


def _word_lookup_keys(row: pa.Table) -> tuple[Fields, np.ndarray]:
    hashes = Block.from_row(row).vocabulary
    return hashes, np.ones_like(hashes[0])


def _assign_word_ids(shards: Exchange, part: int, counts: np.ndarray) -> np.ndarray:
    """Assign ids unique across shards. Frequent words get small ids, which pack compactly."""
    return (
        np.argsort(np.argsort(-counts, kind="stable")) * shards.parts
        + part
        + _FIRST_WORD
    )


def _encode_corpus(corpus: Corpus, ids: DataFrame, shards: Exchange) -> Corpus:
    """Replace the corpus's word hashes with the looked-up `ids`, dropping the input tables."""

    def encode_block(_part: int, row: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block.from_row(row)
        return replace(
            block, vocabulary=shards.answers(block.vocabulary, replies, 1)
        ).to_row()

    encoded = stage(
        per_part(encode_block, corpus.blocks, ids, schema=BLOCK_SCHEMA), large_rows=True
    )
    drop_scratch_tables(corpus.blocks, ids)
    return replace(corpus, blocks=encoded)


class _Tokens:
    """The tokens of a block, with a boundary token before and after each document."""

    def __init__(self, row: pa.Table):
        self.block = block = Block.from_row(row)
        self.sizes = block.sizes + 2
        self.in_training = np.repeat(block.marks, self.sizes)
        self._offsets = sizes_to_offsets(self.sizes)
        ids = np.append(_BOUNDARY, block.vocabulary[0])
        self._ids = ids.astype(choose_int_dtype(0, ids.max()))
        is_word = self.follow(1)
        is_word[self._offsets[1:] - 1] = False
        self._codes = np.zeros(len(is_word), np.int32)
        self._codes[is_word] = block.codes + 1

    def follow(self, count: int) -> np.ndarray:
        """Return a mask of tokens preceded by at least `count` others in their document."""
        mask = np.ones(self._offsets[-1], bool)
        mask[concat_ranges(self._offsets[:-1], np.minimum(self.sizes, count))] = False
        return mask

    def grams(self, n: int) -> tuple[Keys, np.ndarray]:
        """Return the word ids of all n-grams and a mask of the tokens that end an n-gram."""
        end_mask = self.follow(n - 1)
        if n == 1:
            return Keys([self._ids], self._codes), end_mask
        codes, indices = Keys.of(
            [self._codes[np.roll(end_mask, -lag)] for lag in reversed(range(n))]
        )
        return Keys([self._ids[field] for field in codes], indices), end_mask


def _training_ngram_counts(n: int, row: pa.Table) -> tuple[Fields, np.ndarray]:
    tokens = _Tokens(row)
    ngrams, end_mask = tokens.grams(n)
    return ngrams.fields, ngrams.counts(
        (tokens.in_training & tokens.follow(1))[end_mask]
    )


def _ngram_lookup_keys(n: int, row: pa.Table) -> tuple[Fields, np.ndarray]:
    """Return n-gram lookup keys. Only held-out text has unseen n-grams and needs backoff weights."""
    tokens = _Tokens(row)
    ngrams, end_mask = tokens.grams(n)
    return ngrams.fields, 2 + (ngrams.counts(~tokens.in_training[end_mask]) > 0)


def _compute_discounts(table: DataFrame, max_discounted: int) -> Discounts:
    def summarise_shard(_part: int, row: pa.Table) -> pa.Table:
        counts = unpack_shard(row)[-1]
        counts_of_counts = [
            np.count_nonzero(counts == r) for r in range(1, max_discounted + 2)
        ]
        stats = np.array([len(counts), counts.sum(), *counts_of_counts])
        return pa.table({"place": np.arange(len(stats)), "figure": stats})

    summaries = map_part_rows(summarise_shard, table, schema="place long, figure long")
    sums = dict(summaries.groupBy("place").sum("figure").collect())
    types, tokens, *counts_of_counts = (
        sums.get(index, 0) for index in range(max_discounted + 3)
    )
    return Discounts(types, tokens, tuple(counts_of_counts))


def _count_continuations(
    tables: list[DataFrame], count_cap: int, shards: Exchange
) -> DataFrame:
    """Count the last table's n-grams, grouped by context, n-gram count and suffix count.

    Counts of `count_cap` or more are not discounted, so any suffix count excess is simply summed.
    """
    suffix_layout = Layout(shards, len(tables) - 1)

    def aggregate_shard(part: int, row: pa.Table, replies: pa.Table) -> pa.Table:
        *words, counts = unpack_shard(row)
        (suffix_counts,) = suffix_layout.read(Keys.of(words[1:]), replies)
        group_keys = [
            *words[:-1],
            np.minimum(counts, count_cap),
            np.minimum(suffix_counts, count_cap),
        ]
        groups = factorize(*group_keys)
        *contexts, capped_counts, capped_suffix_counts = (
            field[groups[0]] for field in group_keys
        )
        excess = reduce_groups(np.add, suffix_counts - group_keys[-1], groups)
        return shards.ask(
            part,
            contexts,
            capped_counts,
            capped_suffix_counts,
            np.bincount(groups[1]),
            excess,
        )

    suffix_replies = look_up(
        suffix_layout, tables[-2], tables[-1], _suffix_lookup_keys, shards
    )
    continuations = stage(
        shards.relay(per_part(aggregate_shard, tables[-1], suffix_replies)),
        large_rows=True,
    )
    drop_scratch_tables(suffix_replies)
    return continuations


def _compute_context_weights(
    tables: list[DataFrame],
    continuations: DataFrame,
    discounts: tuple[Discounts, ...],
    shards: Exchange,
) -> DataFrame:
    """Return the last table with backoff weights computed from its n-grams' `continuations`."""
    n = len(tables) + 1
    suffix_layout = Layout(shards, n - 2, 2)

    def compute_shard_weights(part: int, row: pa.Table, messages: pa.Table) -> pa.Table:
        """Redistribute each context's discounted mass to unseen words via the next lower order."""
        *words, counts = unpack_shard(row)
        _, (*keys, capped_counts, capped_suffix_counts, group_sizes, excess) = receive(
            _filter_by_ngram_order(messages, n), n + 3
        )
        contexts = find_key_indices(words, keys)
        freed_mass = np.bincount(
            contexts,
            group_sizes * (capped_counts - discounts[-1].discounted(capped_counts)),
            len(counts),
        )
        seen_mass = np.bincount(
            contexts,
            group_sizes * discounts[-2].discounted(capped_suffix_counts) + excess,
            len(counts),
        )
        lower_order_total = discounts[0].total()
        if n > 2:
            lower_order_total = sum(
                suffix_layout.read(
                    Keys.of(words[1:]), _filter_by_ngram_order(messages, n - 2)
                )
            )
        adjustment = freed_mass == 0
        weights = (
            (freed_mass + adjustment)
            / (counts + adjustment)
            / (1 - seen_mass / lower_order_total)
        )
        return pack_shard(
            part, [*words, counts, adjustment, np.log10(weights).view(np.int64)]
        )

    inputs_by_order = {n: continuations}
    if n > 2:
        inputs_by_order[n - 2] = look_up(
            suffix_layout, *tables[-2:], _suffix_lookup_keys, shards
        )
    messages = union_by_name(
        prepend_literals(df, n=order) for order, df in inputs_by_order.items()
    )
    weighted = stage(
        per_part(compute_shard_weights, tables[-1], messages, schema=SHARD_SCHEMA),
        large_rows=True,
    )
    drop_scratch_tables(*inputs_by_order.values())
    return weighted


def _suffix_lookup_keys(row: pa.Table) -> tuple[Fields, np.ndarray]:
    """Return lookup keys for a shard's n-grams minus their first word. No weights are requested."""
    suffixes = Keys.of(unpack_shard(row)[1:-1]).fields
    return suffixes, np.full_like(suffixes[0], 2)


def _filter_by_ngram_order(messages: pa.Table, n: int) -> pa.Table:
    return messages.filter(pc.equal(messages["n"], n)) if len(messages) else messages


def _score_block(
    layouts: list[Layout],
    discounts: tuple[Discounts, ...],
    _part: int,
    row: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    tokens, unigram_stats = _Tokens(row), discounts[0]
    is_predicted = tokens.follow(1)

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return segmented_sum(
            np.multiply(values, is_predicted, out=values), tokens.sizes, dtype
        )

    ngrams, end_mask = tokens.grams(1)
    records = layouts[0].values(ngrams, _filter_by_ngram_order(replies, 1))
    is_known = records[0] > 0
    base_log_probs = np.log10(
        (records[0] + 0.5) / (unigram_stats.tokens + 0.5 * (unigram_stats.types + 1))
    )
    columns = {
        "doc_id": tokens.block.doc_ids,
        "held_out": ~tokens.block.marks,
        "n_tokens": tokens.sizes - 1,
        "n_known": sum_by_document(is_known[ngrams.numbers], np.int64),
        "train_tokens": np.full(len(tokens.sizes), unigram_stats.tokens),
        "base_score": sum_by_document(base_log_probs[ngrams.numbers], float),
    }

    discounted_counts = np.where(
        is_known, unigram_stats.discounted(records[0]), unigram_stats.freed() or 1
    )
    log_probs = np.log10(discounted_counts / unigram_stats.total())[ngrams.numbers]
    for n, layout in enumerate(layouts[1:], 2):
        contexts = Keys(
            records, ngrams.numbers[np.roll(tokens.follow(n - 1), -1)[end_mask]]
        )
        ngrams, end_mask = tokens.grams(n)
        records = layout.values(ngrams, _filter_by_ngram_order(replies, n))
        log_probs[end_mask] = _apply_backoff(
            log_probs[end_mask],
            contexts,
            Keys(records, ngrams.numbers),
            discounts[n - 1],
        )
    return pa.table({**columns, "score": sum_by_document(log_probs, float)})


def _apply_backoff(
    log_probs: np.ndarray, contexts: Keys, ngrams: Keys, discounts: Discounts
) -> np.ndarray:
    """Update `log_probs` in place to the next order, using the context and n-gram records."""
    totals = contexts.fields[0] + contexts.fields[1]
    weights = contexts.fields[2].view(float)
    for chunk in chunk_slices(len(log_probs)):
        context_indices = contexts.numbers[chunk]
        counts = ngrams.fields[0][ngrams.numbers[chunk]]
        seen = counts > 0
        log_probs[chunk][~seen] += weights[context_indices[~seen]]
        log_probs[chunk][seen] = np.log10(
            discounts.discounted(counts[seen]) / totals[context_indices[seen]]
        )
    return log_probs
