"""Each pipeline stage's output feeds the next, tested on sample documents plus edge cases."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from reelshift.llm.jobs import load_default_tokenizer
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    read_sample_rows,
    tokenize,
)
from tests.llm.test_jaccard import expected_components
from tests.support import sample_data_dir


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rows, labels = read_sample_rows("documents"), read_sample_rows("labels")
    rows += [
        {"doc_id": -n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 9000)], 1)
    ]
    rows += [*rows[:5], {**rows[6], "doc_id": None}]
    conflicting_values = dict.fromkeys(CONFLICTING_COLUMNS, "x")
    documents = pa.Table.from_pylist([row | conflicting_values for row in rows])
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    stage_inputs = []

    def capture_input(stage):
        return lambda *args: stage_inputs.append(args[1].collect()) or stage(*args)

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, filtered, ranked, deduplicated, mixed = stage_inputs
    assert set(raw) > set(filtered) > set(ranked) > set(deduplicated) >= set(mixed)

    quality = {row["doc_id"]: row["quality"] for row in labels}
    before, after = (
        Counter(quality.get(row.doc_id) for row in docs) for docs in (filtered, ranked)
    )
    assert after[1] >= 0.98 * before[1] and after[0] <= 0.1 * before[0]
    groups = expected_components([(row.doc_id, row.text) for row in ranked])
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        {group for *_, group in groups}
    )
    tokens_in, tokens_out = (
        sum(len(tokenize(row.text)) for row in docs) for docs in (deduplicated, mixed)
    )
    assert 1.45 < tokens_out / tokens_in < 1.55

    ids = (
        load_default_tokenizer()
        .encode_texts(pa.array([row.text for row in mixed]))
        .to_pylist()
    )
    expected = Counter(
        (row.doc_id, tuple(token_ids)) for row, token_ids in zip(mixed, ids)
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in encoded) == expected


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name in "documents.parquet", "labels.parquet":
        pq.write_table(
            pq.read_table(f"{sample_data_dir('sf0.001')}/{name}")[:0], tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
