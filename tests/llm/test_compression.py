import base64
import random
from collections import Counter

from reelshift.llm.compression import evaluate_documents, filter_by_compression
from reelshift.llm.jobs import judge_compression
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    tokenize,
)
from tests.support import assert_rows, executed_plan, sample_data_dir


def reference_text_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_base64_noise(num_lines):
    """Generate `num_lines` lines of base64-encoded random bytes as synthetic test data."""
    return base64.encodebytes(random.Random(0).randbytes(57 * num_lines)).decode()


def generate_log_lines(num_lines):
    return "\n".join(
        f"request {n} finished with the status ok" for n in range(num_lines)
    )


def test_metrics_match_reference_on_edge_cases(spark):
    repeated_passage = generate_prose(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9, 19, 20)),
        "x\nx\n \n \nx\r\nx\n\n#*$%&|<> <é>",
        f"{repeated_passage} é {generate_prose(2, 68)} ü {repeated_passage}",
        f"{repeated_passage} é {generate_prose(2, 67)} ü {repeated_passage}",
        generate_prose(3, 500_000),
        generate_prose(4, 30),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, None)]
    result_df = evaluate_documents(make_documents_df(spark, rows))
    assert_rows(
        result_df.select(result_df.columns[:7]),
        [(n, *reference_text_metrics(text)) for n, text in rows],
    )
    assert executed_plan(result_df).count("ArrowEvalPython") == 1


def test_each_rule_rejects_matching_text_and_prose_of_any_length_passes(spark):
    reason_by_text = {
        None: "too_few_words",
        generate_prose(0, 30) * 3: "repeated_words",
        generate_log_lines(200): "repetitive",
        generate_base64_noise(40): "incompressible",
        generate_log_lines(150) + generate_base64_noise(80): "odd_chunks",
        **{
            generate_prose(length, length): None
            for length in (20, 50, 200, 1000, 50_000)
        },
    }
    docs_df = make_documents_df(spark, enumerate(reason_by_text))
    expected = [
        (n, reason is None, reason) for n, reason in enumerate(reason_by_text.values())
    ]
    assert_rows(
        evaluate_documents(docs_df).select("doc_id", "kept", "reason"), expected
    )
    assert_rows(filter_by_compression(docs_df), docs_df.filter("doc_id >= 5"))


def test_high_quality_sample_documents_pass_compression_thresholds(spark):
    results = judge_compression(spark, sample_data_dir("sf0.01")).collect()
    results_by_id = {row.doc_id: row for row in results}
    for row in read_sample_rows("documents"):
        assert results_by_id[row["doc_id"]][1:7] == reference_text_metrics(row["text"])
    high_quality_rows = [
        results_by_id[row["doc_id"]]
        for row in read_sample_rows("labels")
        if row["quality"]
    ]
    assert all(row.kept != row.base_failed for row in high_quality_rows)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents_df(spark, [])).collect() == []
