from reelshift.llm.__main__ import parse_arguments, run
from tests.support import sample_data_dir


def test_command_forwards_options_and_writes_output(spark, tmp_path):
    output_path = str(tmp_path / "neighbours")
    options = ["--k", "2", "--query-every", "100", "--relaxation", "1"]
    arguments = parse_arguments(
        ["find_neighbours", sample_data_dir("sf0.001"), output_path, *options]
    )
    run(spark, **vars(arguments))
    actual = {
        (row.query_id % 100, row.rank)
        for row in spark.read.parquet(output_path).collect()
    }
    assert actual == {(0, 1), (0, 2)}


def test_block_and_allow_rules_are_parsed_as_lists():
    arguments = parse_arguments(
        ["filter_urls", "in", "out", "--block", "a/", "b/", "--allow"]
    )
    assert (arguments.block, arguments.allow) == (["a/", "b/"], [])
