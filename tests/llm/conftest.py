from functools import partial

import pytest
from pyspark import cloudpickle

from reelshift.llm import blocks, exchange, segment_search


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    """Fail if a task could not be unpickled on an executor without this library installed."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def check_and_reduce(pickler, value):
        module = str(getattr(value, "__module__", ""))
        assert module.startswith("reelshift.llm") or not module.startswith(
            "reelshift"
        ), value
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", check_and_reduce)


@pytest.fixture
def tight_relays(monkeypatch):
    """Force a multi-hop shuffle above 8 blocks, and fail any task that merges more than 6 origins.

    A fan-in of 6 is enough for 36 blocks. Returns a list that records one entry per hop.
    """
    original_rebundler, hops = exchange._rebundler, []

    def make_checked_rebundler(span):
        rebundle = original_rebundler(span)
        hops.append(span)

        def check_and_rebundle(key, bundles):
            if len(bundles) > 6:
                raise MemoryError(
                    f"one task holds the bundles of {len(bundles)} origins"
                )
            return rebundle(key, bundles)

        return check_and_rebundle

    monkeypatch.setattr(exchange, "_rebundler", make_checked_rebundler)
    for module in blocks, segment_search:
        monkeypatch.setattr(module, "Exchange", partial(exchange.Exchange, fan_out=8))
    return hops
