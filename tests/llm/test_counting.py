"""Tests for sharded corpus-wide counting with multi-stage request routing."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from knotwork.llm import counting
from knotwork.llm.tasks.words import COUNTED, merge_count_requests, build_count_requests


@pytest.mark.parametrize("n_shards", [1, 256, 257, 190_000, 20_000_000])
def test_fan_out_is_bounded_for_any_shard_count(n_shards):
    keys = np.random.default_rng(0).integers(0, 2**64, 500_000, np.uint64)
    max_span, *spans = counting.plan_routing_spans(n_shards)
    sent = build_count_requests(
        0, COUNTED, keys, n_shards, range(0, n_shards, max_span)
    )
    assert (
        len(sent) <= counting.FAN_OUT
        and b"".join(sent["keys"].to_pylist()) == np.sort(keys).tobytes()
    )
    for span in spans:
        received = sent[:1].append_column("relay", [[0]])
        sent = merge_count_requests(received, n_shards, range(0, n_shards, span))
        assert (
            len(sent) <= counting.FAN_OUT
            and b"".join(sent["keys"].to_pylist()) == received["keys"][0].as_py()
        )
    assert [max_span, *spans][-1] == 1
