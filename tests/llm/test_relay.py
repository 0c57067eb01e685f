"""Tests that the multi-hop relay bounds the rows sent per tile without changing results. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa

from shelfrank.llm.relay import Relay
from shelfrank.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.building import EDGE_CASE_TEXTS, collect_sorted, documents, random_words


def test_packs_records_for_a_million_buckets_into_a_thousand_rows(spark):
    relay = Relay.between(
        "shard", "bucket", "shard int, bucket int", n_tiles=10**6, fan_out=4096
    )
    records = pa.table(
        {
            "shard": np.full(10**6, 123_456, np.int32),
            "bucket": np.arange(10**6, dtype=np.int32),
        }
    )
    packed_rows = relay.send(records)
    assert (relay.n_hops, len(packed_rows)) == (2, 1000)
    assert relay.receive(packed_rows).sort_by("bucket").equals(records)


def test_multi_hop_substring_dedup_matches_single_hop(spark):
    rng = random.Random(0)
    docs = documents(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, *(" ".join(random_words(rng, 60, 3)) for _ in range(25))]
        ),
    )
    single_hop, multi_hop = (
        collect_sorted(
            remove_duplicate_substrings(docs, 7, shard_bytes=450, fan_out=fan_out)
        )
        for fan_out in (4096, 3)
    )
    assert (
        single_hop == multi_hop
        and sum(n_removed for _, _, _, n_removed, _ in single_hop) > 100
    )
