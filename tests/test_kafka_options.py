"""Kafka source options built from the offset table (no broker is contacted)."""

import json

import pytest
from pyspark.sql import Row

from edgemeter.sources.kafka import assign_options


def test_assign_reads_exactly_the_stored_partitions_from_their_offsets():
    rows = [
        Row(topic="edge_access", partition_num=1, from_offset=15),
        Row(topic="edge_access", partition_num=0, from_offset=10),
    ]
    opts = assign_options(rows)
    assert json.loads(opts["assign"]) == {"edge_access": [0, 1]}
    assert json.loads(opts["startingOffsets"]) == {"edge_access": {"0": 10, "1": 15}}
    assert opts["failOnDataLoss"] == "true"


def test_no_offsets_is_an_error():
    with pytest.raises(ValueError):
        assign_options([])
