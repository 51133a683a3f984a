"""Partition sizing and the shared working folder."""

from __future__ import annotations

import pytest

from leito.session import (
    TARGET_PARTITION_BYTES,
    scale_conf,
    scratch_dir,
    shared_dir,
    shuffle_partitions_for,
    size_for_input,
)


def test_shuffle_partitions_follow_input_size():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(10 * TARGET_PARTITION_BYTES) == 10
    assert shuffle_partitions_for(10 * TARGET_PARTITION_BYTES + 1) == 11
    assert shuffle_partitions_for(100 * 1024**4) == 100 * 32768


def test_scale_conf_sizes_scans_and_shuffles_alike():
    conf = scale_conf(1024**4)
    assert conf["spark.sql.shuffle.partitions"] == "32768"
    assert conf["spark.sql.files.maxPartitionBytes"] == conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "32m"


@pytest.mark.parametrize("at_first, expected", [("200", ["8", "40", "40"]), ("12", ["12", "12", "12"])])
def test_a_session_gets_more_partitions_for_a_larger_table(spark, scratch, at_first, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", at_first)
    found = []
    for partitions in (1, 40, 20):
        path = f"{scratch}/{partitions}.parquet"
        with open(path, "wb") as table:
            table.truncate(partitions * TARGET_PARTITION_BYTES)  # takes no room on the disk
        size_for_input(session, path)
        found.append(session.conf.get("spark.sql.shuffle.partitions"))
    assert found == expected


def test_scratch_folders_are_fresh_and_inside_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b
    assert a.startswith(root + "/") and b.startswith(root + "/")
