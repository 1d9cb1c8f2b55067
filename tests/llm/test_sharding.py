import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from creditloom.llm import queries
from creditloom.llm.corpus import read_table
from creditloom.llm.sharding import assign_shards, write_shards
from creditloom.session import create_small_df
from tests.llm.support import with_conflicting_columns

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_points_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "doc_id bigint, bytes bigint, x double, y double, kind string"
        )
    )


def group_by_shard(rows) -> dict[int, list]:
    """Group rows by shard, asserting that each shard's slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_match_recursive_kd_tree_split(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.randint(1, 99), rng.random(), 1000 * rng.random() ** 3, None)
        for doc_id in range(700)
    ]

    def compute_extent(points: list, axis: int) -> float:
        return max(row[axis] for row in points) - min(row[axis] for row in points)

    def split_recursively(points: list, num_shards: int) -> list[set]:
        if num_shards == 1:
            return [{row[0] for row in points}]
        axis = max(
            (2, 3),
            key=lambda axis: compute_extent(points, axis) / compute_extent(rows, axis),
        )
        points, left_target_bytes = (
            sorted(points, key=lambda row: row[axis]),
            sum(row[1] for row in points) * (num_shards // 2) / num_shards,
        )
        split_index = min(
            range(len(points), 0, -1),
            key=lambda i: abs(sum(row[1] for row in points[:i]) - left_target_bytes),
        )
        return split_recursively(
            points[:split_index], num_shards // 2
        ) + split_recursively(points[split_index:], num_shards - num_shards // 2)

    target_bytes = sum(row[1] for row in rows) // 7 + 1
    shards = group_by_shard(
        assign_shards(
            make_points_df(spark, rows),
            "bytes",
            ["x", "y"],
            "doc_id",
            target_bytes=target_bytes,
        ).collect()
    )
    assert [
        {row.doc_id for row in shards[shard]} for shard in sorted(shards)
    ] == split_recursively(rows, 7)


def test_colocates_small_groups_and_splits_skewed_group(spark, tmp_path):
    small_group_rows = [
        (doc_id, 10, float(doc_id % 7), None, f"group {doc_id % 100}")
        for doc_id in range(400)
    ]
    skewed_group_rows = [(None, 10, 3.0, None, None)] * 400
    edge_case_rows = [
        (1, None, float("nan"), None, "odd"),
        (1, -5, float("inf"), None, "odder"),
    ]
    assigned_df = assign_shards(
        make_points_df(spark, small_group_rows + skewed_group_rows + edge_case_rows),
        "bytes",
        ["x", "y", "kind"],
        "kind",
        shards=4,
    )
    shards = group_by_shard(assigned_df.collect())
    assert sum(map(len, shards.values())) == 802 and all(
        abs(len(shards[shard]) - 200) <= 6 for shard in range(4)
    )
    assert (
        len(
            {
                (row.kind, row.shard)
                for shard_rows in shards.values()
                for row in shard_rows
                if row.kind
            }
        )
        == 102
    )

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard, shard_rows in shards.items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(len(shard_rows)))


@pytest.mark.parametrize("size", [0, 1])
def test_fewer_rows_than_shards(spark, size):
    assigned_rows = assign_shards(
        make_points_df(spark, [(1, 5, 0.0, 0.0, "a")] * size),
        "bytes",
        ["x"],
        "kind",
        shards=3,
    ).collect()
    assert [(row.shard in range(3), row.slot) for row in assigned_rows] == [
        (True, 0)
    ] * size


def test_requires_shard_count_or_target_bytes(spark):
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        assign_shards(make_points_df(spark, []), "bytes", ["x"], "kind")


def test_query_balances_bytes_across_shards(spark, dirty_data):
    docs_df = read_table(spark, dirty_data, "documents")
    assigned_rows = (
        queries.document_shards(spark, dirty_data).join(docs_df, "doc_id").collect()
    )
    assert all(row.size == len((row.text or "").encode()) + 8 for row in assigned_rows)
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(assigned_rows).values()
    ]
    assert len(shard_sizes) == 24 and max(
        abs(size - sum(shard_sizes) / 24) for size in shard_sizes
    ) <= max(row.size for row in assigned_rows)
