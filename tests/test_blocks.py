"""Test that block packing is lossless, keeps each user in one block and supports tree aggregation."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank import limits
from reelrank.operators.scale.blocks import tree_sum, pack, unpack
from tests.support import collect_sorted_rows, spark_settings


@pytest.fixture
def cells(spark):
    """Return 120,000 skewed cells (a third belong to one user) with user IDs that exceed 32 bits."""
    return spark.range(120_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 7 + 10000000000) AS user_id",
        "id - 5 AS movie_id",
        "id AS n",
        "id / 4 AS total",
    )


def test_pack_round_trips_and_keeps_each_user_in_one_block(cells):
    blocks = list(unpack(pack(cells, ["n", "total"], tasks=2).toArrow().to_batches()))

    unpacked = [
        cell
        for block in blocks
        for cell in zip(
            block.user_ids[block.users], block.movie_ids[block.movies], *block.values
        )
    ]
    user_ids = np.concatenate([block.user_ids for block in blocks])
    assert len(blocks) > 2
    assert sorted(unpacked) == collect_sorted_rows(cells)
    assert len(user_ids) == len(set(user_ids))


@pytest.mark.parametrize("limit", [10**6, 16], ids=["at once", "in two levels"])
def test_tree_sum_includes_every_cell(spark, cells, limit):
    blocks = pack(cells, ["n", "total"], tasks=40)

    with spark_settings(spark, {limits.BROADCAST_BYTES.key: limit}):
        sums = tree_sum(
            blocks,
            40,
            lambda partition: sum(
                (block.values.sum(axis=1) for block in partition), np.zeros(2)
            ),
            size=16,
        )

    assert list(sums) == list(cells.groupBy().sum("n", "total").first())


def test_pack_streams_blocks_without_buffering_the_partition(cells, monkeypatch):
    map_in_arrow = type(cells).mapInArrow

    def map_in_arrow_with_row_counts(df, func, _):
        def count_rows_read(batches):
            batch_sizes = []
            for _ in func(
                batch_sizes.append(batch.num_rows) or batch for batch in batches
            ):
                yield pa.record_batch({"read": [sum(batch_sizes)]})
                batch_sizes.clear()

        return map_in_arrow(df, count_rows_read, "read bigint")

    monkeypatch.setattr(type(cells), "mapInArrow", map_in_arrow_with_row_counts)
    rows_read_per_block = [
        row.read for row in pack(cells.filter("user_id > 0"), ["n"], tasks=1).collect()
    ]

    assert sum(rows_read_per_block) == 80_000 and max(rows_read_per_block) <= 40_000
