"""Test that streaming matches batch results regardless of micro-batch boundaries, crashes and restarts."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from laytime.models.forest import Forest
from laytime.streaming.runner import BatchTable
from tests.awkward import make_edge_case_tables
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="module")
def tables():
    return make_edge_case_tables(seed=5)


@pytest.fixture(scope="module")
def whole_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), **tables)


class FileStreamFeed:
    """Simulate a file stream source by writing one table incrementally as four Parquet files."""

    def __init__(self, data_dir, tables, name, rows):
        self.data_dir = str(data_dir)
        self.name = name
        self.rows = rows
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(
            make_arrow_table("shipments", tables["shipments"]),
            data_dir / "shipments.parquet",
        )

    def deliver(self, *parts):
        for part in parts:
            rows = self.rows[
                part * len(self.rows) // 4 : (part + 1) * len(self.rows) // 4
            ]
            path = f"{self.data_dir}/{self.name}.parquet/{part}.parquet"
            pq.write_table(make_arrow_table(self.name, rows), path)
            os.utime(path, (1e9 + part, 1e9 + part))


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output_dir, "checkpoint/commits")
    for path in commits_dir.glob(
        f"*{max(int(path.name) for path in commits_dir.glob('[0-9]*'))}*"
    ):
        path.unlink()


def run_with_restart(spark, job, feed, output_dir, **options):
    feed.deliver(0, 1)
    job(spark, feed.data_dir, output_dir, files_per_batch=1, **options)
    delete_last_commit(output_dir)
    feed.deliver(2, 3)
    return job(spark, feed.data_dir, output_dir, **options).toArrow()


def test_batch_table_is_idempotent_and_deletes_only_its_own_runs(spark, tmp_path):
    def open_table():
        return BatchTable(
            spark,
            str(tmp_path),
            "id bigint",
            lambda df: df.selectExpr("sum(id) AS id"),
            fan_in=2,
        )

    assert open_table().read().isEmpty()
    for table, batch_ids in (
        (open_table(), (0, 1)),
        (open_table(), (1, 2, 3, 3, 4, 5, 6, 7, 7, 8, 9, 10)),
    ):
        for batch_id in batch_ids:
            table.add(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
            assert table.read().first().id == int("1" * (batch_id + 1))
    assert sorted(int(path.name) for path in (tmp_path / "runs").iterdir()) == [
        0,
        1,
        7,
        8,
        9,
        10,
    ]
