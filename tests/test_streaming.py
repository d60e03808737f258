"""Streaming ingest equals batch ingest whatever the arrival order, and replays change nothing."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from sourcemill.operators import members
from sourcemill.plans.ingest_jobs import RUN_TIME
from sourcemill.streaming import incremental, snapshots


def split_pages(spark, folder: str, out: str, parts: int, seed: int) -> None:
    pages = spark.read.parquet(f"{folder}/dir_pages.parquet").withColumn("_r", F.rand(seed))
    pages.repartition(parts, "_r").drop("_r").write.parquet(out)


def test_member_stream_equals_batch(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    split_pages(spark, folder, f"{scratch_dir}/in", parts=3, seed=11)
    streamed = incremental.incremental_member_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", RUN_TIME)
    table, _ = members.upsert_members(None, members.extract_members(spark.read.parquet(f"{folder}/dir_pages.parquet")).cards, RUN_TIME)
    want = sorted(map(tuple, table.select(*incremental.MEMBER_OUTPUT).collect()))
    assert sorted(map(tuple, streamed.select(*incremental.MEMBER_OUTPUT).collect())) == want


def test_a_table_left_empty_is_the_result(spark, data_dir, scratch_dir):
    """A last batch whose pages take every row away leaves an empty table, not the one before."""
    member_pages = spark.read.parquet(f"{data_dir}/sf0.001/dir_pages.parquet").filter("kind = 'member_list'")
    state = f"{scratch_dir}/state"
    incremental.member_batch(spark, member_pages, state, 0, RUN_TIME)
    assert incremental.table_before(spark, state, 1).count() > 0
    bare = member_pages.withColumn("html", F.lit("<html><body>No members</body></html>")).withColumn("fetched_at", F.expr("fetched_at + INTERVAL 1 DAY"))
    incremental.member_batch(spark, bare, state, 1, RUN_TIME)
    assert incremental.table_before(spark, state, 2).count() == 0


def test_an_unreadable_snapshot_fails_the_batch(spark, data_dir, scratch_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/dir_pages.parquet")
    state = f"{scratch_dir}/state"
    incremental.listing_batch(spark, pages, state, 0, RUN_TIME)
    for part in pathlib.Path(state, "snapshots", "0").rglob("*part-*"):
        part.write_bytes(b"made up for the test: not a table")
    with pytest.raises(Exception):
        incremental.listing_batch(spark, pages, state, 1, RUN_TIME)


def by_key(table, *keys):
    return {tuple(row[k] for k in keys): row for row in table.collect()}


def test_ids_and_statuses_survive_batches_and_replays(spark, data_dir, scratch_dir):
    """Whatever the order of the batches, a row that stays keeps its id, and its status if someone has set one."""
    pages = spark.read.parquet(f"{data_dir}/sf0.001/dir_pages.parquet").withColumn("_part", F.pmod(F.xxhash64("path"), F.lit(2))).checkpoint()
    for batch, keys in ((incremental.listing_batch, ("profile_id", "source_category_id")), (incremental.member_batch, ("registration_no",))):
        state, before = f"{scratch_dir}/{batch.__name__}", {}
        for number in (0, 1, 1):  # the last one is replayed
            batch(spark, pages.filter(F.col("_part") == number).drop("_part"), state, number, RUN_TIME)
            after = by_key(incremental.table_before(spark, state, number + 1), *keys)
            assert len({row.id for row in after.values()}) == len(after)
            assert all(after[key].id == row.id for key, row in before.items() if key in after)
            before = after
        assert len(before) > 10


def test_a_batch_writes_only_the_buckets_it_changes(spark, scratch_dir):
    """Rows made up for the test."""

    def write(version, rows, scope=None):
        rows = spark.createDataFrame(rows, "key string, part string, value long")
        scope = None if scope is None else spark.createDataFrame([(x,) for x in scope], "part string")
        snapshots.write_version(scratch_dir, version, rows, ["key", "part"], "part", RUN_TIME, scope, buckets=16)
        return by_key(incremental.table_before(spark, scratch_dir, version + 1), "key")

    rows = [(f"k{i}", f"p{i % 20}", i) for i in range(100)]
    first = write(0, rows)
    assert sorted(row.id for row in first.values()) == list(range(1, 101)) and {r.enrichment_status for r in first.values()} == {"pending"}
    changed = [(k, p, -v if k == "k7" else v) for k, p, v in rows if k != "k8"] + [("new", "p7", None)]
    second = write(1, changed)
    assert second[("k7",)].value == -7 and ("k8",) not in second and second[("new",)].id == 101
    assert all(second[key] == row for key, row in first.items() if key not in {("k7",), ("k8",)})
    assert len(list(pathlib.Path(scratch_dir, "snapshots", "1").glob("bucket=*"))) <= 2
    third = write(2, [("k9", "p9", 0)], scope=["p9"])  # the other rows of this part go
    assert third[("k9",)].id == first[("k9",)].id and len(third) == 100 - 4
    assert write(3, [], scope=[f"p{i}" for i in range(20)]) == {}
    assert write(4, rows[:1])[("k0",)].id == 102  # ids are not used again


def test_no_pages_give_an_empty_table(spark, data_dir, scratch_dir):
    spark.read.parquet(f"{data_dir}/sf0.001/dir_pages.parquet").limit(0).write.parquet(f"{scratch_dir}/in")
    for ingest in (incremental.incremental_listing_ingest, incremental.incremental_member_ingest):
        assert ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/{ingest.__name__}", RUN_TIME).count() == 0


def test_members_of_many_files_take_few_batches(spark, data_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(incremental, "BATCHES", 2)
    split_pages(spark, f"{data_dir}/sf0.001", f"{scratch_dir}/in", parts=5, seed=4)
    streamed = incremental.incremental_member_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", RUN_TIME)
    run = members.extract_members(spark.read.parquet(f"{data_dir}/sf0.001/dir_pages.parquet"))
    assert {r.registration_no for r in streamed.collect()} == {r.registration_no for r in run.cards.collect()}
    assert len(list(pathlib.Path(scratch_dir, "state", "manifests").glob("[0-9]*"))) == 2
