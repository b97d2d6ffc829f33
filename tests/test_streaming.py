"""Streaming jobs: any arrival order and batching gives the batch result,
restarts resume from saved progress, and replays change nothing."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from erpmeld.jobs.orders import PROCESS_ORDER_SQL
from erpmeld.jobs.streams import CHANGE_STREAM_DAILY_COUNTS_SQL, ORDER_ITEMS_UPSERT_SQL
from erpmeld.streaming.change_counts import ChangeDayCounter
from erpmeld.streaming.item_upsert import ItemUpsert
from erpmeld.streaming.order_product import ORDER_STREAM_TABLES, OrderProductMaintainer, _rows_of_orders
from erpmeld.streaming.tables import overwrite_partitions
from tests.compare import assert_same_rows, duck_connection


def land(source_root: str, table: str, landing: str, parts: int, seed: int, only=None) -> list[str]:
    """Split an extract into ``parts`` files of shuffled rows below ``landing/<table>``."""
    rows = pq.read_table(f"{source_root}/{table}.parquet")
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    folder = os.path.join(landing, table)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for k in range(parts):
        if only is not None and k not in only:
            continue
        chunk = rows.take(order[k::parts])
        path = os.path.join(folder, f"part-{seed}-{k:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_item_upsert_any_batches_and_restart(spark, sf001, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(sf001, "afpo", landing, parts=4, seed=1, only={0, 1})
    ItemUpsert(spark, state).start(os.path.join(landing, "afpo"), max_files_per_trigger=1).awaitTermination()
    # A restart with more files and a replay of rows already merged.
    land(sf001, "afpo", landing, parts=4, seed=1, only={2, 3})
    land(sf001, "afpo", landing, parts=2, seed=2, only={0})
    upsert = ItemUpsert(spark, state)
    upsert.start(os.path.join(landing, "afpo"), max_files_per_trigger=1).awaitTermination()
    assert_same_rows(upsert.current(), duck_connection(sf001), ORDER_ITEMS_UPSERT_SQL)


def test_item_upsert_replayed_batch_is_idempotent(spark, smallest, scratch):
    upsert = ItemUpsert(spark, os.path.join(scratch, "state"))
    afpo = spark.read.parquet(f"{smallest}/afpo.parquet")
    upsert.merge(afpo, 0)
    first = upsert.current().collect()
    upsert.merge(afpo, 0)
    assert sorted(upsert.current().collect()) == sorted(first)


def test_incremental_order_product_equals_batch_build(spark, smallest, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    for i, table in enumerate(ORDER_STREAM_TABLES):
        land(smallest, table, landing, parts=3, seed=10 + i, only={0, 1})
    sources = {t: os.path.join(landing, t) for t in ORDER_STREAM_TABLES}
    OrderProductMaintainer(spark, state, n_buckets=4).start(sources, max_files_per_trigger=1).awaitTermination()
    # Restart: the last third of every table arrives late.
    for i, table in enumerate(ORDER_STREAM_TABLES):
        land(smallest, table, landing, parts=3, seed=10 + i, only={2})
    maintainer = OrderProductMaintainer(spark, state, n_buckets=4)
    maintainer.start(sources, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(maintainer.product(), duck_connection(smallest), PROCESS_ORDER_SQL)


def test_change_day_counts_with_late_repeats(spark, sf001, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(sf001, "cdpos", landing, parts=3, seed=5)
    # The same rows again, arriving later: each still counts once.
    land(sf001, "cdpos", landing, parts=2, seed=6, only={1})
    counter = ChangeDayCounter(spark, state)
    counter.start(os.path.join(landing, "cdpos"), max_files_per_trigger=2).awaitTermination()
    assert_same_rows(counter.counts(), duck_connection(sf001), CHANGE_STREAM_DAILY_COUNTS_SQL)


def test_stop_during_a_write_loses_nothing(spark, smallest, scratch):
    afpo = spark.read.parquet(f"{smallest}/afpo.parquet")
    early, late = afpo.where("AUFNR < '000000000100'"), afpo.where("AUFNR >= '000000000100' or AUFNR is null")
    upsert = ItemUpsert(spark, os.path.join(scratch, "state"))
    upsert.merge(early, 0)
    before = sorted(map(str, upsert.current().collect()))
    # A batch that breaks off after some of its rows, made up for this test.
    broken = late.withColumn("POSNR", F.when(F.rand(1) < 0.01, F.raise_error(F.lit("stopped"))).otherwise(F.col("POSNR")))
    with pytest.raises(Exception, match="stopped"):
        upsert.merge(broken, 1)
    assert sorted(map(str, upsert.current().collect())) == before
    upsert.merge(late, 1)
    assert_same_rows(upsert.current(), duck_connection(smallest), ORDER_ITEMS_UPSERT_SQL)


def test_compaction_changes_nothing_that_readers_see(spark, smallest, scratch):
    afpo = spark.read.parquet(f"{smallest}/afpo.parquet")
    parts = [afpo.where(F.pmod(F.xxhash64("POSNR", "extracted_at"), F.lit(4)) == k) for k in range(4)]
    upsert = ItemUpsert(spark, os.path.join(scratch, "state"))
    upsert.compact()
    for k in range(3):
        upsert.merge(parts[k], k)
    before = sorted(map(str, upsert.current().collect()))
    for _ in range(2):
        upsert.compact()
        assert sorted(map(str, upsert.current().collect())) == before
    # A compaction that stopped before its version was listed, made up for this test.
    parts[0].limit(1).write.parquet(f"{upsert.state_path}_compacted/unfinished")
    upsert.merge(parts[2], 2)  # the last batch may be replayed
    upsert.merge(parts[3], 3)
    assert_same_rows(upsert.current(), duck_connection(smallest), ORDER_ITEMS_UPSERT_SQL)
    listed = spark.read.parquet(f"{upsert.state_path}_versions").select("upto").distinct().collect()
    assert [r.upto for r in listed] == [1]


def test_compacted_changes_and_orders(spark, smallest, scratch):
    cdpos = spark.read.parquet(f"{smallest}/cdpos.parquet")
    counter = ChangeDayCounter(spark, os.path.join(scratch, "changes"))
    for k in range(3):
        counter.merge(cdpos.where(F.length("CHANGENR") + k > 0), k)
    counter.compact()
    assert_same_rows(counter.counts(), duck_connection(smallest), CHANGE_STREAM_DAILY_COUNTS_SQL)

    landing = os.path.join(scratch, "landing")
    for i, table in enumerate(ORDER_STREAM_TABLES):
        land(smallest, table, landing, parts=2, seed=20 + i)
    sources = {t: os.path.join(landing, t) for t in ORDER_STREAM_TABLES}
    maintainer = OrderProductMaintainer(spark, os.path.join(scratch, "orders"), n_buckets=2, files_per_bucket=2)
    maintainer.start(sources, max_files_per_trigger=1).awaitTermination()
    maintainer.compact()
    assert_same_rows(maintainer.product(), duck_connection(smallest), PROCESS_ORDER_SQL)


def test_orders_of_the_newest_batch_are_read_without_a_shuffle(spark, smallest, scratch, capsys):
    maintainer = OrderProductMaintainer(spark, os.path.join(scratch, "orders"), n_buckets=2)
    maintainer.start({t: os.path.join(smallest, f"{t}.parquet*") for t in ORDER_STREAM_TABLES}).awaitTermination()
    maintainer.product().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(maintainer.product(), duck_connection(smallest), PROCESS_ORDER_SQL)


def test_only_rows_of_other_batches_are_compared_with_the_orders(spark, scratch, capsys):
    maintainer = OrderProductMaintainer(spark, os.path.join(scratch, "orders"))
    stored = [(0, "A", "1"), (0, "A", "2"), (0, "A", None), (1, "A", "1"), (1, "A", "1"), (1, "A", None), (1, None, "1")]
    rows = [{"table_name": "aufk", "aufk": {"SOURCE_SYSTEM_ERP": s, "AUFNR": o}, "batch_id": b, "bucket": 0} for b, s, o in stored]
    keys = spark.createDataFrame([("A", "1"), ("A", None)], "SOURCE_SYSTEM_ERP string, AUFNR string")
    found = _rows_of_orders(spark.createDataFrame(rows, maintainer.raw_schema), "aufk", keys, 1)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("LeftSemi") == 1 and plan.index("Union") < plan.index("LeftSemi")
    assert [(r.SOURCE_SYSTEM_ERP, r.AUFNR) for r in found.collect()] == [("A", "1")] * 3


def test_a_large_partition_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    rows = spark.range(0, 200_000, 1, 8).select("id", F.when(F.col("id") < 10, 1).otherwise(0).alias("bucket"))
    try:
        spark.conf.set(size, "64k")
        overwrite_partitions(rows, os.path.join(scratch, "table"), ["bucket"])
    finally:
        spark.conf.set(size, before)
    files = {b: [f for f in os.listdir(os.path.join(scratch, "table", f"bucket={b}")) if f.endswith(".parquet")] for b in (0, 1)}
    assert len(files[0]) > 1 and len(files[1]) == 1
    assert spark.read.parquet(os.path.join(scratch, "table")).distinct().count() == 200_000


def test_the_stream_leaves_the_session_as_it_was(spark, smallest, scratch):
    option = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(option)
    maintainer = OrderProductMaintainer(spark, os.path.join(scratch, "orders"), n_buckets=2)
    maintainer.start({t: os.path.join(smallest, f"{t}.parquet*") for t in ORDER_STREAM_TABLES}).awaitTermination()
    assert spark.conf.get(option) == before
