"""Streaming jobs end equal to their batch counterparts, across restarts."""

import glob
import os

from pyspark.sql import functions as F

from callboard import schemas
from callboard.operators import cleaning
from callboard.operators.metrics import data_integrity
from callboard.plans.queries import enriched
from callboard.sources import storage
from callboard.sources.tables import read_table
from callboard.streaming import  monitors
from tests.helpers import assert_same_rows, data_dir, duckdb_over, spark_rows, sql_rows

LATENCY_SQL = """
SELECT team, count(*), avg(epoch_us(published_at) - epoch_us(end_time)) / 1e6,
       max(epoch_us(published_at) - epoch_us(end_time)) / 1e6,
       avg(epoch_us(published_at) - epoch_us(ingested_at)) / 1e6,
       max(epoch_us(published_at) - epoch_us(ingested_at)) / 1e6
FROM (SELECT DISTINCT * FROM publish_log WHERE published_at IS NOT NULL) GROUP BY team"""


def _split(df, n):
    col = F.abs(F.xxhash64("interaction_id")) % n
    return [df.where(col == i) for i in range(n)]


def _source(spark, scratch, parts):
    path = os.path.join(scratch, "enriched")
    for part in parts:
        storage.write_partitioned(part, path, "team", sort_by="agent_id", mode="append")
    return path


def test_latency_monitor_counts_replays_once(spark, scratch):
    log = read_table(spark, data_dir("odd"), "publish_log")
    folder = os.path.join(scratch, "log")
    for i, part in enumerate(_split(log, 3) + [log.limit(50)]):
        part.write.mode("overwrite").parquet(f"{folder}/part{i}")
    q = monitors.start_latency_monitor(spark, f"{folder}/*", f"{scratch}/store", f"{scratch}/out", f"{scratch}/ck",
                                       available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    assert not any(p["stateOperators"] for p in q.recentProgress)
    expected = sql_rows(duckdb_over(data_dir("odd")), LATENCY_SQL)
    assert_same_rows(spark_rows(monitors.read_latency(spark, f"{scratch}/out")), expected)
    assert_same_rows(spark_rows(spark.table("latency_monitor")), expected)


def test_integrity_monitor_equals_batch(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "interactions")
    roster = cleaning.clean_agents(read_table(spark, data_dir("sf0.001"), "agents"))
    folder = os.path.join(scratch, "raw")
    for i, part in enumerate(_split(raw, 3)):
        part.write.mode("overwrite").parquet(f"{folder}/part{i}")
    q = monitors.start_integrity_monitor(spark, f"{folder}/*", roster, f"{scratch}/store",
                                         f"{scratch}/result", f"{scratch}/ck",
                                         available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    assert_same_rows(spark_rows(monitors.read_integrity(spark, f"{scratch}/result")),
                     spark_rows(data_integrity(raw, roster)))


def test_integrity_monitor_keeps_few_files(spark, scratch):
    # Made-up rows: each of 8 files has rows of all 5 landing batches.
    columns = {f.name: F.lit(None).cast(f.dataType) for f in schemas.INTERACTIONS_SCHEMA.fields}
    columns |= {"interaction_id": F.format_string("IX-%012d", "id"), "batch_id": F.col("id") % 5,
                "ingested_at": F.timestamp_seconds(F.col("id"))}
    rows = spark.range(4000).select(*[c.alias(name) for name, c in columns.items()])
    rows.repartition(8).write.parquet(f"{scratch}/raw")
    roster = spark.createDataFrame([], schemas.AGENTS_SCHEMA)
    monitors.start_integrity_monitor(spark, f"{scratch}/raw", roster, f"{scratch}/store", f"{scratch}/result",
                                     f"{scratch}/ck", available_now=True).awaitTermination()
    assert len(glob.glob(f"{scratch}/store/batch_id=*/epoch=0/*.parquet")) == 5
    assert len(glob.glob(f"{scratch}/result/**/*.parquet", recursive=True)) == 1
    found = monitors.read_integrity(spark, f"{scratch}/result").select("batch_id", "raw_rows").collect()
    assert sorted(map(tuple, found)) == [(b, 800) for b in range(5)]


def test_latency_monitor_keeps_few_files(spark, scratch):
    # Made-up log: each of 8 files has rows of all 5 landing batches.
    columns = {f.name: F.lit(None).cast(f.dataType) for f in schemas.PUBLISH_LOG_SCHEMA.fields}
    columns |= {"interaction_id": F.format_string("IX-%012d", "id"), "batch_id": F.col("id") % 5,
                "ingested_at": F.timestamp_seconds(F.col("id")), "published_at": F.timestamp_seconds(F.col("id") + 60)}
    rows = spark.range(4000).select(*[c.alias(name) for name, c in columns.items()])
    rows.repartition(8).write.parquet(f"{scratch}/log")
    monitors.start_latency_monitor(spark, f"{scratch}/log", f"{scratch}/store", f"{scratch}/result",
                                   f"{scratch}/ck", available_now=True).awaitTermination()
    assert len(glob.glob(f"{scratch}/store/batch_id=*/epoch=0/*.parquet")) == 5
    found = monitors.read_latency(spark, f"{scratch}/result").select("published_rows", "avg_freshness_s").collect()
    assert [tuple(r) for r in found] == [(4000, 60.0)]


def test_latency_monitor_keeps_several_landing_batches_per_folder(spark, scratch):
    # Made-up log: 60 landing batches; the second file repeats rows of the first and adds others to its last batches.
    columns = {f.name: F.lit(None).cast(f.dataType) for f in schemas.PUBLISH_LOG_SCHEMA.fields}
    columns |= {"interaction_id": F.format_string("IX-%012d", "id"), "batch_id": F.floor(F.col("id") / 10),
                "ingested_at": F.timestamp_seconds(F.col("id")), "published_at": F.timestamp_seconds(F.col("id") + 60)}
    for start, end in ((0, 355), (300, 600)):
        rows = spark.range(start, end).select(*[c.alias(name) for name, c in columns.items()])
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        monitors.start_latency_monitor(spark, f"{scratch}/log", f"{scratch}/store", f"{scratch}/result", f"{scratch}/ck",
                                       available_now=True, batches_per_folder=24).awaitTermination()
    files = glob.glob(f"{scratch}/store/batch_id=*/epoch=*/*.parquet")
    assert sorted(f.split("/")[-3:-1] for f in files) == [
        ["batch_id=0", "epoch=0"], ["batch_id=24", "epoch=0"], ["batch_id=24", "epoch=1"], ["batch_id=48", "epoch=1"]]
    found = monitors.read_latency(spark, f"{scratch}/result").select("published_rows", "avg_freshness_s").collect()
    assert [tuple(r) for r in found] == [(600, 60.0)]
