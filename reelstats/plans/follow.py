"""The whole flow from a source database to stored insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats import schemas
from reelstats.operators.insights import INSIGHT_NAMES, insight_rows
from reelstats.plans import bulk
from reelstats.plans.capture import capture_into_log
from reelstats.sources.store import read_insight
from reelstats.streaming.change_stream import read_change_stream, run_change_stream
from reelstats.streaming.relay import relay_changes


def follow_source(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame],
                  work: str) -> DataFrame:
    """Load one state of the source, then stream in what a later state adds.

    The earlier state is exported and bulk-loaded into an empty store. Rows only in
    the later one are captured into a change log, relayed as messages and merged by
    the change stream. All files lie below ``work``. Returns the stored insights.
    """
    lines_dir, _ = bulk.export_snapshot(before, work, "gzip")
    store = bulk.new_store(spark, f"{work}/store")
    bulk.bulk_ingest(store, spark.read.schema(schemas.LINES).text(lines_dir))
    log = f"{work}/change-log"
    spark.createDataFrame([], schemas.CHANGES).write.parquet(log)
    capture_into_log(spark, log, before, after)
    relay_changes(spark.read.schema(schemas.CHANGES).parquet(log), f"{work}/outbox", f"{work}/relay")
    messages = read_change_stream(spark, f"{work}/outbox")
    run_change_stream(messages, store, f"{work}/checkpoint").awaitTermination()
    return insight_rows({name: read_insight(store, name) for name in INSIGHT_NAMES})
