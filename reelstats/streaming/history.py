"""What the stored insights said after each micro-batch of a change stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.insights import INSIGHT_NAMES, insight_rows
from reelstats.sources.store import SnapshotStore
from reelstats.streaming.change_stream import stream_key


def insights_by_batch(store: SnapshotStore, checkpoint: str) -> DataFrame:
    """All six insights as committed after each batch, with the batch's number.

    Every commit keeps its tables, so they are read as they were; commits of
    other writers between two batches are left out.
    """
    key = stream_key(store.spark, checkpoint)
    parts, last = [], None
    for manifest in store.manifests():
        batch = store.mark(key, manifest)
        if batch != last:
            found = {name: store.read(name, manifest=manifest) for name in INSIGHT_NAMES}
            parts.append(insight_rows(found).withColumn("batch_id", F.lit(batch).cast("long")))
            last = batch
    if not parts:
        raise LookupError("the stream has not committed a batch yet")
    return reduce(DataFrame.unionByName, parts)
