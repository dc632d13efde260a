"""Keeping a current-state line table from the stream of line changes.

For each line id the winning change has the latest ``updated_at``, then the
latest arrival, then the largest message id; arrival order alone decides
nothing, so a correction that arrives before the message it corrects still
wins. Deleted lines stay in the state as tombstones carrying their version,
so an older upsert arriving after the delete cannot bring the line back.

The state is a snapshot plus the change batches that arrived since it. Each
merge publishes a new version (see ``tillroll.sources.publish``) that adds
the batch's changes as one more delta, so a micro-batch costs what its own
changes cost; every ``compact_every`` batches the snapshot and the deltas are
folded into a new snapshot. Readers take the winner per line id over the
snapshot and the deltas. Picking the winner is an aggregation with a partial
step inside each task, so a line corrected many times is reduced before the
shuffle; Spark plans the maximum of a struct as a sort-based aggregate, which
spills to disk rather than failing on a large state. Merging the same changes
twice gives the same state, so a batch replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.publish import Run, batch_run_id, latest_manifest
from tillroll.streaming.feed import LINE_SCHEMA

VERSION = ("updated_at", "arrived_at", "msg_id")
FIELDS = (
    "row_id", "op", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "segment", "region", "category", "product_id", "sales", "discount",
)
STATE_COLUMNS = (*FIELDS, *VERSION)
CURRENT_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "segment",
    "region", "category", "product_id", "sales", "discount", "updated_at",
)
STATE_SCHEMA = T.StructType([LINE_SCHEMA[c] for c in STATE_COLUMNS])


def newest_per_line(changes: DataFrame) -> DataFrame:
    """One row per line id: the change with the highest version."""
    rest = [c for c in STATE_COLUMNS if c not in VERSION and c != "row_id"]
    best = F.max(F.struct(*[F.col(c) for c in VERSION], *[F.col(c) for c in rest])).alias("w")
    return changes.groupBy("row_id").agg(best).select("row_id", *[F.col(f"w.{c}").alias(c) for c in VERSION + tuple(rest)]) \
        .select(*STATE_COLUMNS)


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """New state from the stored state (tombstones included) and new changes."""
    incoming = changes.select(*STATE_COLUMNS)
    rows = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    return newest_per_line(rows)


def current_lines(state: DataFrame) -> DataFrame:
    """Lines whose newest change is an upsert."""
    return state.filter(F.col("op") == "upsert").select(*CURRENT_COLUMNS)


SNAPSHOT = "state"
DELTA = "delta-"


def _parts(spark: SparkSession, root: str) -> dict[str, str]:
    manifest = latest_manifest(spark, root)
    return dict(manifest["tables"]) if manifest else {}


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed state (tombstones included), or None before the
    first merge: the snapshot with the deltas since it folded in."""
    parts = _parts(spark, root)
    if not parts:
        return None
    frames = [spark.read.schema(STATE_SCHEMA).parquet(p) for _, p in sorted(parts.items())]
    if len(frames) == 1 and SNAPSHOT in parts:
        return frames[0]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return newest_per_line(rows)


def apply_changes(spark: SparkSession, changes: DataFrame, root: str, run_id: str | None = None,
                  compact_every: int = 8) -> None:
    """Add a batch of changes to the state under ``root`` as a new version.

    The batch is reduced to its newest change per line and written as a
    delta; when ``compact_every`` deltas would be reached, the snapshot, the
    deltas and the batch are folded into a new snapshot instead.
    """
    parts = _parts(spark, root)
    run = Run(spark, root, run_id)
    deltas = [k for k in parts if k.startswith(DELTA)]
    if len(deltas) + 1 >= compact_every:
        run.write(SNAPSHOT, merge_changes(read_state(spark, root), changes))
    else:
        run.tables.update(parts)
        run.write(f"{DELTA}{run.run_id}", newest_per_line(changes.select(*STATE_COLUMNS)))
    run.commit()


def start_upsert_stream(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                        compact_every: int = 8) -> StreamingQuery:
    """Merge each micro-batch of a stream of line changes into the state.

    A batch's version is named after the query and its batch id, so a batch replayed after a
    stop reuses the tables it already wrote.
    """
    spark = lines.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        apply_changes(spark, batch, root, run_id=batch_run_id(spark, checkpoint, batch_id), compact_every=compact_every)

    writer = lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
