"""Match incoming postings with replies from the language service.

A stream-stream join would silently drop postings that arrive behind the watermark. Instead, pending
postings and unmatched replies are stored in a state table that each micro-batch is joined with.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake import schemas
from hirelake.runtime import run_in_parallel, materialize, union_all
from hirelake.sources import filesystem
from hirelake.sources.store import DraftVersion, TableStore
from hirelake.streaming.batches import apply_batches

REPLY_WINDOW = timedelta(hours=1)
WATERMARK_DELAY = timedelta(minutes=10)
RETENTION = timedelta(days=30)

MATCHED_TABLE = "matched_postings"
WAITING_TABLE = "waiting"
POSTING_CLOCK = "posting_clock"
REPLY_CLOCK = "reply_clock"
LAGGING = "lagging_postings"
REPLY_COLUMNS = ("replied_at", "sentiment", "error_code")
MIN_TIMESTAMP_MICROS = -(2**62)

MATCHED_SCHEMA = schemas.make_schema(
    ingest_seq=schemas.BIGINT,
    job_id=schemas.BIGINT,
    answered=schemas.BOOLEAN,
    replied_at=schemas.TIMESTAMP_NTZ,
    sentiment=schemas.TEXT,
    error_code=schemas.TEXT,
)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _to_events(
    stream: DataFrame, kind: str, time_column: str, *columns: str
) -> DataFrame:
    event_time = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {time_column}) AS moment"
    return stream.selectExpr(f"'{kind}' AS kind", event_time, *columns)


class ReplyMatcher:
    """Emit each posting once, either with its reply or unmatched after its reply window expires.

    The watermark is the latest reply event time minus ``watermark_delay``, which allows for
    out-of-order replies. If the reply stream goes idle, the last postings stay pending until
    `advance_clock` advances the watermark.

    Postings are emitted however late they arrive, and `lagging_postings` counts those later than
    ``watermark_delay``. A posting that is at most ``retention`` late is still matched to its reply.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        window: timedelta = REPLY_WINDOW,
        watermark_delay: timedelta = WATERMARK_DELAY,
        retention: timedelta = RETENTION,
    ):
        self.store = TableStore(spark, store_path)
        self.window = window
        self.disorder = watermark_delay
        self.retention = retention
        self._ticks = self.store.path("_clock")

    def start(
        self,
        postings: DataFrame,
        replies: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, using ``received_at`` and ``replied_at`` as event times."""
        filesystem.make_folder(self.store.spark, self._ticks)
        ticks = postings.sparkSession.readStream.schema("tick timestamp_ntz").parquet(
            self._ticks
        )
        streams = [
            _to_events(postings, "posting", "received_at", "ingest_seq", "job_id"),
            _to_events(replies, "reply", "replied_at", "ingest_seq", *REPLY_COLUMNS),
            _to_events(ticks, "tick", "tick"),
        ]
        events = union_all(streams, fill_missing=True)
        return apply_batches(
            events, self.store, MATCHED_TABLE, self._match, trigger_interval
        )

    def advance_clock(self, now: datetime) -> None:
        """Write a heartbeat signalling that all replies up to ``now`` have been delivered."""
        tick = (
            F.lit((now + self.disorder).isoformat())
            .cast(schemas.TIMESTAMP_NTZ)
            .alias("tick")
        )
        heartbeat = self.store.spark.range(1, numPartitions=1).select(tick)
        heartbeat.write.mode("append").parquet(self._ticks)

    def matched(self) -> DataFrame:
        """Return the postings emitted so far, with or without a reply."""
        return self.store.latest().read(MATCHED_TABLE, or_empty=MATCHED_SCHEMA)

    def lagging_postings(self) -> int:
        """Return how many postings lagged an earlier batch by more than the watermark delay."""
        return self.store.latest().marks.get(LAGGING, 0)

    def _match(self, draft: DraftVersion, batch: DataFrame) -> None:
        batch = materialize(batch)
        self._move_clocks(draft.marks, batch)
        events = batch.unionByName(draft.read(WAITING_TABLE, or_empty=batch.schema))
        postings, replies = (
            events.where(F.col("kind") == kind).select(
                "ingest_seq", F.struct("*").alias(kind)
            )
            for kind in ("posting", "reply")
        )
        posting_time = F.col("posting.moment")
        reply_time = F.col("reply.moment")
        is_answered = (
            (reply_time - posting_time)
            .between(0, _to_micros(self.window))
            .eqNullSafe(True)
        )
        is_expired = posting_time < draft.marks[REPLY_CLOCK] - _to_micros(
            self.window + self.disorder
        )
        within_retention = reply_time >= draft.marks[POSTING_CLOCK] - _to_micros(
            self.retention
        )

        joined = postings.join(
            replies.dropDuplicates(["ingest_seq"]), "ingest_seq", "full"
        )
        joined = materialize(joined)
        output = joined.where(is_answered | is_expired).select(
            "ingest_seq",
            "posting.job_id",
            is_answered.alias("answered"),
            *(
                F.when(is_answered, F.col("reply")[name]).alias(name)
                for name in REPLY_COLUMNS
            ),
        )
        is_pending = F.when(posting_time.isNull(), within_retention).otherwise(
            ~is_answered & ~is_expired
        )
        pending = joined.where(is_pending).select(
            F.inline(F.array(F.coalesce("posting", "reply")))
        )
        run_in_parallel(
            draft.spark,
            [
                lambda: draft.append(MATCHED_TABLE, output),
                lambda: draft.replace(WAITING_TABLE, pending),
            ],
        )

    def _move_clocks(self, marks: dict[str, int], batch: DataFrame) -> None:
        event_time = F.col("moment")
        is_posting = F.col("kind") == "posting"
        is_late = event_time < marks.get(
            POSTING_CLOCK, MIN_TIMESTAMP_MICROS
        ) - _to_micros(self.disorder)
        late_count, *max_event_times = batch.agg(
            F.count_if(is_posting & is_late),
            F.max(F.when(is_posting, event_time)),
            F.max(F.when(~is_posting, event_time)),
        ).first()
        marks[LAGGING] = marks.get(LAGGING, 0) + late_count
        for clock_key, batch_max in zip((POSTING_CLOCK, REPLY_CLOCK), max_event_times):
            previous_max = marks.get(clock_key, MIN_TIMESTAMP_MICROS)
            marks[clock_key] = (
                previous_max if batch_max is None else max(previous_max, batch_max)
            )
