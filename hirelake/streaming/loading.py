"""Streaming jobs that load the warehouse incrementally and emit previously unseen jobs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.enrichment.analysis import DESCRIPTION_COLUMN, Analysers, analyse
from hirelake.operators.validation import (
    ANALYSIS_COLUMNS,
    filter_accepted_postings,
    extract_analyses,
    validate_with_replies,
    count_verdicts,
)
from hirelake.plans.load import DEFAULT_LOAD_OPTIONS, LoadOptions, merge_batch
from hirelake.runtime import (
    COMPACT_CODEC,
    materialize_compressed,
    new_scratch_path,
    union_all,
    write_table,
)
from hirelake.sources.store import DraftVersion, TableStore
from hirelake.streaming.batches import apply_batches

log = logging.getLogger(__name__)

UNSEEN_JOBS = "unseen_jobs"
KNOWN_JOBS = "known_jobs"


def load_continuously(
    postings: DataFrame,
    store: TableStore,
    analysers: Analysers | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the warehouse, running text analysis if ``analysers`` is set.

    Batches must arrive in ``ingest_seq`` order, since later batches always overwrite earlier ones.
    """

    def process_batch(draft: DraftVersion, batch: DataFrame) -> None:
        validated_df = _stage_batch(
            validate_with_replies(batch, None, options.score_mode), store
        )
        analyses = None
        if analysers is not None:
            analysed_df = analyse(
                filter_accepted_postings(validated_df).drop(*ANALYSIS_COLUMNS),
                DESCRIPTION_COLUMN,
                analysers,
            )
            analyses = materialize_compressed(
                extract_analyses(analysed_df, DESCRIPTION_COLUMN, options.score_mode)
            )
        merge_batch(draft, validated_df, options, analysers is not None, analyses)
        log.info("version %d: %s", draft.version, count_verdicts(validated_df))

    return apply_batches(postings, store, "load", process_batch, every)


def _stage_batch(batch: DataFrame, store: TableStore) -> DataFrame:
    """Write a batch to scratch storage and read it back in the store's session.

    This avoids the streaming session's shuffle partition count, which is sized for its state.
    """
    path = new_scratch_path(store.spark)
    staged_df = write_table(batch, path, codec=COMPACT_CODEC)
    return store.spark.read.schema(staged_df.schema).parquet(path)


def append_unseen_jobs(
    postings: DataFrame,
    known_jobs: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first posting of every job that is not in ``known_jobs`` to `UNSEEN_JOBS`.

    The IDs in ``known_jobs`` are stored on the first run and seed the stream's deduplication state.
    That state never expires, so batches need no lookups against earlier data. If the IDs do not fit
    in executor heap memory, use Spark's RocksDB state store.
    """
    snapshot = store.latest()
    if KNOWN_JOBS not in snapshot:
        snapshot = snapshot.commit({KNOWN_JOBS: known_jobs.select("job_id")})
    (folder,) = snapshot.tables[KNOWN_JOBS].folders
    known_ids = postings.sparkSession.readStream.schema("job_id bigint").parquet(
        store.path(folder)
    )
    inputs = [postings.selectExpr("job_id", "struct(*) AS posting"), known_ids]
    inputs = union_all(inputs, fill_missing=True).where("job_id IS NOT NULL")
    # dropDuplicates would keep an arbitrary posting per job, so use it only to flag new IDs.
    new_ids = inputs.select("job_id").dropDuplicates().withColumn("is_new", F.lit(True))

    def process_batch(draft: DraftVersion, batch: DataFrame) -> None:
        jobs = batch.groupBy("job_id").agg(
            F.expr(
                "bool_or(is_new) AND NOT bool_or(is_new IS NULL AND posting IS NULL) AS unseen"
            ),
            F.min_by("posting", "posting.ingest_seq").alias("first"),
        )
        draft.append(UNSEEN_JOBS, jobs.where("unseen").select("first.*"))

    stream = union_all([inputs, new_ids], fill_missing=True)
    return apply_batches(stream, store, UNSEEN_JOBS, process_batch, every)
