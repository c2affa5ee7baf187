"""Batch inference with a custom text model, such as a hosted service, isolating failed calls."""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hirelake import schemas
from hirelake.operators.ordering import compute_running_total

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A model returns one response per input text: a mapping of result fields, or None or an exception
# instance if it cannot process that text. Raising an exception fails the whole call.
Model = Callable[[list[str]], Sequence[Mapping[str, Any] | Exception | None]]

# Request limits of hosted language services: documents per call and characters per document.
DEFAULT_CALL_BATCH_SIZE = 5
MAX_DOCUMENT_LENGTH = 5120

OK = "ok"
SKIPPED = "skipped"
CALL_FAILED = "call_failed"
DOCUMENT_ERROR = "document_error"

WORD_COUNT_SCHEMA = schemas.make_schema(word_count=schemas.INT)


def count_words(texts: list[str]) -> list[dict[str, int] | None]:
    """Count alphabetic words in each text, rejecting the same input a hosted service would.

    Use this model in a dry run to see how many calls a feed needs and which of them would fail.
    """
    if any(len(text) > MAX_DOCUMENT_LENGTH for text in texts):
        raise ValueError(f"a document has more than {MAX_DOCUMENT_LENGTH} characters")
    return [
        {"word_count": _count_words(text)} if text.strip(" ") else None
        for text in texts
    ]


def _count_words(text: str) -> int:
    return bytes(map(str.isalpha, f" {text}")).count(bytes([False, True]))


def _invoke_model(
    model: Model, texts: list[str], result_type: pa.DataType
) -> tuple[list[str], list[str | None], pa.Array]:
    """Return each text's outcome, error and result. A count or schema mismatch fails the call."""
    num_texts = len(texts)
    if not any(texts):
        return (
            [SKIPPED] * num_texts,
            [None] * num_texts,
            pa.nulls(num_texts, result_type),
        )
    try:
        responses = list(model(texts))
        if len(responses) != num_texts:
            raise ValueError(f"{len(responses)} answers to {num_texts} documents")
        results = [
            None if isinstance(response, Exception) else response
            for response in responses
        ]
        result_array = pa.array(results, result_type)
    except Exception as error:
        return (
            [CALL_FAILED] * num_texts,
            [repr(error)] * num_texts,
            pa.nulls(num_texts, result_type),
        )
    outcomes = [DOCUMENT_ERROR if result is None else OK for result in results]
    errors = [
        repr(response) if isinstance(response, Exception) else None
        for response in responses
    ]
    return outcomes, errors, result_array


def call_model(
    df: DataFrame,
    text_column: str,
    model: Model,
    result_schema: StructType,
    call_size: int = DEFAULT_CALL_BATCH_SIZE,
    parallelism: int | None = None,
) -> DataFrame:
    """Call a model on batches of texts in ``ingest_seq`` order, sending nulls as empty strings.

    Each output row has ``ingest_seq``, ``call_number``, ``outcome``, ``error`` and the result
    fields. Batches containing only empty texts are skipped. Each task gets its own copy of
    ``model``, so the model can initialize a client lazily. Materialize the result before reusing
    it, or the model will be called again. Calls are spread across ``parallelism`` partitions
    (default: one per core) because their cost depends on latency rather than data size.
    """
    if call_size < 1:
        raise ValueError("a call holds at least one document")
    parallelism = parallelism or df.sparkSession.sparkContext.defaultParallelism
    texts = df.select("ingest_seq", F.coalesce(text_column, F.lit("")).alias("text"))
    calls_df = (
        compute_running_total(texts, "ingest_seq", F.lit(1), "earlier")
        .rows.withColumn("call_number", F.expr(f"earlier DIV {call_size} + 1"))
        .repartition(parallelism, "call_number")
        .groupBy("call_number")
        .agg(
            F.sort_array(F.collect_list(F.struct("ingest_seq", "text"))).alias(
                "documents"
            )
        )
        .select("call_number", "documents.ingest_seq", "documents.text")
    )
    result_type = to_arrow_type(result_schema)
    output_schema = schemas.make_schema(
        ingest_seq=schemas.BIGINT,
        call_number=schemas.BIGINT,
        outcome=schemas.TEXT,
        error=schemas.TEXT,
        result=result_schema,
    )

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            call_results = (
                _invoke_model(model, call_texts, result_type)
                for call_texts in batch["text"].to_pylist()
            )
            outcomes, errors, results = zip(*call_results)
            columns = [
                batch["ingest_seq"].flatten(),
                batch["call_number"].take(batch["ingest_seq"].value_parent_indices()),
                pa.array(outcomes, pa.list_(pa.string())).flatten(),
                pa.array(errors, pa.list_(pa.string())).flatten(),
                pa.concat_arrays(results),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return calls_df.mapInArrow(run_inference, output_schema).select(
        *output_schema.names[:-1], "result.*"
    )


def with_model_results(
    df: DataFrame,
    text_column: str,
    model: Model,
    result_schema: StructType,
    call_size: int,
) -> DataFrame:
    """Add the model's result fields as columns, with nulls for failed documents or calls.

    Unlike `call_model`, this batches adjacent rows within each partition, so it needs no shuffle.
    """
    result_type = to_arrow_type(result_schema)

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch[text_column].to_pylist()]
            call_batches = (
                texts[start : start + call_size]
                for start in range(0, len(texts), call_size)
            )
            results = [
                _invoke_model(model, call_texts, result_type)[2]
                for call_texts in call_batches
            ]
            yield batch.append_column("_result", pa.concat_arrays(results))

    results_df = df.mapInArrow(
        run_inference, schemas.extend_schema(df.schema, _result=result_schema)
    )
    result_columns = {name: F.col("_result")[name] for name in result_schema.names}
    return results_df.withColumns(result_columns).drop("_result")


def count_failures(results_df: DataFrame) -> DataFrame:
    """Summarize `call_model` output as one row: documents, failed documents and failed calls."""
    call_failed = F.col("outcome") == CALL_FAILED
    return results_df.agg(
        F.count("*").alias("documents"),
        F.count_if(F.col("outcome") == DOCUMENT_ERROR).alias("failed_documents"),
        F.count_distinct(F.when(call_failed, F.col("call_number"))).alias(
            "failed_calls"
        ),
    )
