"""End-to-end pipeline: read or sample postings, analyse their text and load them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hirelake.enrichment.analysis import (
    DEFAULT_ANALYSERS,
    DESCRIPTION_COLUMN,
    Analysers,
    analyse,
)
from hirelake.operators.conform import to_feed_schema
from hirelake.operators.sampling import DEFAULT_SEED, draw_sample
from hirelake.operators.validation import validate_analysed_postings
from hirelake.plans.load import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    LoadReport,
    load_validated,
)
from hirelake.runtime import materialize
from hirelake.sources.exports import read_source
from hirelake.sources.store import TableStore


@dataclass(frozen=True)
class AnalysedLoadResult:
    """The analysed postings, the target store and the load report."""

    postings: DataFrame
    store: TableStore
    report: LoadReport


def analyse_and_load(
    spark: SparkSession,
    source: str,
    target: str,
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
    analysers: Analysers = DEFAULT_ANALYSERS,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> AnalysedLoadResult:
    """Analyse and load all postings of a path or catalog table, or a sample of ``sample_size``.

    The sample is smaller if the source has fewer postings. Only the selected postings are analysed,
    and only once, which matters when the analysers call a paid service. The warehouse at ``target``
    is created if it does not exist.
    """
    postings, corrupt_records = read_source(spark, source)
    postings = to_feed_schema(postings)
    if sample_size is not None:
        postings = draw_sample(postings, sample_size, seed, or_fewer=True)
    analysed = materialize(analyse(postings, DESCRIPTION_COLUMN, analysers))
    store = TableStore(spark, target)
    validated = validate_analysed_postings(
        analysed, DESCRIPTION_COLUMN, options.score_mode
    )
    report = load_validated(
        store.latest(), validated, options, analysed=True, damaged=corrupt_records
    )
    return AnalysedLoadResult(analysed, store, report)
