"""A clustered copy of the warehouse that uses data layout in place of database indexes.

Rows are colocated by lookup key, so partition pruning and Parquet statistics can skip unrelated
data. Data skipping only works on stored values, so derived lookup keys, such as a lowercased
phrase, are stored as extra columns.

Every sort order ends with the table's primary key to mitigate skew: a skill, phrase or month with
a third of all rows is split across adjacent files and tasks instead of going to just one. The store
records each table's layout, so later loads and deletes preserve it.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.names import name_key
from hirelake.runtime import run_in_parallel
from hirelake.sources.store import TableLayout, Snapshot, TableStore
from hirelake.warehouse import Warehouse

POSTING_MONTH = "posting_month"
PHRASE_KEY = "phrase_key"
TYPE_KEY = "entity_type_key"
UNDATED = "undated"

SORT_ORDERS = {
    "fact_job": (POSTING_MONTH, "role_id", "location_id", "job_id"),
    "job_skill": ("skill_id", "job_skill_id"),
    "job_key_phrase": (PHRASE_KEY, "phrase", "phrase_id"),
    "job_entity": (TYPE_KEY, "entity_type", "entity_id"),
}


def write_clustered_store(warehouse: Warehouse, store: TableStore) -> Snapshot:
    """Write the star schema to a new store, sorted by `SORT_ORDERS`, with all data unchanged.

    Jobs are partitioned by posting month, and child tables are bucketed by their leading sort key.
    """
    draft = store.new().draft()

    def write(table: str) -> None:
        layout = TableLayout()
        sort_cols = SORT_ORDERS.get(table)
        if table == "fact_job":
            layout = TableLayout(partition_by=sort_cols[:1], sort_by=sort_cols[1:])
        elif sort_cols:
            layout = TableLayout(sort_by=sort_cols).bucketed(store.spark, sort_cols[0])
        draft.replace(
            table, add_lookup_key(table, warehouse[table], warehouse.dim_date), layout
        )

    run_in_parallel(
        store.spark, (partial(write, table) for table in schemas.STAR_SCHEMAS)
    )
    return draft.publish()


def add_lookup_key(table: str, df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Select the table's schema columns plus its derived lookup key, if it has one."""
    columns = schemas.STAR_SCHEMAS[table].names
    if table == "fact_job":
        month = F.coalesce(F.date_format("full_date", "yyyy-MM"), F.lit(UNDATED))
        joined_df = df.join(dim_date.select("date_id", "full_date"), "date_id", "left")
        return joined_df.select(*columns, month.alias(POSTING_MONTH))
    if table in ("job_key_phrase", "job_entity"):
        key_col, source_col, _ = SORT_ORDERS[table]
        columns = [*columns, name_key(source_col).alias(key_col)]
    return df.select(*columns)


def is_clustered(warehouse: Warehouse) -> bool:
    """Return whether the warehouse was written by `write_clustered_store`."""
    return POSTING_MONTH in warehouse.fact_job.columns


def month_folder(day: date) -> str:
    """Return the ``posting_month`` partition value for a date."""
    return f"{day.year:04d}-{day.month:02d}"


def filter_by_key_range(
    df: DataFrame, key_col: str, low: Column | str, high: Column | str
) -> DataFrame:
    """Filter ``key_col`` to an inclusive range, or return ``df`` as is if the column is absent."""
    return df.where(F.col(key_col).between(low, high)) if key_col in df.columns else df
