"""Export the star schema to a relational database over JDBC and reconcile it with the source."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators.dimensions import DIMENSIONS
from hirelake.operators.integrity import FOREIGN_KEYS
from hirelake.runtime import run_in_parallel, is_local, materialize, union_all
from hirelake.warehouse import Warehouse

SETTINGS_PREFIX = "spark.hirelake.database"
MAX_WRITE_ATTEMPTS = 3
JDBC_BATCH_SIZE = 5_000
UNIQUE_KEY_COLUMNS = {dimension.table: dimension.names for dimension in DIMENSIONS}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` caps the concurrent connections per table."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    def __post_init__(self):
        required = (
            ("url", "user", "password") if self.user or self.password else ("url",)
        )
        if missing := [name for name in required if not getattr(self, name)]:
            raise ValueError(f"missing database settings: {', '.join(missing)}")

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Load settings from ``spark.hirelake.database.url``, ``.user`` and ``.password``."""
        names = ("url", "user", "password")
        return cls(
            *(spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None) for name in names)
        )

    def options(self, table: str) -> dict[str, str]:
        """Return the JDBC options for reading or writing a table."""
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "dbtable": table,
            "numPartitions": self.connections,
            "batchsize": JDBC_BATCH_SIZE,
            "fetchsize": JDBC_BATCH_SIZE,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }


@contextmanager
def session_database(
    spark: SparkSession, given: Database | None = None
) -> Iterator[Database]:
    """Yield the given or configured database, falling back to embedded Derby in local mode.

    The embedded database runs in-process, opens no port, and is deleted when the context exits.
    Executors on a cluster cannot reach it, so connection settings are required there.
    """
    if given or spark.conf.get(f"{SETTINGS_PREFIX}.url", None) or not is_local(spark):
        yield given or Database.configured(spark)
        return
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    with tempfile.TemporaryDirectory(prefix="hirelake-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/warehouse"
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
        try:
            yield Database(url, connections=2)
        finally:
            # Derby reports even a successful shutdown as an exception.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def read_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    id_range: tuple[int, int],
    stored_as: str | None = None,
) -> DataFrame:
    """Read an exported table. ``id_range`` sets the JDBC partition bounds and filters no rows."""
    return (
        spark.read.format("jdbc")
        .options(
            **database.options(stored_as or table),
            partitionColumn=schemas.primary_key(table),
        )
        .options(lowerBound=id_range[0], upperBound=id_range[1])
        .load()
        .to(schemas.STAR_SCHEMAS[table])
    )


def _compute_fingerprint(table: DataFrame) -> dict[str, int]:
    """Compute the row count, ID range and per-column checksums of (primary key, value) pairs."""
    key = table.columns[0]
    stats_df = table.selectExpr(
        "count(*) AS row_count",
        f"coalesce(min({key}), 0) AS lowest_id",
        f"coalesce(max({key}), 0) AS highest_id",
        *(
            f"bit_xor(xxhash64({key}, {name} IS NULL, {name})) AS {name}"
            for name in table.columns
        ),
    )
    return stats_df.first().asDict()


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts per table and column, plus total length for strings."""

    def unpivot(name: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', {dtype == 'string'}, CAST({column} AS string)"
            for column, dtype in df.dtypes
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, is_text, value)",
        )

    group_cols = ["table_name", "column_name", "is_text"]
    return (
        union_all(unpivot(name, df) for name, df in tables.items())
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("cells"))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(cells) AS row_count"),
            F.expr("sum(IF(value IS NULL, cells, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(
                "IF(is_text, coalesce(sum(cells * length(value)), 0), NULL) AS total_length"
            ),
        )
        .drop("is_text")
    )


def export_warehouse(
    warehouse: Warehouse, database: Database, all_keys: bool = False
) -> dict[str, DataFrame]:
    """Replace the ten star schema tables in a database and return the data read back.

    Spark writes staging tables. Once all are reconciled, a single transaction swaps them in with
    primary keys, plus unique and foreign keys if ``all_keys`` is set. On databases that support
    transactional DDL, a failed export therefore leaves the existing tables intact.
    """
    spark = warehouse.spark
    suffix = uuid.uuid4().hex[:8]
    staged = {table: f"{table}_{suffix}" for table in schemas.STAR_SCHEMAS}
    try:
        write_tasks = (
            partial(_write_staging_table, warehouse, database, *names)
            for names in staged.items()
        )
        exported_tables = dict(zip(staged, run_in_parallel(spark, write_tasks)))
        with _transaction(spark, database) as session:
            session.swap_in(staged, all_keys)
        return exported_tables
    finally:
        with _transaction(spark, database) as session:
            session.drop(staged.values())


def _write_staging_table(
    warehouse: Warehouse, database: Database, table: str, staged: str
) -> DataFrame:
    """Write a staging table, read it back and reconcile it with the source.

    A task that loses its executor after committing is retried and inserts duplicates. The table is
    therefore rewritten on any mismatch, for up to `MAX_WRITE_ATTEMPTS` attempts in total.
    """
    df, key = warehouse[table].select(
        schemas.STAR_SCHEMAS[table].names
    ), schemas.primary_key(table)
    expected = _compute_fingerprint(df)
    options = database.options(staged)
    # Databases require a declared length on indexed text columns and NOT NULL on key columns.
    if string_keys := [
        name
        for name in UNIQUE_KEY_COLUMNS.get(table, ())
        if (name, "string") in df.dtypes
    ]:
        max_bytes = (
            df.agg(F.max(F.octet_length(F.concat_ws("", *string_keys)))).first()[0] or 0
        )
        column_types = (
            f"{name} VARCHAR({max(max_bytes, schemas.MAX_NAME_LENGTH)})"
            for name in string_keys
        )
        options["createTableColumnTypes"] = ", ".join(column_types)
    df = df.withColumn(key, F.coalesce(key, F.lit(0)))

    id_range = expected["lowest_id"], expected["highest_id"]
    for _ in range(MAX_WRITE_ATTEMPTS):
        # Repartition explicitly: the JDBC writer's own coalesce would also reduce scan parallelism.
        writer = df.repartition(database.connections, key).write.format("jdbc")
        writer.options(**options).mode("overwrite").save()
        staged_df = read_database_table(
            warehouse.spark, database, table, id_range, staged
        )
        staged_df = materialize(staged_df)
        actual = _compute_fingerprint(staged_df)
        mismatches = [name for name in expected if actual[name] != expected[name]]
        if not mismatches:
            return staged_df
    raise RuntimeError(
        f"after {MAX_WRITE_ATTEMPTS} exports, {table} still differs in {mismatches}"
    )


class _DdlSession:
    """Runs DDL statements that Spark's writer cannot issue, using the database's SQL dialect."""

    def __init__(self, spark: SparkSession, connection, url: str):
        self._spark = spark
        self._connection = connection
        self._catalog = connection.getMetaData()
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def drop(self, tables: Iterable[str]) -> None:
        for table in map(self._stored_name, tables):
            result_set = self._catalog.getTables(
                None, self._connection.getSchema(), table, None
            )
            table_exists = result_set.next()
            result_set.close()
            if table_exists:
                self._run(f"DROP TABLE {table}")

    def swap_in(self, staged: Mapping[str, str], all_keys: bool) -> None:
        for table, staging_table in staged.items():
            self._add_key(staging_table, "PRIMARY KEY", [schemas.primary_key(table)])
            if all_keys and table in UNIQUE_KEY_COLUMNS:
                self._add_key(staging_table, "UNIQUE", UNIQUE_KEY_COLUMNS[table])
        self.drop(reversed(list(staged)))
        for table, staging_table in staged.items():
            self._run(
                self._dialect.renameTable(
                    *map(self._identifier, (staging_table, table))
                )
            )
        for table, target in FOREIGN_KEYS if all_keys else ():
            self._add_key(table, "FOREIGN KEY", [schemas.primary_key(target)], target)

    def _add_key(
        self, table: str, kind: str, columns: Iterable[str], target: str = ""
    ) -> None:
        column_list = ", ".join(map(self._dialect.quoteIdentifier, columns))
        references_clause = f" REFERENCES {target} ({column_list})" if target else ""
        self._run(f"ALTER TABLE {table} ADD {kind} ({column_list}){references_clause}")

    def _stored_name(self, table: str) -> str:
        return table.upper() if self._catalog.storesUpperCaseIdentifiers() else table

    def _identifier(self, table: str):
        jvm = self._spark._jvm
        namespace = self._spark.sparkContext._gateway.new_array(jvm.java.lang.String, 0)
        identifier_cls = jvm.org.apache.spark.sql.connector.catalog.Identifier
        return identifier_cls.of(namespace, self._stored_name(table))

    def _run(self, sql: str) -> None:
        statement = self._connection.createStatement()
        statement.execute(sql)
        statement.close()


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator[_DdlSession]:
    credentials = (database.user, database.password) if database.user else ()
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, *credentials
    )
    connection.setAutoCommit(False)
    try:
        yield _DdlSession(spark, connection, database.url)
        connection.commit()
    finally:
        connection.rollback()
        connection.close()
