"""Parallel JDBC reads and writes for relational databases.

Timestamps are transferred as strings. JDBC would otherwise convert them through each JVM's time zone,
which shifts wall-clock times, and it cannot represent zero dates at all.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    raise_error,
    rpad,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from tillbook.schemas import TEXT, TIMESTAMP_NTZ
from tillbook.session import is_local_mode, new_scratch_path

_URL_SETTING = "spark.tillbook.database.url"
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Dialect:
    """Lossless column types and database-specific SQL templates.

    Attributes:
        key_type: Column type for strings that the database must compare or group by.
        exact_text: Expression that distinguishes strings that ``=`` treats as equal despite differences
            in case or trailing spaces.
        hash_text: Expression that hashes strings evenly into a given number of buckets.
    """

    text_type: str
    key_type: str
    time_type: str
    max_digits: int
    text_to_time: str
    time_to_text: str
    exact_text: str
    hash_text: str
    clear_in_transaction: str

    def comparing(self) -> Dialect:
        """Return a copy that uses ``key_type`` for all string columns."""
        return replace(self, text_type=self.key_type)


DIALECTS = {
    "mysql": Dialect(
        text_type="LONGTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
        key_type="LONGTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
        time_type="DATETIME(6)",
        max_digits=38,
        text_to_time="CAST({} AS DATETIME(6))",
        time_to_text="CAST({} AS CHAR)",
        exact_text="CAST(CONVERT({} USING utf8mb4) AS BINARY)",
        hash_text="CRC32({0}) % {1}",
        clear_in_transaction="DELETE FROM {}",
    ),
    "sqlserver": Dialect(
        text_type="NVARCHAR(MAX)",
        key_type="NVARCHAR(MAX)",
        time_type="DATETIME2(6)",
        max_digits=38,
        text_to_time="CAST({} AS DATETIME2(6))",
        time_to_text="CONVERT(VARCHAR(27), {}, 121)",
        exact_text="CAST(CAST({} AS NVARCHAR(MAX)) AS VARBINARY(MAX))",
        hash_text="ABS(BINARY_CHECKSUM({0}) % {1})",
        clear_in_transaction="TRUNCATE TABLE {}",
    ),
    # Derby's native TIMESTAMP depends on the JVM time zone, so timestamps are stored as sortable strings.
    "derby": Dialect(
        text_type="CLOB",
        key_type="VARCHAR(32672)",
        time_type="VARCHAR(26)",
        max_digits=31,
        text_to_time="{}",
        time_to_text="CAST({} AS VARCHAR(29))",
        exact_text="LENGTH({})",
        hash_text="MOD(LOCATE(CAST(SUBSTR('x' || {0}, LENGTH({0}) + 1) AS CHAR(1)), '0123456789'), {1})",
        clear_in_transaction="TRUNCATE TABLE {}",
    ),
}


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table or column name")
    return name


@dataclass(frozen=True)
class TableMapping:
    """A database table and a mapping from Spark column names to its database column names."""

    table: str
    columns: Mapping[str, str]

    def renamed(self, alias: str) -> str:
        """Return a subquery that aliases the table's columns to their Spark names."""
        columns = ", ".join(
            f"{_validate_identifier(db_column)} AS {_validate_identifier(spark_column)}"
            for spark_column, db_column in self.columns.items()
        )
        return f"(SELECT {columns} FROM {_validate_identifier(self.table)}) {alias}"


@dataclass(frozen=True)
class Database:
    """Connection settings: a JDBC ``url``, ``properties`` such as user and password, and a connection limit."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 4

    @property
    def dialect(self) -> Dialect:
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"unsupported database {subprotocol!r}: use one of {', '.join(DIALECTS)}"
            )
        return DIALECTS[subprotocol]

    @classmethod
    def of_session(
        cls, spark: SparkSession, url: str, server: str = "database"
    ) -> Database:
        """Create a ``Database`` for ``url`` from the session's ``spark.tillbook.<server>.*`` settings.

        ``connections`` limits the number of concurrent tasks. Other settings, such as ``user``, are JDBC properties.
        """
        prefix = f"spark.tillbook.{server}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        properties = {
            key: value
            for key, value in options.items()
            if key not in ("url", "connections")
        }
        return cls(
            url, properties, int(options.get("connections", cls.max_connections))
        )

    def time_literal(self, timestamp: datetime, timespec: str = "microseconds") -> str:
        return self.dialect.text_to_time.format(
            f"'{timestamp.isoformat(sep=' ', timespec=timespec)}'"
        )

    def literal(self, value: datetime | int | None) -> str:
        """Format a value as a SQL literal. Whole-second timestamps omit the fraction so they also fit a text cursor."""
        if isinstance(value, datetime):
            return self.time_literal(value, "auto")
        return "NULL" if value is None else str(int(value))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table or an aliased subquery over a single connection."""
        return spark.read.jdbc(
            self.url, table, properties={"fetchsize": "10000", **self.properties}
        )

    def connect(self, spark: SparkSession) -> closing:
        """Open a driver-side connection for statements that do not transfer table data."""
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self.connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def fetch_numbers(self, spark: SparkSession, query: str) -> list[int]:
        """Return the single row of an integer aggregate query, with nulls as zero."""
        with self.connect(spark) as connection, closing(
            connection.createStatement().executeQuery(query)
        ) as result_set:
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]


@contextmanager
def embedded_database(
    spark: SparkSession, in_memory: bool = False
) -> Iterator[Database]:
    """Create an embedded Derby database that stays open for the duration of the ``with`` block.

    Data is stored in the scratch directory, or in memory if ``in_memory`` is set or that directory is not local.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot see an embedded database: set {_URL_SETTING} to one they all reach"
        )
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    scratch_uri = urlsplit(new_scratch_path(spark, "database"))
    storage, close_action = (
        ("memory", "drop")
        if in_memory or scratch_uri.scheme not in ("", "file")
        else ("directory", "shutdown")
    )
    url = f"jdbc:derby:{storage}:{scratch_uri.path}"
    Database(f"{url};create=true").execute(spark)
    try:
        yield Database(url, max_connections=spark.sparkContext.defaultParallelism)
    finally:
        # Derby raises an exception even when the shutdown or drop succeeds.
        with suppress(Py4JJavaError):
            Database(f"{url};{close_action}=true").execute(spark)


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in ``spark.tillbook.database.url``, falling back to an embedded one."""
    url = spark.conf.get(_URL_SETTING, None)
    if url:
        yield Database.of_session(spark, url)
    else:
        with embedded_database(spark) as database:
            yield database


def read_jdbc_table(
    spark: SparkSession,
    database: Database,
    table: TableMapping,
    schema: StructType,
    predicates: Sequence[str] = ("1 = 1",),
    raw_timestamp_columns: Collection[str] = (),
) -> DataFrame:
    """Read the mapped columns of a table and cast them to the types in ``schema``.

    Args:
        predicates: Non-overlapping partition predicates, using Spark column names and the alias ``scanned``.
            Each is pushed down to the database, and partitions are read in parallel up to the connection limit.
        raw_timestamp_columns: Timestamp columns to return as unparsed strings in the database's format.
    """
    fields = [schema[name] for name in table.columns]
    timestamp_columns = [f.name for f in fields if f.dataType == TIMESTAMP_NTZ]
    text_casts = [
        f"{database.dialect.time_to_text.format(name)} AS {name}_text"
        for name in timestamp_columns
    ]
    query = f"(SELECT {', '.join([*table.columns, *text_casts])} FROM {table.renamed('renamed')}) scanned"
    properties = {"fetchsize": "10000", **database.properties}
    df = spark.read.jdbc(
        database.url,
        query,
        predicates=list(predicates) or ["1 = 0"],
        properties=properties,
    )

    def cast_column(column: StructField) -> Column:
        value = col(
            f"{column.name}_text" if column.name in timestamp_columns else column.name
        )
        if column.name in raw_timestamp_columns:
            return value
        return (
            value.try_cast(TIMESTAMP_NTZ)
            if column.name in timestamp_columns
            else value.cast(column.dataType)
        )

    return df.select(*[cast_column(f).alias(f.name) for f in fields]).coalesce(
        database.max_connections
    )


def build_id_range_predicates(
    spark: SparkSession,
    database: Database,
    table: TableMapping,
    id_column: str,
    condition: str = "1 = 1",
) -> list[str]:
    """Build predicates that partition the rows matching ``condition`` into equal id ranges, one per connection."""
    bounds_query = f"SELECT MIN({id_column}), MAX({id_column}) FROM {table.renamed('scanned')} WHERE {condition}"
    min_id, max_id = database.fetch_numbers(spark, bounds_query)
    num_partitions = database.max_connections
    boundaries = sorted(
        {
            min_id + (max_id - min_id) * i // num_partitions
            for i in range(1, num_partitions)
        }
    )
    if not boundaries:
        return [condition]
    id_ranges = [
        f"({id_column} IS NULL OR {id_column} < {boundaries[0]})",
        *[
            f"{id_column} >= {start} AND {id_column} < {end}"
            for start, end in zip(boundaries, boundaries[1:])
        ],
        f"{id_column} >= {boundaries[-1]}",
    ]
    return [f"{id_range} AND {condition}" for id_range in id_ranges]


def build_hash_predicates(
    database: Database, text_column: str, num_partitions: int, condition: str = "1 = 1"
) -> list[str]:
    """Build predicates that hash-partition the rows matching ``condition`` by a string column."""
    if num_partitions == 1:
        return [condition]
    bucket_expr = (
        f"COALESCE({database.dialect.hash_text.format(text_column, num_partitions)}, 0)"
    )
    return [
        f"{condition} AND {bucket_expr} = {bucket}" for bucket in range(num_partitions)
    ]


def create_table(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    index: Sequence[str] = (),
    dialect: Dialect | None = None,
) -> None:
    """Create a table using the column types of ``dialect``, which defaults to the database's dialect."""
    dialect = dialect or database.dialect

    def to_sql_type(data_type: DataType) -> str:
        if isinstance(data_type, DecimalType):
            return _cap_decimal_precision(data_type, dialect).simpleString()
        return {TEXT: dialect.text_type, TIMESTAMP_NTZ: dialect.time_type}.get(
            data_type, data_type.simpleString()
        )

    columns = ", ".join(
        f"{_validate_identifier(f.name)} {to_sql_type(f.dataType)}"
        for f in schema.fields
    )
    statements = [f"CREATE TABLE {_validate_identifier(table)} ({columns})"]
    if index:
        index_columns = ", ".join(map(_validate_identifier, index))
        statements.append(
            f"CREATE INDEX {table.rpartition('.')[2]}_index ON {table} ({index_columns})"
        )
    database.execute(spark, *statements)


def insert_rows(rows: DataFrame, database: Database, table: str) -> None:
    """Append ``rows`` from the executors. Not idempotent: a task retried after its commit inserts duplicates."""
    output_df = rows.select(
        *[
            _to_staging_column(f, database.dialect).alias(f.name)
            for f in rows.schema.fields
        ]
    )
    properties = {"batchsize": "10000", **database.properties}
    output_df.coalesce(database.max_connections).write.jdbc(
        database.url, table, "append", properties
    )


@contextmanager
def staged(
    rows: DataFrame,
    database: Database,
    beside: str,
    index: Sequence[str] = (),
    comparable: bool = False,
) -> Iterator[str]:
    """Load exactly ``rows`` into a new staging table, yield its name, and drop it on exit.

    The load is retried if the row count shows that a task inserted duplicates. Pass a materialized
    DataFrame, since it is read more than once, and select from the table with ``build_staging_select_list``.
    The database can compare string columns only if ``comparable`` is set, in which case they must not be null.
    """
    spark = rows.sparkSession
    staging_table = f"{beside}_{uuid.uuid4().hex[:12]}"
    expected_count = rows.count()
    dialect = database.dialect.comparing() if comparable else database.dialect
    create_table(
        spark,
        database,
        staging_table,
        rows.schema,
        index,
        replace(dialect, time_type="VARCHAR(26)"),
    )
    try:
        for _ in range(_STAGING_ATTEMPTS):
            insert_rows(rows, database, staging_table)
            if database.fetch_numbers(
                spark, f"SELECT COUNT(*) FROM {staging_table}"
            ) == [expected_count]:
                yield staging_table
                return
            database.execute(spark, f"TRUNCATE TABLE {staging_table}")
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {beside}; it is unchanged"
        )
    finally:
        database.execute(spark, f"DROP TABLE {staging_table}")


def build_staging_select_list(schema: Iterable[StructField], dialect: Dialect) -> str:
    """Build the SELECT list for a staging table, where timestamps are strings and a null timestamp is ``''``."""
    return ", ".join(
        (
            dialect.text_to_time.format(f"NULLIF({f.name}, '')")
            if f.dataType == TIMESTAMP_NTZ
            else f.name
        )
        for f in schema
    )


def overwrite_table(
    rows: DataFrame,
    database: Database,
    table: str,
    index: Sequence[str] = (),
    dialect: Dialect | None = None,
) -> None:
    """Idempotently replace the contents of a table with ``rows``, creating the table if needed.

    Rows are copied from a staging table in one transaction, so readers see either the old or the new contents.
    """
    spark = rows.sparkSession
    clear_sql = database.dialect.clear_in_transaction.format(
        _validate_identifier(table)
    )
    if not _table_exists(spark, database, table):
        create_table(spark, database, table, rows.schema, index, dialect)
    column_list = ", ".join(rows.columns)
    select_list = build_staging_select_list(rows.schema, database.dialect)
    with staged(rows, database, table) as staging_table:
        database.execute(
            spark,
            clear_sql,
            f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table}",
        )


def _table_exists(spark: SparkSession, database: Database, table: str) -> bool:
    try:
        database.fetch_numbers(spark, f"SELECT COUNT(*) FROM {table} WHERE 1 = 0")
    except Py4JJavaError:
        return False
    return True


def _cap_decimal_precision(data_type: DecimalType, dialect: Dialect) -> DecimalType:
    return DecimalType(min(data_type.precision, dialect.max_digits), data_type.scale)


def _to_staging_column(column: StructField, dialect: Dialect) -> Column:
    """Convert a column to its staging format. Decimal overflow fails the job instead of truncating the value."""
    value = col(column.name)
    if column.dataType == TIMESTAMP_NTZ:
        text = value.cast("string")
        return coalesce(
            rpad(rpad(text, greatest(length(text), lit(20)), "."), 26, "0"), lit("")
        )
    if isinstance(column.dataType, DecimalType):
        cast_value = value.try_cast(_cap_decimal_precision(column.dataType, dialect))
        overflow_error = raise_error(
            f"{column.name} has more than the {dialect.max_digits} digits the database keeps"
        )
        return when(value.isNotNull() & cast_value.isNull(), overflow_error).otherwise(
            cast_value
        )
    return value
