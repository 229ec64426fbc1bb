"""Upserts and appends to relational tables over JDBC.

Spark's JDBC writer only supports inserts, and each task commits independently. Executors therefore
load a staging table in parallel, and one database transaction then applies it to the target.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.schemas import bind_by_position
from tallyhouse.scratch import cached

BATCH_SIZE = 5000
MAX_CONNECTIONS = 8
STAGING_ATTEMPTS = 3


class DerbyDialect:
    """SQL dialect for Apache Derby."""

    quote_mark = '"'
    text_type = "VARCHAR(32672)"
    key_text_type = staged_key_type = text_type
    # Derby treats 'a' and 'a ' as equal, so string keys also include their length.
    ignores_trailing_spaces = True

    def staged_text(self, column: str) -> str:
        """Cast a staging table string column, which Spark creates as a CLOB, to VARCHAR."""
        return f"CAST({column} AS {self.text_type})"

    def upsert(
        self,
        target: str,
        staging: str,
        column_exprs: Mapping[str, str],
        keys: Mapping[str, bool],
    ) -> list[str]:
        """Build the upsert statements. ``keys`` maps each key column to whether it is a string.

        Derby's ``MERGE`` fails on tables with a generated column, so this updates, then inserts.
        """
        conditions = [f"t.{name} = s.{name}" for name in keys]
        conditions += [
            f"LENGTH(t.{name}) = LENGTH(s.{name})" for name in keys if keys[name]
        ]
        join_condition = " AND ".join(conditions)
        assignments = ", ".join(
            f"{name} = (SELECT {expr} FROM {staging} s WHERE {join_condition})"
            for name, expr in column_exprs.items()
            if name not in keys
        )
        update = (
            f"UPDATE {target} t SET {assignments} "
            f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {join_condition})"
        )
        insert = (
            f"{_build_insert_select(target, staging, column_exprs)} "
            f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {join_condition})"
        )
        create_index = f"CREATE INDEX {staging} ON {staging} ({', '.join(keys)})"
        return [create_index, update, insert] if assignments else [insert]


class MySqlDialect:
    """SQL dialect for MySQL 8."""

    quote_mark = "`"
    text_type = "LONGTEXT CHARACTER SET utf8mb4"
    staged_key_type = "VARCHAR(255)"
    key_text_type = f"{staged_key_type} CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"
    ignores_trailing_spaces = False

    def staged_text(self, column: str) -> str:
        """Return a staging table string column unchanged; MySQL needs no cast."""
        return column

    def upsert(
        self,
        target: str,
        staging: str,
        column_exprs: Mapping[str, str],
        keys: Mapping[str, bool],
    ) -> list[str]:
        """Build the statement that upserts staged rows on the target's primary key."""
        assignments = ", ".join(
            f"{target}.{name} = {expr}" for name, expr in column_exprs.items()
        )
        return [
            f"{_build_insert_select(target, staging, column_exprs)} ON DUPLICATE KEY UPDATE {assignments}"
        ]


DIALECTS = {"derby": DerbyDialect(), "mysql": MySqlDialect()}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def dialect(self) -> DerbyDialect | MySqlDialect:
        """The SQL dialect inferred from the JDBC URL."""
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"no SQL dialect for {subprotocol}; known are {sorted(DIALECTS)}"
            )
        return DIALECTS[subprotocol]

    def quoted(self, name: str) -> str:
        """Quote each part of a dotted name as a SQL identifier."""
        quote = self.dialect.quote_mark
        return ".".join(
            quote + part.replace(quote, 2 * quote) + quote for part in name.split(".")
        )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count."""
        with self._connection(spark) as connection:
            query = f"SELECT COUNT(*) FROM {self.quoted(table)}"
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether a table with exactly this name exists."""
        namespace, _, name = table.rpartition(".")
        with self._connection(spark) as connection:
            result_set = connection.getMetaData().getTables(
                namespace or connection.getCatalog(),
                namespace or connection.getSchema(),
                name,
                None,
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
        return False

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[Any]:
        """Connect through Spark's JDBC connection factory, so the same JARs and options apply."""
        jvm = spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "_"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()


@dataclass(frozen=True)
class RelationalTable:
    """A JDBC table of string and numeric ``columns``, with ``keys`` as an optional primary key."""

    database: Database
    name: str
    columns: str
    keys: Sequence[str] = ()
    batch_size: int = BATCH_SIZE
    max_connections: int = MAX_CONNECTIONS

    def create(self, spark: SparkSession) -> RelationalTable:
        """Create the table if it does not exist. An existing table is left unchanged."""
        if not self.database.has_table(spark, self.name):
            target = self.database.quoted(self.name)
            self.database.execute(
                spark, f"CREATE TABLE {target} ({self._definition()})"
            )
        return self

    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert rows by key. Keys in ``df`` must be unique and non-null."""
        if not self.keys:
            raise ValueError(f"table {self.name} declares no key to upsert by")
        quoted = self.database.quoted
        keys = {
            quoted(name): _is_string_column(self._schema[name]) for name in self.keys
        }
        with self._staged(df) as staging:
            statements = self.database.dialect.upsert(
                quoted(self.name), quoted(staging), self._staged_values(), keys
            )
            self.database.execute(df.sparkSession, *statements)

    def append(self, df: DataFrame) -> None:
        """Atomically append ``df``, inserting each row exactly once."""
        quoted = self.database.quoted
        with self._staged(df) as staging:
            statement = _build_insert_select(
                quoted(self.name), quoted(staging), self._staged_values()
            )
            self.database.execute(df.sparkSession, statement)

    def read(self, spark: SparkSession, split_by: str | None = None) -> DataFrame:
        """Read all rows, in parallel over ranges of the integer column ``split_by`` if given."""
        database = self.database
        table = self.database.quoted(self.name)
        options = {**database.properties, "fetchsize": str(self.batch_size)}
        if split_by:
            column = database.quoted(split_by)
            bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) extremes"
            lower_bound, upper_bound = spark.read.jdbc(
                database.url, bounds_query, properties=options
            ).first()
            options |= {
                "partitionColumn": split_by,
                "lowerBound": str(lower_bound or 0),
                "upperBound": str(upper_bound or 0),
                "numPartitions": str(self.max_connections),
            }
        df = spark.read.jdbc(database.url, table, properties=options)
        return df.select(*self._schema.names)

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def _definition(self) -> str:
        dialect = self.database.dialect
        quoted = self.database.quoted
        definitions = []
        primary_key = [quoted(name) for name in self.keys]
        for column in self._schema:
            is_key = column.name in self.keys
            text_type = dialect.key_text_type if is_key else dialect.text_type
            sql_type = (
                text_type
                if _is_string_column(column)
                else column.dataType.simpleString()
            )
            definitions.append(
                f"{quoted(column.name)} {sql_type}{' NOT NULL' if is_key else ''}"
            )
        if dialect.ignores_trailing_spaces:
            for name in self._text_keys():
                primary_key.append(quoted(f"{name}_length"))
                generated_clause = f"GENERATED ALWAYS AS (LENGTH({quoted(name)}))"
                definitions.append(f"{primary_key[-1]} INT NOT NULL {generated_clause}")
        if primary_key:
            definitions.append(f"PRIMARY KEY ({', '.join(primary_key)})")
        return ", ".join(definitions)

    def _text_keys(self) -> list[str]:
        return [name for name in self.keys if _is_string_column(self._schema[name])]

    def _staged_values(self) -> dict[str, str]:
        """Map each target column to the expression that selects it from the staging table ``s``."""
        column_exprs = {}
        for column in self._schema:
            name = self.database.quoted(column.name)
            column_exprs[name] = f"s.{name}"
            if _is_string_column(column) and column.name not in self.keys:
                column_exprs[name] = self.database.dialect.staged_text(
                    column_exprs[name]
                )
        return column_exprs

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` exactly once into a new staging table, yield its name, and drop it on exit.

        If an executor is lost right after a task commits, the retried task inserts duplicates.
        A row count check detects this and the table is reloaded.
        """
        spark, database = df.sparkSession, self.database
        staging = f"{self.name}_stage_{uuid.uuid4().hex[:12]}"
        options = {**database.properties, "batchsize": str(self.batch_size)}
        if self._text_keys():
            key_type = database.dialect.staged_key_type
            key_types = (f"`{name}` {key_type}" for name in self._text_keys())
            options["createTableColumnTypes"] = ", ".join(key_types)
        try:
            with cached(bind_by_position(df, self.columns)) as aligned_df:
                expected_count = aligned_df.count()
                writer = aligned_df.coalesce(self.max_connections).write
                for _ in range(STAGING_ATTEMPTS):
                    writer.jdbc(
                        database.url, database.quoted(staging), "overwrite", options
                    )
                    if database.count(spark, staging) == expected_count:
                        break
                else:
                    raise RuntimeError(
                        f"could not stage exactly {expected_count} rows for {self.name}"
                    )
            yield staging
        finally:
            if database.has_table(spark, staging):
                database.execute(spark, f"DROP TABLE {database.quoted(staging)}")


def _is_string_column(column: StructField) -> bool:
    return isinstance(column.dataType, StringType)


def _build_insert_select(
    target: str, staging: str, column_exprs: Mapping[str, str]
) -> str:
    columns = ", ".join(column_exprs)
    expressions = ", ".join(column_exprs.values())
    return f"INSERT INTO {target} ({columns}) SELECT {expressions} FROM {staging} s"
