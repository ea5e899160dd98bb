"""Publish tables to a relational database over JDBC.

Spark tasks commit independently, so they only write to a staging table. A single database
transaction then applies the staged rows to the target, so readers never see a partial update.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from meteolake.runtime import is_local
from meteolake.schemas import TableSpec

URL_SETTING = "spark.meteolake.jdbc.url"
_KEY_LENGTH = 255
_SQL_TYPES = {
    "string": "VARCHAR(32000)",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


@dataclass(frozen=True)
class Database:
    """A JDBC database. `connections` limits how many tasks connect concurrently."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def publish(
        self,
        df: DataFrame,
        table: str,
        mode: Literal["replace", "append"] = "replace",
        varchar_lengths: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically bulk-load `df`, creating the table with a matching schema if needed.

        Columns in `varchar_lengths` are created as VARCHAR, which, unlike the default type, can be
        indexed. Replace mode preserves the table's indexes and grants.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
        self._save(df.limit(0), table, "ignore", varchar_lengths or {})
        with self._staged(df, varchar_lengths or {}) as staging_table:
            columns = _format_column_list(df.columns)
            delete_statements = [f"DELETE FROM {table}"] if mode == "replace" else []
            insert_statement = (
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            self._commit(df.sparkSession, *delete_statements, insert_statement)

    def create(
        self, spark: SparkSession, spec: TableSpec, foreign_keys: Mapping[str, str]
    ) -> None:
        """Create the table and its keys if absent. `foreign_keys` maps columns to parent tables."""
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            for table_name in (spec.name, spec.name.upper()):
                if metadata.getTables(None, schema, table_name, None).next():
                    return
        key_types = _SQL_TYPES | {"string": f"VARCHAR({_KEY_LENGTH})"}
        column_types = {name: _SQL_TYPES[dtype] for name, dtype in spec.types.items()}
        column_types |= {
            name: f"{key_types[spec.types[name]]} NOT NULL" for name in spec.key
        }
        definitions = [
            *(f'"{name}" {sql_type}' for name, sql_type in column_types.items()),
            f"PRIMARY KEY ({_format_column_list(spec.key)})",
            *(
                f'FOREIGN KEY ("{name}") REFERENCES {parent}'
                for name, parent in foreign_keys.items()
            ),
        ]
        self._commit(spark, f"CREATE TABLE {spec.name} ({', '.join(definitions)})")

    def merge(
        self, df: DataFrame, spec: TableSpec, update_existing: bool = True
    ) -> None:
        """Atomically upsert full rows by key, or only insert if `update_existing` is False."""
        key_lengths = {
            name: _KEY_LENGTH for name in spec.key if spec.types[name] == "string"
        }
        # Spark may stage strings as CLOBs, so cast them back to the target types.
        values = {
            n: f'CAST(batch."{n}" AS {_SQL_TYPES[dtype]})'
            for n, dtype in spec.types.items()
        }
        merge_condition = " AND ".join(
            f'kept."{name}" = batch."{name}"' for name in spec.key
        )
        assignments = ", ".join(f'"{name}" = {values[name]}' for name in spec.measures)
        matched_clause = (
            f"WHEN MATCHED THEN UPDATE SET {assignments}" if update_existing else ""
        )
        insert_clause = f"INSERT ({_format_column_list(spec.columns)}) VALUES ({', '.join(values.values())})"
        with self._staged(df.select(*spec.columns), key_lengths) as staging_table:
            merge_clause = f"MERGE INTO {spec.name} kept USING {staging_table} batch ON {merge_condition}"
            self._commit(
                df.sparkSession,
                f"{merge_clause} {matched_clause} WHEN NOT MATCHED THEN {insert_clause}",
            )

    def _save(
        self, df: DataFrame, table: str, mode: str, varchar_lengths: Mapping[str, int]
    ) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        if lengths := {
            name: n for name, n in varchar_lengths.items() if name in df.columns
        }:
            column_types = ", ".join(
                f"{name} VARCHAR({n})" for name, n in lengths.items()
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, mode, dict(self.properties))

    @contextmanager
    def _staged(
        self, df: DataFrame, varchar_lengths: Mapping[str, int]
    ) -> Iterator[str]:
        """Load `df` into a new staging table, yield its name and drop it on exit."""
        staging_table = f"staging_{uuid.uuid4().hex}"
        self._save(df.limit(0), staging_table, "error", varchar_lengths)
        try:
            self._save(df, staging_table, "append", varchar_lengths)
            yield staging_table
        finally:
            self._commit(df.sparkSession, f"DROP TABLE {staging_table}")

    def _connection(self, spark: SparkSession) -> closing[Any]:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _commit(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read(
        self, spark: SparkSession, table: str, partition_col: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel ranges if a date or integer `partition_col` is given."""
        reader = spark.read.format("jdbc").options(url=self.url, **self.properties)
        if partition_col is None:
            return reader.options(dbtable=table, fetchsize=self.batch_size).load()
        bounds_query = f'(SELECT MIN("{partition_col}") AS lo, MAX("{partition_col}") AS hi FROM {table}) bounds'
        lower_bound, upper_bound = reader.option("dbtable", bounds_query).load().first()
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=self.connections,
            )
        return reader.options(dbtable=table, fetchsize=self.batch_size).load()


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by `spark.meteolake.jdbc.url`.

    In local mode the setting is optional. The fallback is a new in-memory Derby database embedded
    in the driver JVM, which opens no port and is not visible to other processes.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise write a log file into the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:memory:meteolake_{uuid.uuid4().hex};create=true")
