"""Test helpers for building DataFrames, comparing results and querying capture tables in DuckDB."""

from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteolake.queries.definitions import load_sql_definition
from meteolake.schemas import to_ddl
from meteolake.sources.captures import CAPTURE_BY_DATASET


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    connection.execute(f"SET VARIABLE folder = '{data_dir}'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query_sql_definition(connection, name, query_template="SELECT * FROM {}"):
    """Run a SQL definition as a subquery of `query_template` and return an Arrow table."""
    return connection.sql(
        query_template.format(f"({load_sql_definition(name)})")
    ).to_arrow_table()


def to_records(data):
    """Convert a DataFrame, Arrow table or list to dicts, keeping timestamps timezone-aware."""
    return _to_arrow(data).to_pylist()


def to_sorted_tuples(data, *columns):
    """Return the given columns (all by default) as a sorted list of tuples."""
    tuples = (tuple(row[name] for name in columns or row) for row in to_records(data))
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. Missing columns are null."""
    struct = StructType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema.types)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_capture_df(spark, capture, rows):
    """Create a capture DataFrame. Arrival order is list order unless rows set an id or time."""
    default_timestamp = parse_utc("2024-03-31")
    records = [
        {capture.id: n, capture.time: default_timestamp, **row}
        for n, row in enumerate(rows)
    ]
    return make_df(spark, capture.schema, records)


def make_lines_df(spark, dataset, rows):
    capture = CAPTURE_BY_DATASET[dataset]
    return capture.as_lines(make_capture_df(spark, capture, rows))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_codegen_method_size(df):
    """Return the largest generated method's size in bytes. The JIT skips methods over 8,000."""
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _sort_key(value):
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _to_arrow(data):
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table if isinstance(table, pa.Table) else pa.Table.from_pylist(list(table))


def _sort_table(table):
    """Sort by all columns. Float keys are rounded and come last, as their low bits may differ."""
    exact_keys = [column for column in table.columns if column.type != pa.float64()]
    float_keys = [
        pc.round(column, 6) for column in table.columns if column.type == pa.float64()
    ]
    keys = pa.table(exact_keys + float_keys, names=table.column_names)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same columns and rows, including duplicates, in any order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    columns = actual.column_names
    assert set(columns) == set(expected.column_names), set(columns) ^ set(
        expected.column_names
    )
    expected = pa.table(
        {name: expected[name].cast(actual[name].type) for name in columns}
    )
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in columns:
        left, right = actual[name], expected[name]
        is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        if left.type == pa.float64():
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=tolerance, atol=tolerance
            )
        first_mismatch = np.flatnonzero(
            ~is_equal & pc.or_(left.is_valid(), right.is_valid()).to_numpy()
        )[:1]
        assert not len(first_mismatch), (
            name,
            to_records(actual.take(first_mismatch)),
            to_records(expected.take(first_mismatch)),
        )
