"""Test CSV and JDBC round trips, using a database embedded in the test JVM."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meteolake.functions.rows import arrival
from meteolake.schemas import ARRIVAL, BASES, CODE_LENGTHS, DIAS, parse_ddl, to_ddl
from meteolake.sources.csv import export_csv, load_csv
from meteolake.sources.jdbc import get_configured_database
from tests.odd_captures import NAMES
from tests.support import assert_same_rows, make_df, to_sorted_tuples, parse_utc

COLUMN_TYPES = parse_ddl("nombre string, base string, prec double")


@pytest.mark.parametrize("delimiter", [",", ";", "\t"])
def test_csv_round_trip_preserves_values(spark, tmp_path, delimiter):
    names = [*NAMES, "a;b\tc", "x" * 5000, "\\N", "null", '"']
    df = make_df(
        spark, to_ddl(COLUMN_TYPES), [(name, "0008", 1e-7) for name in names]
    ).repartition(3)
    export_csv(df, str(tmp_path / "csv"), delimiter)
    reordered_types = dict(reversed(COLUMN_TYPES.items()))
    assert_same_rows(
        load_csv(spark, str(tmp_path / "csv"), reordered_types, delimiter), df
    )


@pytest.mark.parametrize(
    "files, complaint",
    [
        ([], "no CSV files"),
        (["base,wet\n1,2"], "columns that the table lacks"),
        (["base,prec\n1,much"], "prec is no double"),
        (["base,prec\n1,2", "prec,base\n1,2"], "header does not conform"),
    ],
)
def test_load_csv_raises_on_missing_files_or_schema_mismatch(
    spark, tmp_path, files, complaint
):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        load_csv(spark, str(tmp_path), COLUMN_TYPES).collect()


def test_publish_supports_append_and_replace_modes(spark):
    days = [("08", date(1972, 1, 1), None), ("28", date(2024, 3, 31), 0.09)]
    df = make_df(spark, "provincia string, fecha date, prec double", days)
    database = get_configured_database(spark)
    for mode, n_copies in (("append", 1), ("append", 2), ("replace", 1)):
        database.publish(df, "prov_dias", mode, CODE_LENGTHS)
        assert to_sorted_tuples(database.read(spark, "prov_dias", "fecha")) == sorted(
            days * n_copies
        )


def test_failed_publish_preserves_existing_rows(spark):
    database = get_configured_database(spark)
    df = spark.range(100, numPartitions=4)
    database.publish(df, "numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        database.publish(df.selectExpr("id DIV (99 - id) AS id"), "numbers")
    assert_same_rows(database.read(spark, "numbers"), df)


def upsert_daily_rows(warehouse, directions_by_year):
    days = [
        ("A", date(year, 1, 1), direction)
        for year, direction in directions_by_year.items()
    ]
    ordinal_col = F.lit(1).cast("long")
    arrival_col = arrival(F.lit(parse_utc("2024-01-01")), ordinal_col, ordinal_col)
    warehouse.table(BASES).upsert(make_df(warehouse.spark, BASES, [("A", "01")]))
    warehouse.table(DIAS).upsert(
        make_df(warehouse.spark, DIAS, days).withColumn(ARRIVAL, arrival_col)
    )
