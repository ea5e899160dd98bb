"""Transform raw lines into typed rows, deduplicated by key.

Every dataset follows the same steps: parse keys and drop invalid lines, deduplicate by arrival
order, then decode the measures. Decoding last means that a file is decoded only once, however many
times it has landed. The `get_rejected_*` functions return the lines that a load must quarantine.

Loads shuffle every measure, so they set `decode_first`: numbers take a third less shuffle space
than the raw strings. An initial load has no existing rows to merge with, so it also sets
`in_slices` to get output already partitioned for writing. Neither option changes the resulting rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import dates, weather
from meteolake.functions.numbers import number, whole_number
from meteolake.functions.rows import first_matching_condition
from meteolake.functions.text import has_content
from meteolake.operators import cleaning
from meteolake.operators.joins import skewed_join
from meteolake.operators.merge import PRECEDENCE, newest, oldest
from meteolake.operators.provinces import resolve_province_codes
from meteolake.operators.slices import deduplicate_in_slices
from meteolake.schemas import (
    ARRIVAL,
    BASES,
    CLOCK_COLUMNS,
    DAILY,
    FORECASTS,
    MONTHLY,
    MUNICIPALITY_CODE_LENGTH,
    PREDICCION,
    STATIONS,
    WIND_COLUMNS,
    Dataset,
    TableSpec,
)

INVALID_COUNT_COLUMN = "n_misfits"

_DECODER_BY_TYPE = {"int": whole_number, "double": number}
_DECODER_BY_NAME = {
    "prec": weather.precipitation,
    **dict.fromkeys(CLOCK_COLUMNS, weather.clock_time),
    **dict.fromkeys(WIND_COLUMNS, weather.wind_speed),
}


def decode(table: TableSpec, name: str, raw: Column) -> Column:
    """Decode a raw string as the table's measure `name`, returning null if it is invalid."""
    return _DECODER_BY_NAME.get(name, _DECODER_BY_TYPE[table.types[name]])(raw)


@cache
def _decode_measure_columns(table: TableSpec) -> Sequence[Column]:
    return [decode(table, name, F.col(name)).alias(name) for name in table.measures]


@cache
def _count_invalid_values(table: TableSpec) -> Column:
    """Count values in the `raw` array that failed to decode, ignoring blanks and known sentinels."""
    names = F.lit(list(table.measures))
    raw = F.col("raw")
    undecoded_values = [
        F.when(F.isnull(name), raw[index]) for index, name in enumerate(table.measures)
    ]

    def is_invalid(text: Column, index: Column) -> Column:
        if table is PREDICCION:
            return has_content(text) & (text != weather.NO_DATA_TOKEN)
        return has_content(text) & (
            (text != weather.ACCUMULATED_TOKEN) | (names[index] != "prec")
        )

    # Higher-order functions are interpreted, so skip the filter for the many fully decoded lines.
    n_invalid = F.size(F.filter(F.array(*undecoded_values), is_invalid))
    return F.when(F.coalesce(*undecoded_values).isNull(), 0).otherwise(n_invalid)


def decode_measures(
    lines: DataFrame, table: TableSpec, count_misfits: bool = False
) -> DataFrame:
    """Select the key, decoded measures and ordering columns, optionally counting invalid values."""
    order_columns = [ARRIVAL, PRECEDENCE] if PRECEDENCE in lines.columns else [ARRIVAL]
    columns = [*table.key, *_decode_measure_columns(table), *order_columns]
    if not count_misfits:
        return lines.select(*columns)
    with_raw_df = lines.select(*columns, F.array(*table.measures).alias("raw"))
    return with_raw_df.withColumn(
        INVALID_COUNT_COLUMN, _count_invalid_values(table)
    ).drop("raw")


def _filter_rejected(
    lines: DataFrame, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    return lines.withColumn("reason", first_matching_condition(rejection_rules)).filter(
        F.col("reason").isNotNull()
    )


def convert_stations(inventory: DataFrame, province_keys: DataFrame) -> DataFrame:
    """Convert inventory lines to use province codes, decimal coordinates and numeric altitudes."""
    converted_df = cleaning.convert_coordinates(inventory).withColumn(
        "altitud", number(F.col("altitud"))
    )
    return resolve_province_codes(converted_df, province_keys, output="provincia")


def filter_valid_stations(lines: DataFrame) -> DataFrame:
    """Keep converted inventory lines that have an id and a known province."""
    return lines.withColumnRenamed("indicativo", "id").filter(
        F.col("id").isNotNull() & F.col("provincia").isNotNull()
    )


def curate_stations(lines: DataFrame) -> DataFrame:
    """Return the latest valid record for each station from converted inventory lines."""
    return newest(filter_valid_stations(lines), BASES.key).select(*BASES.columns)


def get_rejected_stations(lines: DataFrame) -> DataFrame:
    return _filter_rejected(
        lines,
        {
            "no_id": F.col("indicativo").isNull(),
            "unknown_province": F.col("provincia").isNull(),
        },
    )


def filter_known_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep rows whose `base` matches a station id.

    Station ids are unique, so this inner join acts as a semi join. Catalyst would push an actual
    semi join below the deduplication step that reduces station skew.
    """
    return df.join(stations.select(F.col("id").alias("base")), "base")


def flag_unknown_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `is_unknown`, which is true when `base` does not match any station id."""
    known_stations = stations.select(
        F.col("id").alias("base"), F.lit(False).alias("is_unknown")
    )
    return skewed_join(df, known_stations, "base", how="left").fillna(
        {"is_unknown": True}
    )


def filter_valid_history(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse daily or monthly dates and keep lines with a valid key and at least one raw measure."""
    parsed_df = cleaning.parse_periods(
        lines, "fecha", "day" if dataset is DAILY else "month"
    )
    return cleaning.drop_empty_records(
        parsed_df, dataset.table.key, dataset.table.measures
    )


def get_latest_history(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest valid line per station and day or month, including unknown stations."""
    return newest(filter_valid_history(lines, dataset), dataset.table.key)


def curate_history(
    lines: DataFrame,
    stations: DataFrame,
    dataset: Dataset,
    count_misfits: bool = False,
    decode_first: bool = False,
    in_slices: bool = False,
) -> DataFrame:
    """Return one typed row per known station and day or month, using the latest valid line."""
    if decode_first or in_slices:
        decoded_df = decode_measures(
            filter_valid_history(lines, dataset), dataset.table, count_misfits
        )
        if in_slices:
            matched_df = filter_known_stations(decoded_df, stations)
            return deduplicate_in_slices(
                matched_df, dataset.table, "base", newest
            ).drop(PRECEDENCE)
        return filter_known_stations(
            newest(decoded_df, dataset.table.key), stations
        ).drop(PRECEDENCE)
    latest_df = filter_known_stations(get_latest_history(lines, dataset), stations)
    return decode_measures(latest_df.drop(PRECEDENCE), dataset.table, count_misfits)


def curate_daily(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the rows of the `dias` table."""
    return curate_history(lines, stations, DAILY).drop(ARRIVAL)


def curate_monthly(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the rows of the `meses` table, excluding annual summaries and the six extremes."""
    return curate_history(lines, stations, MONTHLY).drop(ARRIVAL)


def has_invalid_period(dataset: Dataset) -> Column:
    """Check whether a raw history line has an unparseable `fecha`. Annual summaries are valid."""
    text = F.col("fecha")
    if dataset is DAILY:
        return dates.parse_day(text).isNull()
    return dates.parse_month(text).isNull() & ~dates.is_annual_summary(text)


def get_rejected_history(
    lines: DataFrame, stations: DataFrame, dataset: Dataset
) -> DataFrame:
    rejection_rules = {
        "bad_date": has_invalid_period(dataset),
        "unknown_station": F.col("is_unknown"),
    }
    return _filter_rejected(
        flag_unknown_stations(lines, stations), rejection_rules
    ).drop("is_unknown")


def filter_valid_forecasts(lines: DataFrame) -> DataFrame:
    """Parse forecast keys and keep lines with a valid key and at least one raw measure."""
    parsed_df = cleaning.parse_periods(
        cleaning.localize_issue_times(lines), "fecha", "day"
    )
    return cleaning.drop_empty_records(
        parsed_df.filter(F.length("municipio") <= MUNICIPALITY_CODE_LENGTH),
        PREDICCION.key,
        PREDICCION.measures,
        null_tokens=[weather.NO_DATA_TOKEN],
    )


def curate_forecasts(
    lines: DataFrame,
    count_misfits: bool = False,
    decode_first: bool = False,
    in_slices: bool = False,
) -> DataFrame:
    """Return one typed row per issue time, day and municipality, using the earliest valid line."""
    if decode_first or in_slices:
        decoded_df = decode_measures(
            filter_valid_forecasts(lines), PREDICCION, count_misfits
        )
        if in_slices:
            return deduplicate_in_slices(
                decoded_df, PREDICCION, "municipio", oldest
            ).drop(PRECEDENCE)
        return oldest(decoded_df, PREDICCION.key).drop(PRECEDENCE)
    earliest_df = oldest(filter_valid_forecasts(lines), PREDICCION.key)
    return decode_measures(earliest_df.drop(PRECEDENCE), PREDICCION, count_misfits)


def get_rejected_forecasts(lines: DataFrame, **extra_rules: Column) -> DataFrame:
    code = F.col("municipio")
    return _filter_rejected(
        lines,
        {
            "bad_issue_time": dates.parse_issue_time(F.col("elaborado")).isNull(),
            "bad_date": dates.parse_day(F.col("fecha")).isNull(),
            "bad_municipality": code.isNull()
            | (F.length(code) > MUNICIPALITY_CODE_LENGTH),
            **extra_rules,
        },
    )


def fault_counts(lines: DataFrame, stations: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the lines that a load would reject or that contain invalid values, by `reason`."""
    if dataset is STATIONS:
        return get_rejected_stations(lines).groupBy("reason").count()
    if dataset is FORECASTS:
        rejected_df = get_rejected_forecasts(lines)
        valid_df = filter_valid_forecasts(lines)
    else:
        rejected_df = get_rejected_history(lines, stations, dataset)
        valid_df = filter_valid_history(lines, dataset)
    invalid_count_df = decode_measures(valid_df, dataset.table, count_misfits=True).agg(
        F.lit("bad_value"), F.count_if(F.col(INVALID_COUNT_COLUMN) > 0)
    )
    return (
        rejected_df.groupBy("reason")
        .count()
        .union(invalid_count_df)
        .filter(F.col("count") > 0)
    )
