"""Schemas of the raw datasets and warehouse tables: names, keys, types and partitioning.

Column names follow the source feed. `base` is a station, `fecha` a date and `elaborado` a
forecast's issue time. `anio`, `semana` and `lunes` are the ISO year, ISO week and its Monday.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR = 1972
FEED_TIME_ZONE = "Europe/Madrid"
LOOKBACK_DAYS = 10
OUTLOOK_DAYS = 7
MUNICIPALITY_CODE_LENGTH = 5
CODE_LENGTHS = {"provincia": 2, "municipio": MUNICIPALITY_CODE_LENGTH}

# Arrival order of a raw record: its ingestion time, the ID of its source line, response or
# document, and its position in that source. Merges use it to choose which record to keep per key.
ARRIVAL = "arrival"
ARRIVAL_TYPE = "struct<landed_at:timestamp,source_id:bigint,position:bigint>"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema, key and partitioning of a warehouse table.

    `partition_by` returns an expression over key columns, so each key maps to one partition and a
    merge touches only the partitions in its batch. With `keeps_arrival`, each row stores its source
    record's arrival metadata, which lets streaming jobs merge out-of-order records.
    `provenance` lists columns that only some loads write. They are preserved on file rewrites.
    """

    name: str
    key: tuple[str, ...]
    types: Mapping[str, str]
    partition_by: Callable[[], Column] | None = None
    keeps_arrival: bool = False
    provenance: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def measures(self) -> tuple[str, ...]:
        """The non-key columns."""
        return tuple(name for name in self.types if name not in self.key)

    @property
    def stored_types(self) -> Mapping[str, str]:
        return (
            {**self.types, ARRIVAL: ARRIVAL_TYPE} if self.keeps_arrival else self.types
        )


@dataclass(frozen=True, eq=False)
class Dataset:
    """A raw dataset: its lake directory, partition columns, record fields and target table."""

    name: str
    folders: tuple[str, ...]
    fields: tuple[str, ...]
    table: TableSpec


def parse_ddl(ddl: str) -> dict[str, str]:
    """Parse a DDL string such as `base string, fecha date` into a name-to-type mapping."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


def _year_partition() -> Column:
    """Partition history by year, since it is reloaded a year at a time."""
    return F.year("fecha")


def _week_partition() -> Column:
    """Partition both forecasts and their rollup by week, so each week refreshes independently."""
    return F.trunc("fecha", "week")


BASES = TableSpec(
    "bases",
    key=("id",),
    types=parse_ddl("""id string, provincia string, nombre string, indsinop string,
        latitud double, longitud double, altitud double"""),
)

# dir: tens of degrees. hora*: HH.MM, or -1 for multiple occurrences. prec: mm. pres*: hPa.
# racha (gust) and velmedia: m/s. sol: hours. t*: degrees Celsius.
DIAS = TableSpec(
    "dias",
    key=("base", "fecha"),
    types=parse_ddl("""base string, fecha date, dir int,
        horapresmax double, horapresmin double, horaracha double, horatmax double, horatmin double,
        prec double, presmax double, presmin double, racha double, sol double,
        tmax double, tmed double, tmin double, velmedia double"""),
    partition_by=_year_partition,
    keeps_arrival=True,
)
CLOCK_COLUMNS = ("horapresmax", "horapresmin", "horaracha", "horatmax", "horatmin")

# e: vapour pressure in 0.1 hPa. hr: humidity in %. n_*, np_*, nt_*, nv_*, nw_*: day counts.
# p_mes: mm. q_*: hPa. ti_*, tm_*, ts_*: degrees Celsius. w_med: km/h. w_rec: km.
MESES = TableSpec(
    "meses",
    key=("base", "fecha"),
    types=parse_ddl(
        """base string, fecha date, e int, evap int, glo int, hr int, inso double,
        n_cub int, n_des int, n_fog int, n_gra int, n_llu int, n_nie int, n_nub int, n_tor int,
        np_001 int, np_010 int, np_100 int, np_300 int, nt_00 int, nt_30 int,
        nv_0050 int, nv_0100 int, nv_1000 int, nw_55 int, nw_91 int,
        p_mes double, p_sol int, q_mar double, q_med double,
        ti_max double, tm_max double, tm_mes double, tm_min double,
        ts_10 double, ts_20 double, ts_50 double, ts_min double, w_med int, w_rec int"""
    ),
    partition_by=_year_partition,
    keeps_arrival=True,
)
MONTHLY_EXTREMES = ("p_max", "q_max", "q_min", "ta_max", "ta_min", "w_racha")

# viento_velocidad and racha_max: m/s. cota_nieve_prov (snow level): m. estado_cielo: sky code.
_FORECAST_MEASURES = parse_ddl("""prob_precipitacion int, viento_velocidad double,
    temperatura_maxima int, temperatura_minima int,
    humedad_relativa_maxima int, humedad_relativa_minima int, estado_cielo int,
    sens_termica_maxima int, sens_termica_minima int,
    racha_max double, uv_max int, cota_nieve_prov int""")
WIND_COLUMNS = ("viento_velocidad", "racha_max")

PREDICCION = TableSpec(
    "prediccion",
    key=("elaborado", "fecha", "municipio"),
    types=parse_ddl("elaborado timestamp, fecha date, municipio string")
    | _FORECAST_MEASURES,
    partition_by=_week_partition,
    keeps_arrival=True,
    provenance=parse_ddl("origin string, doc_id bigint"),
)

MUN_PREDICCION = TableSpec(
    "mun_prediccion",
    key=("municipio", "fecha"),
    types=parse_ddl("provincia string, municipio string, fecha date")
    | _FORECAST_MEASURES,
    partition_by=_week_partition,
)

_PROVINCE_MEASURES = parse_ddl(
    """e double, hr double, prec double, presmax double, presmin double, q_mar double,
    racha double, sol double, tmax double, tmed double, tmin double, velmedia double"""
)

PROV_DIAS = TableSpec(
    "prov_dias",
    key=("provincia", "fecha"),
    types=parse_ddl("provincia string, fecha date") | _PROVINCE_MEASURES,
)

PROV_SEMANAS = TableSpec(
    "prov_semanas",
    key=("provincia", "anio", "semana"),
    types=parse_ddl("provincia string, anio int, semana int, lunes date")
    | _PROVINCE_MEASURES
    | parse_ddl(
        "tmed_desviacion double, tmax_desviacion double, tmin_desviacion double"
    ),
)

STATIONS = Dataset("BASES", (), ("indicativo", *BASES.measures), BASES)
DAILY = Dataset("DIA", ("base", "year"), ("fecha", *DIAS.measures), DIAS)
MONTHLY = Dataset(
    "MES", ("base", "year"), ("fecha", *MESES.measures, *MONTHLY_EXTREMES), MESES
)
FORECASTS = Dataset(
    "PREDICCION",
    ("elaborado", "provincia"),
    ("municipio", "fecha", *PREDICCION.measures),
    PREDICCION,
)
HISTORY = (DAILY, MONTHLY)
RAW_DATASETS = (STATIONS, *HISTORY, FORECASTS)
