"""Naive pure-Python reference implementations of the document-parsing queries.

Each takes a folder of captured tables, parses documents with the standard library and returns
the expected rows.
"""

import csv
import hashlib
import io
import json
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Context, Decimal
from html.parser import HTMLParser
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from meteolake.schemas import DAILY, DIAS, FORECASTS, MONTHLY, PREDICCION, STATIONS
from tests.support import connect_duckdb, to_records, to_sorted_tuples

SPACE = " \t\r\n"
NOT_JSON = object()
BY_PERIOD = ("prob_precipitacion", "viento_velocidad", "racha_max", "cota_nieve_prov")


class Number(str):
    """A JSON number preserved as its source text."""


def read_captured_rows(folder, name):
    """Return a captured table's rows, deduplicated by key and sorted oldest first."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    key_col, time_col = table.column_names[:2]
    rows = {row[key_col]: row for row in table.to_pylist()}
    return sorted(rows.values(), key=lambda row: (row[time_col], row[key_col]))


def is_number(text):
    return bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(SPACE)))


def normalize_number(text, decimal_comma=False):
    if not (text or "").strip(SPACE):
        return None
    cleaned = text.replace(".", "").replace(",", ".") if decimal_comma else text
    if not is_number(cleaned):
        return text
    return (
        format(Decimal(cleaned).normalize(Context(prec=999)), "f")
        if Decimal(cleaned)
        else "0"
    )


def parse_json(text):
    """Parse JSON, or return NOT_JSON. Objects become tuples of pairs to preserve duplicate keys."""
    try:
        return json.loads(
            text,
            object_pairs_hook=tuple,
            parse_int=Number,
            parse_float=Number,
            parse_constant=int,
        )
    except (TypeError, ValueError):
        return NOT_JSON


def lowered(pairs):
    return {key.lower(): value for key, value in pairs}


def parse_responses(folder):
    for response in read_captured_rows(folder, "api_responses"):
        body = parse_json(response["body"])
        status = dict(body).get("estado") if isinstance(body, tuple) else None
        status = float(status) if isinstance(status, Number) else None
        response["records"] = []
        if (
            body
            and isinstance(body, list)
            and all(isinstance(item, tuple) for item in body)
        ):
            response.update(outcome="ok", records=[lowered(item) for item in body])
        elif body == [] or status == 404:
            response["outcome"] = "empty"
        elif (
            status == 429
            or body is NOT_JSON
            and "429 Too Many Requests" in str(response["body"])
        ):
            response["outcome"] = "throttled"
        else:
            response["outcome"] = "failed"
        yield response


def group_records_by_year(response):
    records_by_year = defaultdict(list)
    for record in response["records"]:
        year_match = re.match(r"([0-9]{4})-", record.get("fecha") or "")
        if response["dataset"] == "MES":
            records_by_year[response["first_year"]].append(record)
        elif (
            year_match
            and response["first_year"] <= int(year_match[1]) <= response["last_year"]
        ):
            records_by_year[int(year_match[1])].append(record)
    return records_by_year


def get_answered_years(response):
    years = range(response["first_year"], response["last_year"] + 1)
    is_answered = response["outcome"] in ("ok", "empty")
    return [
        (response["dataset"], response["base"], year) for year in years if is_answered
    ]


def explode_payloads(folder):
    for response in parse_responses(folder):
        metadata = {
            name: response[name]
            for name in ("response_id", "dataset", "base", "outcome")
        }
        for record_no, record in list(enumerate(response["records"], 1)) or [(0, {})]:
            n_fields = sum(
                v is not None and bool(str(v).strip(SPACE)) for v in record.values()
            )
            yield dict(
                metadata,
                record_no=record_no,
                fecha=record.get("fecha"),
                n_fields=n_fields,
            )


def get_landed_history(folder, dataset, skipped=()):
    """Yield the records remaining in the lake after overwrites, in load order."""
    files = {}
    for response in parse_responses(folder):
        request_key = response["dataset"], response["base"], response["first_year"]
        if response["dataset"] == dataset.name and request_key not in skipped:
            for year, records in group_records_by_year(response).items():
                files.pop((response["base"], year), None)
                files[response["base"], year] = records
    for (base, year), records in files.items():
        for record in records:
            values = {
                name: normalize_number(record.get(name), dataset is DAILY)
                for name in dataset.fields
            }
            yield dict(values, base=base, file_year=year, fecha=record.get("fecha"))


def collect_daily_history(folder):
    return get_landed_history(folder, DAILY)


def collect_monthly_history(folder):
    return get_landed_history(folder, MONTHLY)


clean_observations = collect_daily_history


def record_coverage(folder):
    latest = {
        key: response
        for response in parse_responses(folder)
        for key in get_answered_years(response)
    }
    for (dataset, base, year), response in latest.items():
        coverage = {
            "response_id": response["response_id"],
            "n_rows": len(group_records_by_year(response)[year]),
        }
        yield dict(coverage, dataset=dataset, base=base, file_year=year)


def stream_collection_health(folder):
    hourly_counts = defaultdict(Counter)
    for response in parse_responses(folder):
        hour = response["fetched_at"].replace(minute=0, second=0, microsecond=0)
        counts = {response["outcome"]: 1, "records": len(response["records"])}
        hourly_counts[response["dataset"], hour].update(counts)
    for (dataset, hour), counts in hourly_counts.items():
        names = ("ok", "empty", "throttled", "failed", "records")
        yield dict(
            {f"n_{name}": counts[name] for name in names},
            dataset=dataset,
            hour_start=hour,
        )


def flatten_nested(folder):
    def flatten(node, keys):
        if not isinstance(node, (tuple, list)):
            return {
                "_".join(keys): str(node).lower() if isinstance(node, bool) else node
            }
        children = node if isinstance(node, tuple) else enumerate(node)
        flattened = (flatten(child, [*keys, str(key)]) for key, child in children)
        return {path: value for leaves in flattened for path, value in leaves.items()}

    for response in read_captured_rows(folder, "api_responses"):
        body = parse_json(response["body"])
        if isinstance(body, (tuple, list)):
            for path, value in flatten(body, []).items():
                yield dict(
                    response_id=response["response_id"],
                    leaf_path=path,
                    leaf_value=value,
                )


def lake_files(folder):
    """Return the JSON objects in the latest version of each lake file, keyed by path."""
    bodies = {
        file["file_path"]: file["body"]
        for file in read_captured_rows(folder, "lake_files")
    }
    return {
        path: [
            line
            for line in map(parse_json, body.split("\n"))
            if isinstance(line, tuple)
        ]
        for path, body in bodies.items()
    }


def read_raw_rows(folder, dataset):
    partition_pattern = "".join(
        f"{name}=(?P<{name}>[^/]*)/" for name in dataset.folders
    )
    for path, objects in lake_files(folder).items():
        if match := re.fullmatch(
            rf"{dataset.name}/{partition_pattern}[^/]*\.json\.gz", path
        ):
            partition_values = match.groupdict()
            if "year" in partition_values:
                partition_values["file_year"] = int(partition_values.pop("year"))
            for record in map(lowered, objects):
                yield partition_values | {
                    name: record.get(name) for name in dataset.fields
                }


def read_raw_daily(folder):
    return read_raw_rows(folder, DAILY)


def read_raw_monthly(folder):
    return read_raw_rows(folder, MONTHLY)


def read_raw_forecasts(folder):
    return read_raw_rows(folder, FORECASTS)


def read_raw_stations(folder):
    for row in read_raw_rows(folder, STATIONS):
        yield row | {
            n: row[n] and float(row[n]) for n in ("latitud", "longitud", "altitud")
        }


def discover_dataset(folder):
    values_by_column = defaultdict(list)
    partition_columns = set()
    for path, objects in lake_files(folder).items():
        dataset, *folders = path.rsplit("/", 1)[0].split("/")
        for pairs in objects if path.endswith(".json.gz") else []:
            partition_columns |= {
                (dataset, name.split("=")[0]) for name in folders if "=" in name
            }
            for key, value in pairs:
                values_by_column[dataset, key.lower()] += (
                    [] if value is None else [value]
                )
    for column in partition_columns | set(values_by_column):
        values = [] if column in partition_columns else values_by_column[column]
        dtype = "string"
        if values and all(isinstance(value, Number) for value in values):
            dtype = (
                "bigint"
                if all(value.lstrip("-").isdigit() for value in values)
                else "double"
            )
        row = {"dataset": column[0], "column_name": column[1]}
        yield dict(row, data_type=dtype, is_partition=column in partition_columns)


def resume_history_collection(folder):
    existing_counts = Counter()
    for path, objects in lake_files(folder).items():
        if match := re.fullmatch(
            r"(DIA|MES)/base=(.*)/year=(\d{4})(\.txt|/.*\.json)\.gz", path
        ):
            existing_counts[match[1], match[2], int(match[3])] += len(objects)
    state = {key: (count, "kept") for key, count in existing_counts.items()}
    for response in parse_responses(folder):
        request_key = (response["dataset"], response["base"], response["first_year"])
        if request_key not in existing_counts or request_key[2] in (2023, 2024):
            for key in get_answered_years(response):
                state.setdefault(key, (0, "new"))
                if records := group_records_by_year(response)[key[2]]:
                    state[key] = (
                        len(records),
                        "rewritten" if key in existing_counts else "new",
                    )
    columns = ("dataset", "base", "file_year", "n_records", "status")
    return [dict(zip(columns, key + value)) for key, value in state.items()]


def forecast_day(element):
    row = {"fecha": element.get("fecha").strip(SPACE)}
    for name in PREDICCION.measures:
        path = re.sub(r"_(maxima|minima|velocidad)$", r"/\1", name)
        texts = [
            "".join(node.itertext()).strip(SPACE) for node in element.findall(path)
        ] or [""]
        if name in BY_PERIOD and not is_number(texts[0]):
            texts = [max(filter(is_number, texts), key=Decimal, default="")]
        row[name] = normalize_number(texts[0])
    return row


def parse_forecast_documents(folder, table="forecast_docs"):
    """Yield the documents that produce forecast rows, with `elaborado` and `days` added."""
    for doc in read_captured_rows(folder, table):
        try:
            root = ElementTree.fromstring(doc["body"] or "")
        except ElementTree.ParseError:
            continue
        doc["elaborado"] = root.findtext("elaborado", "").strip(SPACE)
        metadata = {
            name: doc[name]
            for name in ("doc_id", "provincia", "municipio", "elaborado")
        }
        doc["days"] = [
            dict(metadata, day_pos=position, **forecast_day(element))
            for position, element in enumerate(root.findall("prediccion/dia"))
            if "fecha" in element.attrib
        ]
        if doc["elaborado"] and doc["days"]:
            yield doc


def extract_forecast_days(folder):
    return [day for doc in parse_forecast_documents(folder) for day in doc["days"]]


def reduce_period_values(folder):
    columns = ("doc_id", "day_pos", *BY_PERIOD)
    return [
        {name: day[name] for name in columns} for day in extract_forecast_days(folder)
    ]


def get_forecast_lake_snapshots(folder):
    """Yield the lake's forecast rows: initially empty, then after each daily run."""
    runs = defaultdict(lambda: defaultdict(dict))
    lake = {}
    for doc in parse_forecast_documents(folder):
        partition_key = doc["elaborado"], doc["provincia"]
        runs[doc["fetched_at"].date()][partition_key][doc["municipio"]] = doc["days"]
    yield []
    for partitions in runs.values():
        lake.update(partitions)
        yield [
            day
            for partition in lake.values()
            for days in partition.values()
            for day in days
        ]


def collect_forecasts(folder):
    *_, days = get_forecast_lake_snapshots(folder)
    return [
        {name: day[name] for name in FORECASTS.folders + FORECASTS.fields}
        for day in days
    ]


def archive_documents(folder):
    archive = {}
    for doc in parse_forecast_documents(folder):
        source = doc["body"].rstrip(SPACE).encode()
        row = {
            n: doc[n] for n in ("elaborado", "provincia", "municipio", "doc_id", "url")
        }
        row.update(n_bytes=len(source), sha256=hashlib.sha256(source).hexdigest())
        archive.setdefault(tuple(row.values())[:3], row)
    return archive.values()


def overwrite_captured_table(connection, table, rows):
    """Replace a captured table's contents with `rows`, using their order as the landing order."""
    schema = connection.sql(f"FROM {table} LIMIT 0").to_arrow_table().schema
    lines = [dict(row, line_id=index, landed_at=0) for index, row in enumerate(rows)]
    connection.register(f"new_{table}", pa.Table.from_pylist(lines, schema))
    connection.execute(f"CREATE OR REPLACE TEMP TABLE {table} AS FROM new_{table}")


def query_raw_lake(folder):
    provinces = defaultdict(list)
    groups = defaultdict(list)
    for station in read_raw_rows(folder, STATIONS):
        provinces[station["indicativo"]] += filter(None, [station["provincia"]])
    for dataset, measure in ((DAILY, "tmax"), (MONTHLY, "tm_max")):
        for row in read_raw_rows(folder, dataset):
            province = min(provinces[row["base"]], default="unknown")
            key = dataset.name, province, str(row["file_year"])
            groups[key].append((row["base"], row[measure]))
    for row in read_raw_rows(folder, FORECASTS):
        key = FORECASTS.name, row["provincia"], row["elaborado"][:10]
        groups[key].append((row["municipio"], row["temperatura_maxima"]))
    for key, readings in groups.items():
        yield dict(
            zip(("dataset", "provincia", "period"), key),
            n_lines=len(readings),
            n_places=len({location for location, _ in readings} - {None}),
            highest=max(
                (float(v) for _, v in readings if is_number(v or "")), default=None
            ),
        )


def restore_forecasts_from_sources(folder):
    rows = [dict(row, restored=False) for row in read_raw_rows(folder, FORECASTS)]
    key_cols = "elaborado", "provincia", "municipio"
    existing_keys = {tuple(row[name] for name in key_cols) for row in rows}
    for path, body in {
        f["file_path"]: f["body"] for f in read_captured_rows(folder, "lake_files")
    }.items():
        match = re.fullmatch(
            r"PREDICCION/elaborado=(.*)/provincia=(.*)/(.*)\.xml\.gz", path
        )
        if match and match.groups() not in existing_keys:
            try:
                root = ElementTree.fromstring(body)
            except ElementTree.ParseError:
                continue
            if root.findtext("elaborado", "").strip(SPACE):
                days = map(forecast_day, root.findall("prediccion/dia[@fecha]"))
                rows += [
                    dict(zip(key_cols, match.groups()), **day, restored=True)
                    for day in days
                ]
    return rows


class SelectorPageParser(HTMLParser):
    """Collects the option values of each `<select>` and the ids inside `<provincia>` elements."""

    def __init__(self, body):
        super().__init__()
        self.options = defaultdict(list)
        self.ids = []
        self.selector = None
        self.open = []
        self.feed(body or "")

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        self.open.append(tag)
        if tag == "select":
            self.selector = attributes.get("id")
        elif tag == "option" and attributes.get("value") is not None:
            self.options[self.selector].append(attributes["value"])

    def handle_endtag(self, tag):
        self.open = self.open[: self.open.index(tag)] if tag in self.open else self.open
        self.selector = None if tag == "select" else self.selector

    def handle_data(self, data):
        if "provincia" in self.open and self.open[-1] == "id":
            self.ids.append(data.strip(SPACE))


def extract_province_codes(folder):
    counts = Counter()
    for row in read_captured_rows(folder, "selector_pages"):
        if row["kind"] == "provincias":
            page = SelectorPageParser(row["body"])
            codes_by_format = {
                "html": page.options["provincia_selector"],
                "xml": page.ids,
            }
            codes = codes_by_format.get(row["fmt"], [])
            counts.update({(row["fmt"], code) for code in codes if code.strip(SPACE)})
    return [
        dict(fmt=fmt, provincia=code, n_pages=n) for (fmt, code), n in counts.items()
    ]


def extract_municipality_codes(folder):
    counts = Counter()
    for row in read_captured_rows(folder, "selector_pages"):
        if row["kind"] == "municipios" and row["provincia"] is not None:
            values = SelectorPageParser(row["body"]).options["localidades_selector"]
            ids = [
                t.strip(SPACE)
                for t in re.findall("(?is)<id>(.*?)</id>", row["body"] or "")
            ]
            codes = {
                "html": [value[-5:] for value in values if "-id" in value],
                "xml": [
                    text[2:] for text in ids if text[:2].lower() == "id" and text[2:]
                ],
            }.get(row["fmt"], [])
            counts.update({(row["fmt"], row["provincia"], code) for code in codes})
    columns = ("fmt", "provincia", "municipio", "n_pages")
    return [dict(zip(columns, (*key, n))) for key, n in counts.items()]


def plan_forecast_requests(folder):
    provinces = {
        (row["fmt"], row["provincia"]) for row in extract_province_codes(folder)
    }
    valid_docs = list(parse_forecast_documents(folder))
    all_docs = read_captured_rows(folder, "forecast_docs")

    def count_fetched_today(docs, municipality):
        municipality_docs = (doc for doc in docs if doc["municipio"] == municipality)
        return sum(
            doc["fetched_at"].date() == date(2024, 3, 31) for doc in municipality_docs
        )

    for row in extract_municipality_codes(folder):
        if row["fmt"] == "html" and ("html", row["provincia"]) in provinces:
            municipality = row["municipio"]
            issue_times = [
                doc["elaborado"]
                for doc in valid_docs
                if doc["municipio"] == municipality
            ]
            yield {
                "provincia": row["provincia"],
                "municipio": municipality,
                "n_fetches": count_fetched_today(all_docs, municipality),
                "done": count_fetched_today(valid_docs, municipality) > 0,
                "last_elaborado": max(issue_times, default=None),
            }


def parse_transfer_file(file):
    """Return a file's rows keyed by (base, fecha). Raise ValueError if the file is invalid."""
    reader = csv.reader(
        io.StringIO(file["body"] or "", newline=""), delimiter=file["sep"]
    )
    header, *data_rows = [fields for fields in reader if fields]
    if not {"base", "fecha"} <= set(header) <= set(DIAS.columns) or len(
        set(header)
    ) < len(header):
        raise ValueError("bad header")
    rows = {}
    for fields in data_rows:
        record = {
            name: field for name, field in zip(header, fields, strict=True) if field
        }
        base = record.pop("base", None)
        day = record.pop("fecha", "")
        if not base or not re.fullmatch(r"\d{4}-\d\d-\d\d", day) or (base, day) in rows:
            raise ValueError("bad key")
        if (
            not all(map(is_number, record.values()))
            or not float(record.get("dir", 0)).is_integer()
        ):
            raise ValueError("bad number")
        row = dict.fromkeys(DIAS.measures) | {
            name: float(value) for name, value in record.items()
        }
        rows[base, day] = dict(row, base=base, fecha=date.fromisoformat(day))
    return rows


def load_transfer_files(folder):
    table = {}
    for file in read_captured_rows(folder, "transfer_files"):
        try:
            rows = parse_transfer_file(file)
        except ValueError:
            continue
        table.update(
            {key: dict(row, file_id=file["file_id"]) for key, row in rows.items()}
        )
    return table.values()


def fit_month_levels(readings):
    """Fit one province's (station, month, value) rows with a full design matrix."""
    stations, station_idx = np.unique([row[0] for row in readings], return_inverse=True)
    months, month_idx = np.unique([row[1] for row in readings], return_inverse=True)
    values = np.array([row[2] for row in readings])
    month_design = np.eye(len(months))[month_idx]
    station_design = np.eye(len(stations))[station_idx]
    counts = month_design.sum(axis=0)

    def average_by_month(columns):
        return (month_design / counts).T @ columns

    # With the month levels projected out, the minimum-norm station offsets have zero mean in
    # every connected component.
    offsets, *_ = np.linalg.lstsq(
        station_design - average_by_month(station_design)[month_idx],
        values - average_by_month(values)[month_idx],
        1e-9,
    )
    adjusted_means = average_by_month(values - offsets[station_idx])
    columns = months, counts.astype(int), average_by_month(values), adjusted_means
    names = ("fecha", "n_stations", "plain_mean", "adjusted_mean")
    return [
        dict(zip(names, row)) for row in zip(*(column.tolist() for column in columns))
    ]
