"""Small capture tables of edge-case rows. All data, including malformed text, is synthetic."""

import json
import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from meteolake.schemas import CLOCK_COLUMNS, DIAS, MESES, MONTHLY_EXTREMES, PREDICCION
from meteolake.sources import captures
from tests.support import parse_utc

IDS = ["0008", "8", "2089D", "2089d", "a b", "10%25", "Ñ+1", "x:y", "_u", "", " 8"]
VALUES = [
    *("0", "7", "12.0", "-3.5", "+5", "007.50", "30.1", "15.1", "-0", "0.1", "36"),
    *(
        " 4 ",
        "\t2.5\n",
        "99.995",
        "999.995",
        "-0.005",
        "10000",
        "2147483648",
        "-9999.99999",
    ),
    *(
        None,
        None,
        None,
        "",
        " ",
        "NaN",
        "1e3",
        "1d",
        ".5",
        "5.",
        "−3",
        "٣",
        "1,5",
        " 5",
    ),
    *("Ip", "ip", " Ip", "Acum", "nodato", "NoDato", "11n"),
]
TIMES_OF_DAY = [
    "14:30",
    "24",
    "Varias",
    "VARIAS",
    " varias",
    "99:995",
    "1:2:3",
    ":5",
    "",
    None,
]
EXTREMES = [
    "19.7(09)",
    " -1(31) ",
    "0.0(--)",
    "02/17.5(14)",
    "3(9/ago)",
    "4(0)",
    "5(1)(2)",
    None,
]
INVALID_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-1-5",
    "2023-01-05\n",
    " 2023-01-05",
    "0000-01-01",
]
ISSUE_TIMESTAMPS = [
    *(
        "2023-10-29T02:30:00",
        "2024-03-31T02:30:00",
        "2024-03-31T03:30:00",
        "2024-03-19T23:59:59",
    ),
    *(
        "2024-03-09T00:00:00",
        "2024-03-09T00:00:01",
        "2024-03-14T00:30:00",
        "2024-03-27T08:00:00",
    ),
    *(
        "2024-03-13T08:00:00",
        "2024-03-14T24:00:00",
        "2024-03-14 08:00:00",
        "2024-02-30T08:00:00",
    ),
]
MUNICIPALITY_CODES = ["01001", "01002", "02001", "99X01", "1", "", "010011", None]
COORDINATES = [
    *[("400000N", "030000W")] * 7,
    *((f"4000{second:02}N", "030000W") for second in (7, 14, 21, 28, 50)),
    *(("900000N", "000000E"), ("900000N", "450000W"), ("996060N", "995959E")),
    *(("000000S", "000000W"), ("000000N", "000000E")),
    *(("41 07N", "030000W"), (None, ""), ("400000\n", "0300000W")),
]
NAMES = [
    'A, "B"',
    " padded ",
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "#hash",
    '""',
    "",
    None,
]
PROVINCE_NAMES = [
    "Álamo",
    " álamo/Otro ",
    "BREÑA, LA",
    "Breña (La)",
    "Nowhere",
    "",
    None,
]

MALFORMED_JSON = [
    *(
        None,
        "",
        " ",
        "null",
        "404",
        '"429 Too Many Requests"',
        "<h1>429 Too Many Requests</h1>",
    ),
    *(
        "[]",
        " [ ]\n",
        "[] x",
        "[][]",
        "[],",
        "[null]",
        "[{}]",
        "[[]]",
        '[{"a":"1"},2]',
        "{}",
    ),
    *(
        '{"estado":404}',
        '{"estado":404.0}',
        '{"estado":"404"}',
        '{"estado":429}',
        '{"Estado":404}',
    ),
    *(
        '{"estado":404',
        '{"estado":404}}',
        '{"x":{"estado":404}}',
        '{"estado":1,"estado":429}',
    ),
    *('[{"estado":404}]', '[{"estado":404},1]', '{"estado":[404]}'),
    '{"m":"429 Too Many Requests"}',
    *(
        '[{"fecha":"2023-01-01"},',
        '[{"fecha":"2023-01-01"}]]',
        "[{'fecha':'2023-01-01'}]",
    ),
    *(
        '[{"fecha":"2023-01-01","tmax":NaN}]',
        '[{"fecha":"2023-01-01","tmax":tru,"a":"1"}]',
    ),
    *(
        '[{"fecha":"2023-01-01","a":"x\ny","b":"1"}]',
        '[{"a":"\\q"}]',
        '[{"a":"1",}]',
        '[{"a":01}]',
    ),
    *('[{"fecha":"2023-01-01","a":{"b":[1,}}]', '[{"fecha":"2023-01-01","tmax":"1'),
    '{"a":{"b":[1.50,{"c":2e1}]},"a_b_0":-0,"e":[],"n":null,"":{"":true},"t":" x\\u00f1 "}',
]
MALFORMED_JSON_LINES = [
    "",
    "/* note */",
    "[]",
    "{}",
    '{"fecha": "2020',
    '{"a":1}{"a":2}',
    '{"a":01}',
    "7",
]
MALFORMED_CSV = [
    *(
        None,
        "",
        " \n",
        "base,fecha",
        "fecha,tmax\n2024-01-01,1",
        "base,fecha,base\n1,2024-01-01,1",
    ),
    *(
        "base,fecha,wet\n1,2024-01-01,1",
        "base,fecha,\n1,2024-01-01,",
        "Base,fecha\n1,2024-01-01",
    ),
    *(
        "base,fecha\n1,2024-01-01\n1,2024-01-01",
        "base,fecha\n,2024-01-01",
        "base,fecha\n1",
    ),
    *("base,fecha\n1,2024-02-30", "base,fecha,dir\n1,2024-01-01,1.5"),
    "base,fecha\n1,2024-01-01\n ",
    *(
        "base,fecha,sol\n1,2024-01-01, ",
        'base,fecha\n"",2024-01-01',
        "base,fecha\n1,2024-01-01,",
    ),
    *(
        '\n\nbase,fecha\r\n\r\n"a,""b""\n",2024-01-01\r\n',
        'sol,base,fecha\n"", 1 ,"2024-01-02"',
    ),
]


def write_capture(data_dir, capture, rows):
    """Write rows to a Parquet capture table. Missing ids default to the row index."""
    arrow_types = {
        "bigint": pa.int64(),
        "timestamp": pa.timestamp("us", "UTC"),
        "int": pa.int32(),
    }
    columns = (column.split() for column in capture.schema.split(","))
    schema = pa.schema(
        [(name, arrow_types.get(sql_type, pa.string())) for name, sql_type in columns]
    )
    records = [{capture.id: index, **row} for index, row in enumerate(rows)]
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{data_dir}/{capture.name}.parquet"
    )


class EdgeCaseRowGenerator(random.Random):
    """Generate edge-case rows. Each capture table has a method of the same name."""

    def values(self, columns):
        if self.random() < 0.08:
            return {self.choice(columns): self.choice([None, "", "nodato", "Acum"])}
        pools = {
            name: TIMES_OF_DAY if name in CLOCK_COLUMNS else VALUES for name in columns
        }
        return {name: self.choice(pool) for name, pool in pools.items()}

    def day(self):
        start = self.choice([date(2020, 12, 28), date(2022, 12, 29), date(2024, 3, 12)])
        valid_date = str(start + timedelta(self.randrange(8)))
        return self.choice(INVALID_DATES) if self.random() < 0.1 else valid_date

    def folder(self, period):
        period_year = int(period[:4]) if period and period[:2] == "20" else 2023
        file_year = (
            period_year
            if self.random() < 0.9
            else self.choice([1971, 2019, 2023, 2025])
        )
        return {
            "base": self.choice([*IDS, "unlisted"]),
            "file_year": file_year,
            "fecha": period,
        }

    def station_inventory(self):
        for index, coordinates in enumerate(COORDINATES * 3):
            station_id = [*IDS, *"ABCDEFGH", None][index % len(COORDINATES)]
            yield {
                "indicativo": station_id,
                "provincia": self.choice(PROVINCE_NAMES[:3] + PROVINCE_NAMES),
                "nombre": self.choice(NAMES),
                "indsinop": self.choice(["", None, "08001"]),
                "latitud": coordinates[0],
                "longitud": coordinates[1],
                "altitud": self.choice(["100", " 1200.5 ", "-3", "s/d", None]),
            }

    def daily_records(self):
        return (
            self.folder(self.day()) | self.values(DIAS.measures) for _ in range(700)
        )

    def monthly_records(self):
        months = [
            "2020-12",
            "2021-1",
            "2021-01",
            "2022-12",
            "2024-2",
            "2024-03",
            "2023-13",
            "2023",
        ]
        for _ in range(150):
            extremes = {name: self.choice(EXTREMES) for name in MONTHLY_EXTREMES}
            period = self.choice([*months, "2023-0", None])
            yield self.folder(period) | self.values(MESES.measures) | extremes

    def forecast_records(self):
        days = [
            "2024-03-14",
            "2024-03-15",
            "2024-03-28",
            "2024-04-03",
            "2024-04-04",
            "2024-04-07",
        ]
        for _ in range(700):
            key = {
                "elaborado": self.choice(ISSUE_TIMESTAMPS),
                "fecha": self.choice(days * 4 + INVALID_DATES),
            }
            location = {"provincia": "01", "municipio": self.choice(MUNICIPALITY_CODES)}
            yield key | location | self.values(PREDICCION.measures)

    def api_responses(self):
        def make_record(dataset):
            fields = self.values((DIAS if dataset == "DIA" else MESES).measures)
            fields |= {
                "presMax": "1.013,20",
                "FECHA": self.day(),
                "nombre": "X",
                "novel": "1",
            }
            return dict(
                self.sample([*fields.items(), ("fecha", self.day())], len(fields))
            )

        for body in [*MALFORMED_JSON, *[Ellipsis] * 40]:
            dataset, first_year = self.choice(["DIA", "MES"]), self.choice(
                [2020, 2022, 2023, 2024]
            )
            if body is Ellipsis:
                body = json.dumps([make_record(dataset) for _ in range(4)] * 2)
            last_year = first_year + self.choice([0, 1, 3, -1]) * (dataset == "DIA")
            request = {
                "dataset": dataset,
                "first_year": first_year,
                "last_year": last_year,
                "url": "u",
            }
            yield dict(request, base=self.choice([*IDS, "a/b"]), body=body)

    def forecast_day(self):
        def make_elements(tag, count):
            texts = [
                self.choice([*VALUES, "1<!-- c -->2", "<![CDATA[3]]>"])
                for _ in range(count)
            ]
            return "".join(
                f'<{tag} p="1">{t}</{tag}>' if t else f"<{tag}/>" for t in texts
            )

        leaf_tags = (
            "prob_precipitacion",
            "cota_nieve_prov",
            "estado_cielo",
            "racha_max",
            "uv_max",
        )
        parts = [make_elements(tag, self.randrange(4)) for tag in leaf_tags]
        parts += [
            f"<viento>{make_elements('velocidad', self.randrange(2))}</viento>"
            for _ in range(3)
        ]
        for tag in ("temperatura", "sens_termica", "humedad_relativa"):
            extremes = make_elements("maxima", self.randrange(3)) + make_elements(
                "minima", 1
            )
            parts.append(f"<{tag}><dato>1</dato>{extremes}</{tag}>")
        date_attribute = self.choice(
            ['fecha="2024-04-01"', "fecha=' 2024-04-06 '", 'fecha=""', 'nota="x"']
        )
        return f"<dia {date_attribute}>{''.join(self.sample(parts, len(parts)))}</dia>"

    def forecast_docs(self):
        mutations = [
            lambda body: body[: len(body) * 2 // 3],
            lambda body: body + "junk",
            lambda body: body + body,
            lambda body: body.replace("</elaborado>", "</elaborado>&nbsp;"),
            lambda body: f'<?xml version="1.0"?><!-- <x> -->{body}<!-- end --> \n',
            lambda body: self.choice([None, "", "<r/>", "<html><hr></html>"]),
        ]
        for mutate in [*mutations * 2, *[str] * 50]:
            issued_at = self.choice(
                [*ISSUE_TIMESTAMPS[:6], " 2024-03-30T08:00:00\n", "", "a/b=c%"]
            )
            days = "".join(self.forecast_day() for _ in range(self.randrange(4)))
            body = f"<r><elaborado>{issued_at}</elaborado><prediccion>{days}</prediccion></r>"
            location = {
                "provincia": self.choice(["01", "02"]),
                "municipio": self.choice(MUNICIPALITY_CODES[:-1]),
            }
            yield dict(location, url="u", body=mutate(body))

    def damaged_docs(self):
        corruptions = [
            ("</maxima>", "</maxim>"),
            ("</uv_max>", ""),
            ("<r>", "<r>&"),
            ("", ""),
        ]
        for doc in self.forecast_docs():
            yield dict(
                doc, body=doc["body"] and doc["body"].replace(*self.choice(corruptions))
            )

    def selector_pages(self):
        html_options = [
            *(
                '<option value="01">',
                "<OPTION VALUE='02'>",
                "<option value=03>",
                "<option>",
            ),
            *(
                '<option data-value="04" value = " 05">',
                '<option value="">',
                '<option value=" ">',
            ),
            *(
                '<!-- <option value="x-id09999"> -->',
                '<option title="a value=06 >" value="07">',
            ),
            *('<option value="a-id01001">', "<option selected value='b-id01002'>"),
            *(
                '<option value="-id1">',
                '<option value="c-ID01003">',
                '<optgroup value="08">',
            ),
        ]
        xml_entries = [
            *(
                "<provincia><id> 01 </id></provincia>",
                "<PROVINCIA n='1'><ID>02</ID></PROVINCIA>",
            ),
            *(
                "<id>03</id>",
                "<provincia><id/></provincia>",
                "<provincia/>",
                "<id>id</id>",
            ),
            "<!-- <provincia><id>04</id></provincia> -->",
            "<provincias><id>05</id></provincias>",
            *("<ID>\n id01001\n</ID>", "<id>ID0100a</Id>"),
        ]
        id_attributes = ['id="provincia_selector"', "ID='localidades_selector'"]
        id_attributes.append('data-id="provincia_selector"')
        for _ in range(40):
            html = "".join(
                f"<select {attr}>{''.join(self.sample(html_options, 7))}</SELECT>"
                for attr in id_attributes
            )
            fmt = self.choice(["html", "html", "xml", "pdf"])
            body = "".join(self.sample(xml_entries, 6)) if fmt == "xml" else html
            page = {
                "kind": self.choice(["provincias", "municipios"]),
                "fmt": fmt,
                "url": "u",
            }
            page["provincia"] = self.choice(["01", "09", None])
            yield dict(page, body=self.choice([body] * 9 + [None]))

    def lake_files(self):
        records = [
            '{"fecha": "2020-01-01", "prec": 1.50, "presMax": 1e3, "PRESMAX": -0, "sol": null}',
            ' {"fecha": "2020-1", "prec": "Ip", "dir": 7, "x": true, "nombre": "1, \\"2\\"]"}\r',
            '{"municipio": "01001", "uv_max": 10, "e": 12345678901234567890123, "base": 5}',
        ]
        for _ in range(70):
            history_dir = f"{self.choice(['DIA', 'MES'])}/base={self.choice(IDS)}"
            year = self.choice([1972, 2020, 2022, 2023])
            forecast_dir = (
                f"PREDICCION/elaborado={self.choice(ISSUE_TIMESTAMPS[:2])}/provincia=01"
            )
            paths = [f"{history_dir}/year={year}/data.json.gz"] * 3 + [
                f"{history_dir}/year={year}.txt.gz"
            ]
            paths += [
                f"{forecast_dir}/data.json.gz",
                f"{forecast_dir}/1.xml.gz",
                "BASES/data.json.gz",
                "notes",
            ]
            path = self.choice(paths)
            lines = self.choices(records, k=3) + self.sample(MALFORMED_JSON_LINES, 3)
            yield {
                "file_path": path,
                "body": "[]" if ".txt" in path else "\n".join(lines),
            }

    def transfer_files(self):
        yield from ({"sep": ",", "body": body} for body in MALFORMED_CSV)
        for _ in range(10):
            rows = (
                f"{self.choice(VALUES[:12])};2024-01-0{day};1;12.0"
                for day in range(1, 4)
            )
            yield {"sep": ";", "body": "\r\n".join(["tmax;fecha;base;dir", *rows])}


def write_edge_case_captures(data_dir, seed=0):
    lookups = {
        "provinces": {"codigo": ["01", "02"], "nombre": ["Álamo", "Breña, La"]},
        "province_keys": {
            "lookup_name": ["ALAMO", "BREÑA, LA"],
            "codigo": ["01", "02"],
        },
        "province_aliases": {"spelling": ["Breña (La)"], "preferred": ["Breña, La"]},
    }
    for name, columns in lookups.items():
        pq.write_table(pa.table(columns), f"{data_dir}/{name}.parquet")
    generator = EdgeCaseRowGenerator(seed)
    fetch_times = [
        "2024-03-30T23:59:59.999999",
        "2024-03-31T00:00:00",
        "2024-03-31T00:00:00.000001",
    ]
    ingestion_times = [
        "2024-02-29T23:59:59",
        "2024-03-01",
        "2024-03-20",
        "2024-03-27",
        *fetch_times[:1],
    ]
    for capture in (
        value for value in vars(captures).values() if type(value) is captures.Capture
    ):
        timestamps = fetch_times if capture.time == "fetched_at" else ingestion_times
        rows = [
            {
                capture.id: index - 5,
                capture.time: parse_utc(generator.choice(timestamps)),
                **row,
            }
            for index, row in enumerate(getattr(generator, capture.name)())
        ]
        duplicates = (
            [] if capture.id == "file_id" else generator.choices(rows, k=len(rows) // 5)
        )
        write_capture(
            data_dir,
            capture,
            generator.sample(rows + duplicates, len(rows + duplicates)),
        )
