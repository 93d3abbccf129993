"""Generate a small dataset dense in invalid and edge-case values. All data, including corrupt text, is synthetic."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from orderflow.columns import RAW_SCHEMA, SOURCE_COLUMNS
from orderflow.sources import dataset
from tests import rows

NAN, INFINITY = float("nan"), float("inf")

# Each value pool is a pair: (typical values, invalid or edge-case values).
ORDERS = [1, 2, 3, 4, 5, 6, 250_000, 250_001, 700_000_000_007], [-3, 0]
LINES = [1, 2, 3, 4, 7], [None, 0, -1, 3_000_000_000]
QUANTITIES = [1, 2, 3, 40], [None, 0, -5, 100_000]
PRICES = [9.99, 10.0, 12.5, 14.0, 1.005, 2.675], [
    None,
    0.0,
    -0.0,
    -1.005,
    0.000001,
    1250.0,
    NAN,
    INFINITY,
]
AMOUNTS = [19.98, 20.0, 20.01, 20.02, 25.0, 1.01], [
    None,
    0.0,
    -20.0,
    0.004,
    1.005,
    NAN,
    -INFINITY,
]
STATUSES = (
    [
        "Shipped",
        "SHIPPED",
        "In Process",
        "on hold",
        "Disputed",
        "Resolved",
        "Cancelled",
    ],
    [
        None,
        "",
        " Shipped",
        "Shiped",
        "On\xa0Hold",
        "Resolved\t",
        "保留中",
        "shipped📦",
        "devolução",
    ],
)
DATE_TEXTS = (
    [
        "1/15/2023 0:00",
        "02/01/2023 09:05",
        "3/12/2023 2:30",
        "2023-03-31",
        "12/31/2022 23:59",
        "2024-02-29",
    ],
    [
        None,
        "",
        "n/a",
        "2/30/2023 0:00",
        "15/1/2023 0:00",
        "1/15/2023",
        "1/15/2023 24:00",
        "1/15/23 0:00",
    ]
    + [
        " 2023-03-31",
        "2023-03-31\n",
        "2023-3-31",
        "2023-02-29",
        "1/1/1970 0:00",
        "2099-12-31",
    ],
)
DATES = (
    [
        date(2022, 1, 20),
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2023, 1, 28),
        date(2023, 3, 12),
    ],
    [None, date(1970, 1, 1), date(2099, 12, 31)],
)
CLEAN_STATUSES = ["ENVIADO", "CANCELADO", "EM ESPERA", "EM DISPUTA"], [
    None,
    "",
    "enviado",
    "Ｓ",
    "📦",
]
FIELDS = (
    ["1", "2", "3", "17", '"4"'],
    [
        "",
        '""',
        "+5",
        "007",
        "-2",
        " 1",
        "1 un",
        '"1,5"',
        "2.",
        ".5",
        "1e2",
        "1e999",
        "NaN",
        "2d",
        "3000000000",
    ]
    + ["9" * 20 + "x", "2023-01-15"],
)
HEADERS = (
    [
        rows.HEADER,
        rows.HEADER.lower(),
        ",".join(f'"{name}"' for name in SOURCE_COLUMNS),
    ],
    [
        rows.HEADER + ",CHANNEL,NOTE",
        rows.HEADER + ',"a, b",x.y,`tick`,file_id,ano,header,_folder,',
        rows.HEADER.replace("PRICEEACH", " PRICEEACH"),
        "SALES,ORDERDATE,ORDERLINENUMBER,ORDERNUMBER,sales,QUANTITYORDERED,PRICEEACH",
        "note",
    ],
)
LEVELS = [
    "[INFO]",
    "[INFO]",
    "\x1b[94m[INFO]\x1b[0m",
    "\x1b[1;93m[WARNING]\x1b[m",
    "[ERROR]",
], ["[info]"]
MESSAGES = (
    [
        "Abrindo camada Bronze",
        "Abrindo camada Gold",
        "Leitura trouxe {} registros",
        "Falha {} em NÓ {}",
    ]
    + ["Camada Gold encerrada após {}.{} segundos"],
    ["", "Abrindo camada gold", "Abrindo camada Silver\n", "Leitura trouxe 0 registros"]
    + ["Camada Gold encerrada após 3 segundos"],
)
TIME_TEXTS = (
    [
        "2023-03-12 01:59:59",
        "2023-03-12 02:30:00",
        "2023-03-12 03:00:00",
        "2023-11-05 01:30:00",
        "2024-02-29 23:59:59",
    ],
    [
        "2023-02-29 00:00:00",
        "2023-03-12 24:00:00",
        "2023-3-12 01:00:00",
        "2023-03-12T01:00:00",
        "",
    ],
)


class RowGenerator:
    """Generate random rows from the value pools above."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, pool, edge_case_rate=0.2):
        typical, edge_cases = pool
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical
        )

    def key(self):
        """Return an (order, line) key, skewed so that about a third of all rows share one hot key."""
        return (
            (999_999, 1)
            if self.random.random() < 1 / 3
            else (self.pick(ORDERS), self.pick(LINES))
        )

    def source_record(self):
        order, line = self.key()
        values = [
            self.pick(pool)
            for pool in (QUANTITIES, PRICES, AMOUNTS, DATE_TEXTS, STATUSES)
        ]
        date_parts = self.random.choice(
            [(1, 1, 2023), (1, 3, 2023), (0, 0, 0), (None, 1, 2023)]
        )
        return (
            self.pick(([order], [None]), 0.05),
            *values[:2],
            line,
            *values[2:],
            *date_parts,
        )

    def raw(self):
        """Generate raw rows from files that often overlap the previous file. Some arrival times fall in a DST gap."""
        raw_rows, records = [], []
        for file_id in self.random.sample(range(100), 70):
            num_repeated = self.random.choice([0, 0, 4, 6, 6, 9])
            num_new = (
                self.random.randint(0, 2) if num_repeated else self.random.randint(1, 9)
            )
            records = records[max(0, len(records) - num_repeated) :] + [
                self.source_record() for _ in range(num_new)
            ]
            offset = timedelta(
                days=15 * self.random.randint(-4, 12),
                microseconds=self.random.choice([0, 0, 1]),
            )
            raw_rows += [
                (file_id, datetime(2023, 3, 12, 2, 30) + offset, *record)
                for record in records
            ]
        self.random.shuffle(raw_rows)
        return [(ingest_id, *row) for ingest_id, row in enumerate(raw_rows)]

    def clean_row(self):
        order, line = self.key()
        quantity, price, reported_amount, order_date, status = map(
            self.pick, (QUANTITIES, PRICES, AMOUNTS, DATES, CLEAN_STATUSES)
        )
        date_parts = rows.clean_row(dated=order_date)[7:10]
        date_parts = [self.pick(([part], [None]), 0.05) for part in date_parts]
        return (
            order,
            quantity,
            price,
            line,
            reported_amount,
            order_date,
            status,
            *date_parts,
            self.pick(AMOUNTS),
        )

    def clean(self):
        order_lines = [self.clean_row() for _ in range(110)]
        rekeyed_duplicates = [
            (row[0] + 1000, *row[1:]) for row in order_lines if row[0] in (1, 2)
        ]
        return order_lines + order_lines[:15] + rekeyed_duplicates

    def staged(self, existing_rows):
        changes = [self.clean_row() for _ in range(80)] + self.random.sample(
            existing_rows, 30
        )
        return [
            (
                change_id,
                self.random.choice([2, 3, 7]),
                *row,
                self.pick((["web"], [None])),
            )
            for change_id, row in enumerate(changes)
        ]

    def csv_lines(self):
        header = self.pick(HEADERS, 0.5)
        text_values = {
            "orderdate": DATE_TEXTS[0] + ["n/a"],
            "status": STATUSES[0] + ['"Held, credit"', "保留中"],
        }
        records = []
        for _ in range(self.random.randint(0, 8)):
            columns = header.lower().replace('"a, b"', "a").replace('"', "").split(",")
            fields = [
                (
                    self.random.choice(text_values[name])
                    if name in text_values
                    else self.pick(FIELDS, 0.1)
                )
                for name in columns
            ]
            records.append(
                ",".join(self.pick(([fields], [fields[:3], [*fields, "more"], [" "]])))
            )
        return header, records

    def uploads(self):
        contents = [None, "", "\ufeff", "\r\n\n"]
        files = [self.csv_lines() for _ in range(30)]
        for header, records in files + files[:6]:
            newline = self.random.choice(["\n", "\r\n", "\n\r\n"])
            prefix = self.random.choice(["", "", "\ufeff", newline, "\ufeff" + newline])
            shuffled = self.random.sample(records, len(records))
            contents.append(
                prefix
                + newline.join([header, *shuffled])
                + self.random.choice(["", newline])
            )
        arrival_times = [
            datetime(2023, 3, 12, 2, 30, 0, 1),
            datetime(2023, 3, 12, 2, 30),
            datetime(2025, 1, 1),
        ]
        file_ids = self.random.sample(range(-5, 100), len(contents))
        return [
            (file_id, "../a.csv", self.random.choice(arrival_times), text)
            for file_id, text in zip(file_ids, contents)
        ]

    def console_line(self):
        message = self.pick(MESSAGES).format(
            self.random.randint(1, 999), self.random.randint(1, 99)
        )
        entry = f"[{self.pick(TIME_TEXTS, 0.1)}] {self.pick(LEVELS)} {message}"
        return self.pick(([entry], [None, "", "\tem etapa 3", "[2023-03-"]))

    def console(self):
        line_counts = [150, *[self.random.randint(1, 14) for _ in range(40)]]
        lines = [
            (run_id, 2 * i + 1, self.console_line())
            for run_id, count in enumerate(line_counts)
            for i in range(count)
        ]
        return self.random.sample(lines, len(lines)) + lines[::9] + [(99, 1, None)]

    def audit(self):
        messages = ["schema alterado", "schema alterado", "dados atualizados"], [
            "Schema alterado"
        ]
        timestamps = [
            f"2023-03-12 0{hour}:{minute}0:00"
            for hour in range(5)
            for minute in range(6)
        ], TIME_TEXTS[1]
        job_names = ["sales_clean"], ["Sales_clean", "other"]
        return [
            (self.pick(timestamps), "", self.pick(messages), self.pick(job_names))
            for _ in range(130)
        ]


_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}


def write(output_dir, seed=1, empty=False):
    """Write the six Parquet tables to ``output_dir`` and return its path. If ``empty``, write schemas only."""
    generator = RowGenerator(seed)
    clean_rows = generator.clean()
    tables = {
        dataset.RAW_TABLE: (RAW_SCHEMA, generator.raw()),
        dataset.CLEAN_TABLE: (rows.CLEAN_SCHEMA, clean_rows),
        dataset.STAGED_TABLE: (rows.STAGED_SCHEMA, generator.staged(clean_rows)),
        dataset.UPLOADS_TABLE: (rows.UPLOAD_SCHEMA, generator.uploads()),
        dataset.RUN_LOG_TABLE: (rows.RUN_LOG_SCHEMA, generator.console()),
        dataset.AUDIT_TABLE: (rows.AUDIT_SCHEMA, generator.audit()),
    }
    for table, (schema_ddl, table_rows) in tables.items():
        fields = [column.split() for column in schema_ddl.split(",")]
        schema = pa.schema(
            [(name, _ARROW_TYPES.get(dtype, dtype)) for name, dtype in fields]
        )
        records = (
            []
            if empty
            else [dict(zip(schema.names, row, strict=True)) for row in table_rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{table}.parquet"
        )
    return str(output_dir)
