"""Small edge-case tables with nulls, NaN, ties, duplicates, malformed text and a hot key on a third of the rows.

All values are synthetic, including the malformed JSON and CSV.
"""

import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import utc

NAN = float("nan")
TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us", "UTC")

KEYS = [
    None,
    "",
    "007",
    " P1",
    "p1",
    "P‐1",
    "\U0001f50c",
    "Ｐ",
    *(f"P{n}" for n in range(32)),
    *["HOT"] * 20,
]
TIMESTAMPS = [
    None,
    *map(
        utc,
        [
            "1969-12-31 23:59:59.5",
            "2024-01-09 23:59:59",
            "2024-01-10",
            "2024-01-20 12:00",
            "2024-02-02",
        ],
    ),
    *map(
        utc,
        [
            "2024-02-01 23:59:59.999999",
            "2024-02-02 23:59:58",
            "2024-02-02 23:59:59",
            "2024-02-05 23:30",
        ],
    ),
    *map(
        utc,
        [
            "2024-02-06",
            "2024-02-07 23:59:59",
            "2024-02-08",
            "2024-02-09 23:59:59",
            "2024-02-11 04:00",
        ],
    ),
]
SCORES = [
    None,
    NAN,
    -1.0,
    0.0,
    0.01,
    30.0,
    49.99,
    50.0,
    70.0,
    80.0,
    89.995,
    90.0,
    100.0,
]

COLUMN_VALUE_POOLS = {
    "pn": (TEXT, KEYS),
    "pn_clean": (TEXT, [*[None, ""] * 150, "P1", *(f"C{n}" for n in range(60))]),
    "descr": (
        TEXT,
        [
            None,
            "",
            " padded ",
            'a "b", c',
            "two\nlines",
            "dos\r\nline",
            "cr\ronly",
            "tail\\",
            "#µΩ",
        ],
    ),
    "category": (TEXT, [None, "", "Diodes", "DIODES", "Diodes ", *["Relays"] * 4]),
    "manuf": (TEXT, [None, "", "Acme", " ACME", "Bolt"]),
    "inventory": (WHOLE, [None, -5, -1, 0, 0, 0, 1, 7, 10, 100, 250, 4000, 2**40]),
    "moq": (
        REAL,
        [None, NAN, -2.0, -1.0, -0.0, 0.0, 0.5, 1.0, 1.0, 10.0, 25.0, 400.0, 10000.0],
    ),
    "source_type": (
        TEXT,
        [None, "", "Authorized", "Authorized", "authorized", "Authorized ", "Broker"],
    ),
    "datasheet": (TEXT, [None, "", "https://docs.example/a.pdf"]),
    "first_price": (REAL, [None, NAN, -1.0, 0.0, 0.04, 0.52, 19.9]),
    "leadtime_weeks": (WHOLE, [None, -3, 0, 0, 1, 2, 8, 12, 13, 52]),
    "demand_all_time": (
        WHOLE,
        [None, -1, 0, 0, 1, 2, 3, 5, 8, 13, 21, 34, 100, 101, 900_000],
    ),
    "demand_index": (REAL, [None, NAN, 0.0, 0.4, 1.5, 3.6]),
    "priority_score": (REAL, SCORES),
    "batch_id": (TEXT, [None, "", "b1", "b1", "b1", "B1", "a/b=c"]),
    "job_version": (TEXT, [None, "0.9.0", "1.0.0"]),
}

LEAD_TIME_VALUES = [
    None,
    "",
    "0 Weeks",
    "1Week",
    "007 Weeks",
    "6-8 Weeks",
    "1.5 Weeks",
    "12\tWeeks",
    "13 Weeks",
    "3 weeks",
]
LEAD_TIME_VALUES += [
    "5 Days",
    "３ Weeks",
    "4 Weeks",
    "4\x0bWeeks",
    f"{2**63} Weeks",
    f"{2**63 - 1} Weeks",
]


def build_json_payloads(array_name, field_name):
    values = [
        "1.5",
        "2",
        '"3.25"',
        "2.5e1",
        "null",
        '"n/a"',
        '"NaN"',
        '"1d"',
        "true",
        '{"x":1}',
    ]
    well_formed = [
        f'{{"{array_name}":[{{"{field_name}":{value}}},{{"{field_name}":9}}]}}'
        for value in values
    ]
    unexpected_shapes = [
        f'{{"{array_name}":{shape}}}'
        for shape in (
            "[]",
            "null",
            "7",
            "[1,2]",
            "[null]",
            "[{}]",
            f'{{"{field_name}":1}}',
        )
    ]
    invalid = [
        None,
        "",
        "{}",
        "[]",
        well_formed[0][:-1],
        well_formed[0][:-8],
        well_formed[0] + "}",
        well_formed[0] + " x",
    ]
    return [
        *well_formed[:4] * 4,
        *well_formed,
        *unexpected_shapes,
        *invalid,
        well_formed[0].replace('"', "'"),
        well_formed[0].upper(),
        f" {well_formed[1]}\n",
    ]


CSV_EXPORTS = {
    "usual.csv": [
        "pn,pn_clean,desc,category,manuf,inventory,leadtime_weeks,moq,source_type,datasheet,demand_all_time",
        '007,C7,"a ""b"", c\nd",Diodes,Acme,12.0, 15 ,1e1,Authorized,x,40',
        ' P1 ,,tail\\,"",,"1,200",N/A,NaN,Other,,2.7',
        f"P2,C2,d,Relays,Bolt,{2**63 - 1},0,.5,Authorized,x,{2**63}",
        "",
        "P3,C3",
        "P3,C3",
        ",C4,d,Relays,Bolt,0,13,-2.5E-1,Other,x,+7,surplus,fields,at,the,end",
        "#P5,C5,d,Relays,Bolt,1e-30,-0.0,1d,Other,x,0x1F",
        "   ",
    ],
    "priced.csv": [
        "moq,first_price,pn,Unit_PRICE,inventory",
        "5,0.52,P1,0.6,1e2",
        "Infinity,,P9,,3",
    ],
    "keyless.csv": ["PN,pn_clean,inventory", "P1,C1,5"],
    "no records.csv": ["pn,inventory", ""],
    "neither.csv": ["inventory"],
}

PRICING_RULES = [
    ("deep", "inventory >= 40 * moq", 1.12),
    ("broker", "source_type == 'Broker'", 0.9),
    ("other", "category != 'Relays'", 1.02),
    ("rising", "demand_index > 3.5", 1.04),
    ("not_one", "moq != 1", 1.01),
    ("early", "manuf < 'B'", 1.03),
    ("variable", "descr != '${spark.app.name}'", 1.05),
    ("wrong_case", "Inventory > 1", 2.0),
    ("text_and_number", "pn == 7", 2.0),
    ("number_and_text", "inventory == '7'", 2.0),
    ("code", "inventory > 0 OR true", 2.0),
    ("half", "inventory >=", 2.0),
    ("no_text", None, 2.0),
    ("no_factor", "moq == 1", None),
]

WEIGHT_SETS = [
    ("mixed", "demand_index", 0.5),
    ("mixed", "log_moq", -0.2),
    ("mixed", "first_price", 0.01),
    ("mixed", "demand_all_time", 0.001),
    ("gaps", "in_stock", 1.0),
    ("gaps", "inv_moq", None),
    ("gaps", "log_inventory", NAN),
    ("useless", "row_id", 0.5),
    ("useless", "category", 0.2),
    ("useless", "In_Stock", 0.3),
]


def build(seed=7):
    """Generate the test tables and return them keyed by name."""
    rng = random.Random(seed)

    def generate_table(
        num_rows, *column_names, id_column=None, num_duplicates=0, **custom_pools
    ):
        pools = {
            name: custom_pools.get(name) or COLUMN_VALUE_POOLS[name]
            for name in [*column_names, *custom_pools]
        }
        columns = {
            name: pa.array(rng.choices(pool, k=num_rows), dtype)
            for name, (dtype, pool) in pools.items()
        }
        table = pa.table(
            {id_column: pa.array(range(num_rows), WHOLE), **columns}
            if id_column
            else columns
        )
        indices = [
            *range(num_rows),
            *rng.choices(range(num_rows // 10), k=num_duplicates),
        ]
        return table.take(rng.sample(indices, len(indices)))

    def table_from_records(names, dtypes, records):
        return pa.table(
            [pa.array(values, dtype) for values, dtype in zip(zip(*records), dtypes)],
            names=names,
        )

    def list_of_structs(**fields):
        return pa.list_(pa.struct(fields))

    part_columns = (
        "pn",
        "pn_clean",
        "descr",
        "category",
        "manuf",
        "inventory",
        "first_price",
        "leadtime_weeks",
        "moq",
    )
    score_bands = ("very_high", "high", "medium", "low", "very_low", "zero")
    demand_histories = [
        None,
        [],
        [None],
        [("2024-01", None), ("2023-12", 2.0)],
        [("2024-01", 1.5)],
        [(None, NAN)],
    ]
    issues = [
        None,
        [],
        [None],
        [("gap", "critical", "m", 3, "pn"), ("gap", "Critical", None, None, "moq")],
    ]
    coverage = [
        None,
        [None],
        [("pn", 99.5, 1, 9), (None, 1.0, 1, 1)],
        [("pn", NAN, None, 2), ("", 50.0, 4, 4)],
    ]
    csv_lines = [
        (file_name, line_no, line)
        for file_name, lines in CSV_EXPORTS.items()
        for line_no, line in enumerate(lines)
    ]
    flag_pool = (WHOLE, [None, 0, 1])
    count_pool = (WHOLE, [None, 0, 999, 5000])
    timestamp_pool = (TIME, TIMESTAMPS)
    return {
        "listings": generate_table(
            400,
            *(
                "pn",
                "pn_clean",
                "ts",
                "leadtime",
                "descr",
                "category",
                "manuf",
                "inventory",
                "moq",
            ),
            *("source_type", "datasheet"),
            id_column="listing_id",
            num_duplicates=60,
            ts=timestamp_pool,
            leadtime=(TEXT, LEAD_TIME_VALUES),
            pricing=(TEXT, build_json_payloads("pricing", "price")),
            loaded_at=(TIME, [*TIMESTAMPS[2:], utc("2024-02-08 01:00")]),
        ),
        "demand": generate_table(
            120,
            *("pn", "demand_all_time"),
            id_column="demand_id",
            num_duplicates=8,
            demand_totals=(TEXT, build_json_payloads("demand_totals", "demand_index")),
            created_at=timestamp_pool,
        ),
        "demand_native": generate_table(
            60,
            *("pn", "demand_all_time"),
            id_column="demand_id",
            num_duplicates=5,
            demand_totals=(
                list_of_structs(period_month=TEXT, demand_index=REAL),
                demand_histories,
            ),
            created_at=timestamp_pool,
        ),
        "components": generate_table(
            202,
            *part_columns,
            *(
                "source_type",
                "datasheet",
                "demand_all_time",
                "demand_index",
                "batch_id",
            ),
            id_column="row_id",
        ),
        "stored_scores": generate_table(
            300,
            *part_columns,
            *(
                "source_type",
                "demand_all_time",
                "demand_index",
                "availability_score",
                "is_authorized",
                "has_datasheet",
            ),
            *(
                "base_score",
                "priority_score",
                "score_percentile",
                "processed_at",
                "batch_id",
                "job_version",
            ),
            num_duplicates=30,
            pn=(TEXT, [*KEYS[1:25], *KEYS[40:], "RETIRED"]),
            availability_score=(REAL, [None, 0.5]),
            is_authorized=flag_pool,
            has_datasheet=flag_pool,
            base_score=(REAL, [None, NAN, -1.5, 0.0, 0.3, 7.0]),
            score_percentile=(REAL, [None, 50.0]),
            processed_at=timestamp_pool,
        ),
        "score_snapshots": generate_table(
            500,
            *("snapshot_date", "pn", "priority_score", "score_rank", "category"),
            num_duplicates=30,
            snapshot_date=(
                pa.date32(),
                [
                    None,
                    *(
                        date(2024, 2, 9) - timedelta(days_ago)
                        for days_ago in (0, 3, 8, 29, 30, 35, 330, 345, 346)
                    ),
                ],
            ),
            score_rank=(WHOLE, [None, 1, 2, 2, 5, 40, 900]),
            created_at=timestamp_pool,
        ),
        "run_log": generate_table(
            80,
            num_duplicates=20,
            run_id=(TEXT, [None, "r1", "r2"]),
            run_timestamp=timestamp_pool,
            environment=(TEXT, [None, "production", "staging"]),
            total_processed=count_pool,
            total_scored=count_pool,
            processing_duration_seconds=(REAL, [None, NAN, -1.0, 0.0, 1.0, 5.0]),
            success_rate=(REAL, [None, NAN, 0.5, 0.95]),
            avg_score=(REAL, SCORES),
            score_distribution=(
                pa.struct(dict.fromkeys(score_bands, WHOLE)),
                [None, (0, 0, 0, 0, 0, 0), (1, None, 3, 4, 5, 6), (9, 9, 0, 0, 0, 1)],
            ),
            job_version=COLUMN_VALUE_POOLS["job_version"],
            config_version=(TEXT, [None, "c1"]),
        ),
        "quality_log": generate_table(
            60,
            num_duplicates=15,
            report_id=(TEXT, [None, "q1", "q2"]),
            report_timestamp=timestamp_pool,
            batch_id=COLUMN_VALUE_POOLS["batch_id"],
            total_rows=count_pool,
            valid_rows=count_pool,
            quality_score=(REAL, SCORES),
            issues=(
                list_of_structs(
                    issue_type=TEXT,
                    severity=TEXT,
                    message=TEXT,
                    affected_rows=WHOLE,
                    field_name=TEXT,
                ),
                issues,
            ),
            field_coverage=(
                list_of_structs(
                    field_name=TEXT,
                    coverage_pct=REAL,
                    null_count=WHOLE,
                    unique_values=WHOLE,
                ),
                coverage,
            ),
        ),
        "export_lines": table_from_records(
            ["file_name", "line_no", "line_text"],
            [TEXT, WHOLE, TEXT],
            [*csv_lines, ("headless.csv", 1, "P1,5"), ("blank.csv", 3, "")],
        ),
        "boost_rules": table_from_records(
            ["rule_name", "rule_text", "multiplier"], [TEXT, TEXT, REAL], PRICING_RULES
        ),
        "weight_sets": table_from_records(
            ["strategy", "feature", "weight"], [TEXT, TEXT, REAL], WEIGHT_SETS
        ),
    }


def write(folder, keep_rows=True):
    """Write the tables, or only their schemas, as Parquet files and return the directory path."""
    for name, table in build().items():
        pq.write_table(
            table if keep_rows else table.slice(0, 0),
            folder / f"{name}.parquet",
            write_statistics=False,
        )
    return str(folder)
