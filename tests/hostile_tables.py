"""Generate small adversarial tables dominated by edge cases. All data is synthetic."""

import random
from datetime import datetime, timedelta

from triloom.sources.schemas import HOSPITAL_TABLES

NAN, INF = float("nan"), float("inf")
BOM = "\ufeff"

INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2022-02-30T10:00:00Z",
    "2022-01-01T24:00:00Z",
    "2022-01-01T23:59:60Z",
    "2022-03-14",
    " 2022-03-14T09:26:53Z",
    "2022-03-14T09:26:53+02:00",
    "2022-03-14T09:26:53.5Z",
    "2022-03-14T09:26:53Z\n",
    "2022-3-4T09:26:53Z",
    "٢٠٢٢-03-14T09:26:53Z",
]
AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -12.5,
    100.0,
    100.0,
    250.25,
    250.25,
    1000.0,
    99999.5,
]
AMOUNT_TEXTS = [
    "",
    "5",
    "5.",
    ".5",
    " 12.5 ",
    "1.25e+01",
    "-0",
    "0",
    "+7",
    "n/a",
    "$1",
    "NaN",
    "Infinity",
]
AMOUNT_TEXTS += ["1e999", "12d", "0x1p3", '"1,250.00"', '"42"', "\t3", "1_000"]
TEXTS = [
    "",
    "a",
    "A",
    "007",
    " pad ",
    "später",
    "\U0001f600",
    "～",
    "True",
    "x\ry",
    "#1",
    "back\\",
]
TEXTS += ['"with, comma"', '"say ""hi"""', '""', "\x00nul"]
NAMES = [None, "", " Ann ", "Bo", "Émile", "\U0001f600"]
LABELS = ["0", "1", "1", "10", "2", "0 ", "\U0001f600", "～", ""]
HEADER_NAMES = {
    "id": "Id",
    "start_time": "START",
    "stop_time": "STOP",
    "first_name": "FIRST",
    "last_name": "LAST",
}


class _DataGenerator(random.Random):
    def hot(self, values):
        """Simulate a hot key: return the first value with probability 1/3, otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def times(self):
        # The base timestamp falls in New York's spring daylight saving gap.
        start = datetime(2022, 3, 13, 2, 30) + timedelta(
            days=10 * self.randint(-40, 40)
        )
        stop = start + timedelta(
            seconds=self.choice([0, 0, -1, 60, 86_400, 86_401, 15 * 86_400])
        )
        formats = [
            "%Y-%m-%dT%H:%M:%SZ",
            "%Y-%m-%dT%H:%M:%SZ",
            "%Y-%m-%dT%H:%MZ",
            "%Y-%m-%d %H:%M:%S",
        ]
        return {
            name: (
                self.choice(INVALID_TIMESTAMPS)
                if self.random() < 0.15
                else timestamp.strftime(self.choice(formats))
            )
            for name, timestamp in (("start_time", start), ("stop_time", stop))
        }

    def position(self):
        if self.random() < 0.3:
            return dict(
                zip(
                    ("lat", "lon"),
                    self.choice([(None, 1.0), (NAN, 1.0), (91.0, 0.0), (10.0, 10.0)]),
                )
            )
        return {"lat": self.uniform(-90, 90), "lon": self.uniform(-180, 180)}

    def vector(self, length=6):
        lattice_point = [float(self.randint(-1, 1)) for _ in range(length)]
        return self.hot(
            [
                [0.0] * length,
                lattice_point,
                [self.gauss(0, 1 + axis) for axis in range(length)],
            ]
        )

    def maybe_broken(self, vector):
        invalid = [
            None,
            [],
            vector[1:],
            [*vector, 1.0],
            *([x, *vector[1:]] for x in (None, NAN, INF, -INF)),
        ]
        return self.choice(invalid) if self.random() < 0.1 else vector

    def damaged(self, fields):
        line = ",".join(fields)
        corrupt = [
            "",
            "\r",
            " ",
            " \t\r",
            line + "\r",
            line + "\r\r",
            line + ",x",
            line[:9],
            BOM + line,
            '"' + line,
        ]
        return self.choice(corrupt) if self.random() < 0.25 else line


def _generate_hospital_tables(rng):
    payer_ids = ["a1", "B2", "c3", "d4"]
    organization_ids = ["o1", "o2", "o3", "o4", "o5", "o6"]
    patient_ids = ["0unidentified", "", "F0", *(f"{i:x}p" for i in range(25))]
    encounter_ids = ["0flood", "Id", "E1", *(f"{i:x}e" for i in range(300))]

    def sample_foreign_key(keys):
        return rng.hot([*keys, None, "missing"])

    encounters = [
        {
            "id": encounter_id,
            **rng.times(),
            "patient": sample_foreign_key(patient_ids),
            "organization": sample_foreign_key(organization_ids),
            "payer": sample_foreign_key(payer_ids),
            "encounterclass": rng.hot(
                ["ambulatory", "inpatient", "Inpatient ", "", None]
            ),
            "reasoncode": rng.choice([None, "", "9"]),
            **{
                name: rng.choice(AMOUNTS)
                for name in ("base_encounter_cost", "total_claim_cost")
            },
            "payer_coverage": rng.choice(AMOUNTS),
        }
        for encounter_id in encounter_ids
    ]
    encounters[0] |= {
        "start_time": "2022-05-01T00:00:00Z",
        "patient": patient_ids[0],
        "total_claim_cost": 250.25,
    }
    encounters += [encounters[0]] * 150 + rng.sample(encounters, 30)
    procedures = [
        {
            **rng.times(),
            "patient": sample_foreign_key(patient_ids),
            "encounter": sample_foreign_key(encounter_ids),
            "code": rng.hot(["01", "1", "2", "", None]),
            "description": rng.choice(["Scan", "scan", None]),
            "base_cost": rng.choice([*AMOUNTS, rng.randint(0, 4000) / 4]),
        }
        for _ in range(500)
    ]
    rng.shuffle(encounters)
    return {
        "payers": [
            {"id": key, "name": name}
            for key, name in zip(payer_ids, ["Same", "Upper", "Same", None])
        ],
        "organizations": [
            {"id": key, "name": rng.choice(NAMES), **rng.position()}
            for key in organization_ids
        ],
        "patients": [
            {
                "id": key,
                "first_name": rng.choice(NAMES),
                "last_name": rng.choice(NAMES),
                **rng.position(),
            }
            | {
                "birthdate": rng.choice(
                    [None, "1950-02-30", "1980-01-01", "2999-01-01", "1931-07-04"]
                )
            }
            for key in patient_ids
        ],
        "encounters": encounters,
        "patient_procedures": procedures + rng.sample(procedures, 50),
    }


def _generate_delivery_lines(rng):
    def generate_field(name, is_amount):
        if name in ("id", "patient", "encounter", "payer"):
            return rng.hot(["0flood", "", "Id", "1e", "2e", "new", "NEW"])
        if name.endswith("_time"):
            return (rng.times()[name] or "").replace("\n", "")
        return rng.choice(AMOUNT_TEXTS if is_amount else ["a", "b"] * 20 + TEXTS)

    lines = []
    for folder, schema in {
        **HOSPITAL_TABLES,
        "other": HOSPITAL_TABLES["payers"],
    }.items():
        columns = [
            (column.name, column.dataType.typeName() == "double") for column in schema
        ]
        layouts = {
            "plain.csv": columns,
            "001": columns[::-1],
            "später/x y%.csv": [
                *columns[:3],
                ("middle", False),
                *columns[3:],
                columns[0],
            ],
            "": columns[:7],
            "no first line": columns,
            "blank first line": columns,
        }
        for file_name, layout in layouts.items():
            header = ",".join(
                HEADER_NAMES.get(name, name.upper()) for name, _ in layout
            )
            first_line = (
                ""
                if file_name == "blank first line"
                else rng.choice([header, BOM + header + "\r"])
            )
            n_rows = 40 if file_name == "plain.csv" and folder != "payers" else 6
            body = [
                rng.damaged([generate_field(*column) for column in layout])
                for _ in range(n_rows)
            ]
            numbered_lines = list(
                enumerate([first_line, *body, header, body[0]], start=1)
            )
            for line_no, line in numbered_lines[file_name == "no first line" :]:
                lines.append(
                    {
                        "folder": folder,
                        "file_name": file_name,
                        "line_no": line_no,
                        "line": line,
                    }
                )
    typed_lines = [
        "n,x,flag,none,",
        "1,1,True,,",
        " -20 ,2.5,False,,",
        '"3",1234567890123456789',
    ]
    lines += [
        {"folder": "other", "file_name": "typed", "line_no": n, "line": t}
        for n, t in enumerate(typed_lines, 1)
    ]
    rng.shuffle(lines)
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _generate_point_tables(rng):
    def generate_feature_fields():
        fields = [
            rng.choice(["{}", "{}", " {}\t", "{:e}"]).format(x) for x in rng.vector()
        ]
        if rng.random() < 0.15:
            fields[rng.randrange(6)] = rng.choice(AMOUNT_TEXTS)
        return fields

    lines = [
        rng.damaged([*generate_feature_fields(), rng.choice(LABELS)])
        for _ in range(300)
    ] + ["feature_0,a", " feature_0"]
    k_values = [
        "3",
        "3",
        "1",
        " +5 ",
        "007",
        "2147483647",
        "2147483648",
        "0",
        "-1",
        "2.0",
        "",
    ]
    contents = [
        rng.damaged([rng.choice(k_values), *generate_feature_fields()])
        + rng.choice(["", "\n", "\r\n", "\n2,0,0,0,0,0,0"])
        for _ in range(30)
    ]
    point_ids = rng.sample(range(-1000, 1000), 500)
    return {
        "training_lines": [
            {
                "line_id": line_id,
                "data_file": rng.hot(["big.csv", "", "7", "a/b=ä"]),
                "line": line,
            }
            for line_id, line in zip(point_ids, lines)
        ],
        "parameter_files": [
            {"file_id": n, "content": text}
            for n, text in enumerate([*contents, ""], -3)
        ],
        "training_points": [
            {
                "point_id": point_id,
                "features": rng.maybe_broken(rng.vector()),
                "label": rng.hot([None, *LABELS]),
            }
            for point_id in point_ids
        ],
        "query_points": [
            {
                "query_id": query_id,
                "k": rng.choice([None, 0, -1, 1, 2, 3, 7, 40, 900]),
                "features": rng.maybe_broken(rng.vector()),
            }
            for query_id in range(40)
        ],
        "embeddings": [
            {
                "vec_id": vec_id,
                "embedding": rng.maybe_broken(rng.vector(rng.choice([2, 3, 24]))),
                "label": rng.choice([None, -1, 2, 10]),
            }
            for vec_id in point_ids[:300]
        ],
    }


def _generate_sweep_tables(rng):
    def generate_job_config():
        block_size, block_bytes = rng.hot(
            [("64MB", 2**26), ("128MB", 2**27), ("256MB", 2**28), ("64mb", 1_500_000)]
        )
        return {
            "data_file": rng.choice(
                ["p_6_1000.csv", "p_6_50_x.csv", "p.csv", "p_6_.csv", "p_6_" + "9" * 19]
            ),
            "data_size": rng.hot([1000, 999, 250_500, 10**12]),
            "block_size": block_size,
            "block_size_bytes": block_bytes,
            "num_mappers": rng.hot([2, 4, 8, 16]),
            "num_reducers": rng.hot([2, 4, 8, 1]),
        }

    log_lines = [
        "Launched map tasks=2",
        "\tLaunched map tasks= 4",
        "launched reduce tasks=8",
        "Launched reduce tasks=0002",
        "Bytes Read=" + "9" * 20,
        "Bytes Read=9223372036854775807",
        "Bytes Written=12abc",
        "Total time spent by all maps (ms)=4321",
        "a=1 Total time spent by all maps (ms)=  77",
        "Total time spent by all maps (ms)=none",
        "Total time spent by all reduces\r(ms)= 5 x=6",
        "Total time spent by all reduces=" + "9" * 20,
        'Exceptional a.b.Errors x.Error. then a.b_c.HeapError: more, "quoted" \\',
        "äException " + "\U0001f600" * 300,
        "  ",
    ]
    durations_sec = [
        NAN,
        INF,
        0.0,
        0.125,
        0.375,
        1.5,
        59.999,
        60.0,
        119.999,
        123.0,
        4000.0,
    ]
    errors = [None, "", ' a, "b"\r\nc\n ', "\\", "\r"]
    return {
        "sweep_runs": [
            {
                "test_id": test_id,
                **generate_job_config(),
                "success": rng.hot([True, True, False, None]),
                "execution_time_sec": rng.choice(
                    [None, *durations_sec, *(rng.randint(80, 130) / 4,) * 30]
                ),
                "error": rng.choice(errors),
            }
            for test_id in rng.sample(range(400), 300)
        ],
        "job_logs": [
            {
                "log_id": log_id,
                "test_id": rng.hot(range(380, 420)),
                **generate_job_config(),
                "file_size": rng.choice(
                    [None, 0, 1023, 1024, 1152, 119_432, 2**20 - 1, 2**20, 11_796_480]
                ),
                "exit_code": rng.choice([0, 0, 0, -1, 1, 1]),
                "marker_found": rng.hot([True, True, False, None]),
                "elapsed_sec": rng.choice([*durations_sec, -2.0, rng.uniform(0, 200)]),
                "output_text": rng.choice([None, "", " \n", "1\n", "\x0b1", "a", "A"]),
                "stderr": (
                    rng.choice(["\n", "\r\n"]).join(
                        rng.sample(log_lines, rng.randint(0, 8))
                    )
                    if log_id % 10
                    else None
                ),
            }
            for log_id in rng.sample(range(1000), 200)
        ],
    }


def generate_adversarial_tables(seed):
    """Generate every input table with nulls, duplicates, ties, invalid values and hot keys (a third of the rows)."""
    rng = _DataGenerator(seed)
    return {
        **_generate_hospital_tables(rng),
        "export_lines": _generate_delivery_lines(rng),
        **_generate_point_tables(rng),
        **_generate_sweep_tables(rng),
    }
