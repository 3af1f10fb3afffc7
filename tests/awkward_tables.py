"""Generate small random tables that cover the edge cases their schemas allow.

All values are synthetic, including the national identifiers and the malformed response bodies.
"""

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from freshet.plans.hr import ENDPOINTS, CsvLayout
from freshet.plans.reports import REPORTS
from freshet.plans.specs import PERIOD_COLUMNS
from freshet.sources.listing import FOLDER_MIME_TYPE

TENANTS = ["a", "B", "é/1", ""]
IDS = [None, *range(8)]
PERSON_IDS = list(range(-1, 25))
TEXTS = [
    None,
    "",
    " ",
    "\n",
    "plain",
    "Plain ",
    "two\nlines",
    'say "hi", then',
    "tab\there\r",
    "nul\x00",
    "ß😀",
]
AMOUNTS = [None, 0.0, 1.005, 2.675, -0.125, 19.99, 20.0, float("nan"), float("inf")]
STATUSES = [
    None,
    "Scheduled",
    "Hold",
    "In Progress",
    "Completed",
    "Canceled",
    "completed\t",
    "",
]
PULL_TIMES = [
    datetime(2024, 5, day, hour, minute)
    for day, hour, minute in [
        (12, 3, 59),
        (12, 4, 0),
        (13, 9, 14),
        (14, 0, 0),
        (15, 22, 0),
        (16, 18, 55),
        (16, 20, 0),
    ]
]
TIMES = [
    None,
    datetime(1900, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    *(datetime(2024, 4, 28) + timedelta(hours=31 * step) for step in range(12)),
]
SPEC_ROWS = [
    (
        "jobs_scheduled",
        "jobs",
        "15min",
        -14,
        365,
        None,
        True,
        "job_id",
        "scheduled_date",
        [],
    ),
    (
        "jobs_created",
        "jobs",
        "15min",
        0,
        -7,
        None,
        True,
        "job_id",
        "created_date",
        None,
    ),
    (
        "jobs_completed",
        "jobs",
        "hourly",
        -21,
        None,
        None,
        True,
        "no_such_column",
        "completion_date",
        ["status", "job_id"],
    ),
    ("jobs_appointments", "jobs", "daily", -89, 7, None, True, None, None, ["job_id"]),
    (
        "jobs_scheduled_backfill",
        "jobs",
        "weekly",
        -90,
        -87,
        None,
        True,
        "job_id",
        "scheduled_date",
        [None],
    ),
    (
        "jobs_created_backfill",
        "jobs",
        "manual",
        -365,
        0,
        None,
        False,
        "job_id",
        "created_date",
        [],
    ),
    (
        "estimates_sold",
        "estimates",
        "fortnightly",
        -60,
        7,
        None,
        True,
        "estimate_id",
        "sold_on",
        [],
    ),
    (
        "estimates_created_backfill",
        "estimates",
        "weekly",
        -365,
        7,
        None,
        True,
        "estimate_id",
        "creation_date",
        [],
    ),
    (
        "invoice_items_scheduled",
        "invoice_items",
        "daily",
        -7,
        365,
        None,
        True,
        None,
        "scheduled_date",
        [],
    ),
    (
        "invoice_items_completed",
        "invoice_items",
        "daily",
        -14,
        0,
        None,
        True,
        None,
        "completion_date",
        [],
    ),
    (
        "invoice_items_backfill",
        "invoice_items",
        "weekly",
        -365,
        365,
        None,
        True,
        None,
        "scheduled_date",
        [],
    ),
    ("calls", "calls", "15min", -3, 1, None, True, None, "call_date", []),
    ("audit_trail", "audit_trail", "15min", -3, 0, None, True, None, "date", []),
    ("timesheets", "timesheets", "monthly", -7, 0, None, True, None, None, []),
    (
        "projects",
        "projects",
        "15min",
        -7,
        30,
        None,
        True,
        None,
        None,
        ["project_number"],
    ),
    (
        "dispatch",
        "dispatch",
        "daily",
        -365,
        0,
        None,
        True,
        None,
        None,
        ["month", "day"],
    ),
    (
        "performance_ytd",
        "technician_performance",
        "daily",
        None,
        None,
        "YTD",
        True,
        None,
        None,
        list(PERIOD_COLUMNS),
    ),
    (
        "performance_it's",
        "technician_performance",
        "daily",
        None,
        None,
        None,
        True,
        None,
        None,
        list(PERIOD_COLUMNS),
    ),
    ("stock", "no_such_report", "daily", -1, 0, None, True, "job_id", None, []),
]
_VALID_CELLS = {
    "bigint": [None, "", "0", "1", "2", "3.0", "2.5", "3.5", "-0.4", "\t5\n", "006"],
    "double": [None, "\r\n", "0", "-12.50", "12345678.90"],
    "string": TEXTS,
    "timestamp_ntz": [
        time and time.isoformat() + zone
        for time in TIMES
        for zone in ("", "Z", "-04:00")
    ],
}
_INVALID_CELLS = [
    "1e3",
    " 1",
    "1.",
    "$5",
    "9223372036854775808",
    "2024-02-30T00:00:00",
    "2024-05-01",
    "١",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Return randomly generated rows for each table, keyed by table name."""
    rng = Random(seed)
    return {
        "report_specs": SPEC_ROWS,
        "report_pages": _add_duplicates(rng, _random_report_pages(rng)),
        "service_jobs": _add_duplicates(rng, [_random_job(rng) for _ in range(160)]),
        "invoice_items": _add_duplicates(rng, [_random_job(rng) for _ in range(60)]),
        "job_stage": _random_job_stage_rows(rng),
        "materials": [_random_material(rng, material_id) for material_id in range(40)],
        "hr_responses": _add_duplicates(rng, _random_hr_responses(rng)),
        **_random_employee_tables(rng),
        **_files(rng),
    }


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _random_list(rng: Random, make_element, max_length: int = 3) -> list | None:
    """Return a random list that may be null, be empty or contain nulls."""
    return (
        None
        if rng.random() < 0.1
        else [
            make_element() if rng.random() < 0.9 else None
            for _ in range(rng.randint(0, max_length))
        ]
    )


def _random_job(rng: Random) -> dict:
    values_by_column = {
        **dict.fromkeys(
            ["job_id", "customer_id", "technician_id", "invoice_id"],
            [*IDS, *range(8, 14)],
        ),
        **dict.fromkeys(["created_date", "scheduled_date", "completion_date"], TIMES),
        **dict.fromkeys(
            ["jobs_total", "jobs_payments", "jobs_subtotal", "jobs_total_revenue"],
            AMOUNTS,
        ),
        **dict.fromkeys(["quantity", "item_price"], AMOUNTS),
        "tenant_id": [*TENANTS, None, "unstaged"],
        "job_type": [None, "null", "Repair", "Install"],
        "status": STATUSES,
        "summary": TEXTS,
        "_etl_update_datetime_utc": [datetime(2024, 5, 1), datetime(2030, 1, 1)],
    }
    return {name: rng.choice(values) for name, values in values_by_column.items()}


def _random_job_stage_rows(rng: Random) -> list[dict]:
    job_versions = [_random_job(rng) for _ in range(20)]
    rows = [
        rng.choice(job_versions)
        | {"tenant_id": tenant, "pulled_at": pulled_at}
        | _random_request(rng)
        for tenant in TENANTS
        for pulled_at in rng.sample(PULL_TIMES, 5)
        for _ in range(rng.randint(1, 4))
    ]
    rng.shuffle(rows)
    return [row | {"stage_id": stage_id} for stage_id, row in enumerate(rows)]


def _random_request(rng: Random) -> dict:
    return {
        "date_from": date(2024, rng.choice([1, 5]), 1),
        "date_to": date(2024, 5, rng.choice([3, 12])),
    }


def _random_report_pages(rng: Random) -> list[dict]:
    pages = []
    for spec_name, report, *_ in SPEC_ROWS * 14:
        pull = {
            "spec_name": spec_name,
            "tenant_id": rng.choice(TENANTS[:3]),
            "pulled_at": rng.choice(PULL_TIMES),
        }
        pull |= _random_request(rng)
        cells = REPORTS.get(report, REPORTS["calls"]).cells
        for _ in range(rng.randint(1, 3)):
            pages.append(pull | {"page_id": len(pages)} | _random_envelope(rng, cells))
    return pages


def _random_envelope(rng: Random, cells: list) -> dict:
    label_formatters = [
        str,
        str.upper,
        lambda name: name.replace("_by_", " / ")
        .replace("pct", "%")
        .replace("_", " ")
        .title(),
    ]
    columns = [
        (rng.choice(label_formatters)(cell.source), cell.data_type)
        for cell in cells
        if rng.random() < 0.95
    ]
    columns += rng.sample(
        [
            *columns,
            (None, "string"),
            ("Tenant ID", "string"),
            ("\t Zone (Svc.) - A ", "string"),
        ],
        2,
    )
    rng.shuffle(columns)

    def random_record() -> list:
        values = [rng.choice(_VALID_CELLS[data_type]) for _, data_type in columns] + [
            "unlabelled"
        ]
        if rng.random() < 0.05:
            values[rng.randrange(len(values))] = rng.choice(_INVALID_CELLS)
        return values[: len(values) - rng.choice([0, 1, 1, 1, 3])]

    fields = [
        {"label": label} if label or rng.random() < 0.5 else None
        for label, _ in columns
    ]
    return {
        "fields": rng.choices([fields, None, []], [40, 1, 1])[0],
        "data": _random_list(rng, random_record),
    }


def _random_material(rng: Random, material_id: int) -> dict:
    vendor_ids = [
        None,
        7.75,
        -7.75,
        float("nan"),
        float("inf"),
        2.0**40,
        2.0**63,
        -(2.0**62),
    ]
    timestamps = [
        None,
        "2024-02-29",
        "2024-2-9",
        "2023-02-29T10:00:00",
        "2024-03-10T02:30:00.5-04:00",
        "2024-03-10T25:00:00",
    ]
    vendor = {
        "id": rng.choice(vendor_ids),
        "vendor_id": rng.choice(vendor_ids),
        "vendor_name": rng.choice(TEXTS),
    }
    return {
        "id": material_id,
        "code": rng.choice(["2024-13-01", "2024-1-1 x", " 2024-01-01"]),
        "description": rng.choice(TEXTS),
        "price": rng.choice(AMOUNTS),
        "active": rng.choice([True, False, None]),
        "category_ids": _random_list(rng, lambda: rng.randint(-1, 9)),
        "primary_vendor": rng.choice([vendor, vendor, None]),
        "created_on": rng.choice(timestamps),
        "retired_on": "2024-05-01T00:00:00Z" if material_id == 39 else None,
    }


def _random_hr_responses(rng: Random) -> list[dict]:
    responses = []
    for name, endpoint in ENDPOINTS.items():
        for fetched_at in PULL_TIMES + rng.sample(PULL_TIMES, 4):
            body = (
                _random_csv_body(rng, endpoint.layout)
                if isinstance(endpoint.layout, CsvLayout)
                else _random_json_body(rng, name)
            )
            body = rng.choices([body, None, "", body[: len(body) // 2]], [40, 1, 1, 1])[
                0
            ]
            responses.append({"endpoint": name, "fetched_at": fetched_at, "body": body})
    for employee_id in [None, *PERSON_IDS, *PERSON_IDS]:
        job_json = json.dumps({"default_job": {"id": rng.choice([*IDS, "3", 2.5])}})
        body = rng.choices(
            [job_json, job_json[:-1], job_json + "}", "[]", None], [9, 1, 1, 1, 1]
        )[0]
        responses.append(
            {
                "endpoint": "pay_info",
                "employee_id": employee_id,
                "fetched_at": rng.choice(PULL_TIMES[:2]),
                "body": body,
            }
        )
    return [
        response
        | {
            "response_id": response_id,
            "http_status": 200 if rng.random() < 0.9 else 503,
        }
        for response_id, response in enumerate(responses)
    ]


def _random_csv_body(rng: Random, layout: CsvLayout) -> str:
    values_by_type = {
        "bigint": ["", "1", "2", "3.0", "2.5"],
        "double": ["", "1", "1.01", "-0.25"],
        "boolean": ["", "TRUE", "false"],
        "date": ["", *(f"05/{day:02}/2024" for day in range(1, 7))],
        "string": [text or "" for text in TEXTS],
    }
    columns = [
        column.split() for column in layout.schema.split(",") if rng.random() < 0.995
    ]
    columns += [["notice_(days)", "bigint"], rng.choice(columns)]
    rng.shuffle(columns)

    def random_field(data_type: str) -> str:
        text = (
            rng.choice(values_by_type[data_type])
            if rng.random() < 0.995
            else "5/1/2024"
        )
        needs_quotes = (
            any(character in text for character in ',"\n') or rng.random() < 0.1
        )
        return " " * (layout.padded * rng.randint(0, 2)) + (
            '"' + text.replace('"', '""') + '"' if needs_quotes else text
        )

    lines = [",".join(f" {name.replace('_', ' ').title()} " for name, _ in columns)]
    for _ in range(rng.randint(0, 6)):
        fields = [random_field(data_type) for _, data_type in columns] + ["surplus"]
        lines.append(
            ",".join(
                fields[
                    : rng.choices([len(columns), 2, 0, len(fields)], [80, 8, 8, 1])[0]
                ]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _random_json_body(rng: Random, endpoint: str) -> str:
    def random_value(values: list):
        return (
            rng.choice(values)
            if rng.random() < 0.997
            else rng.choice(["7", 1.5, "2024-5-1", {}])
        )

    def random_date() -> str | None:
        return random_value([None, *(f"2024-05-{day:02}" for day in range(2, 9))])

    def random_record() -> dict:
        fields = {
            **{
                name: random_value(TEXTS)
                for name in ("name", "display_name", "full_name", "type", "unlisted")
            },
            "id": random_value(IDS),
            "parent": rng.choice(
                [None, {"id": random_value([*IDS, 99])}, {"id": random_value(IDS)}]
            ),
            "category": {"name": random_value(TEXTS)},
            "visible": random_value([None, True, False]),
            "dates": {"hired": random_date()},
            "date": random_date(),
            "total": random_value([None, 3_600_000, 3_636_000, 900_000]),
            "pay_grades": _random_list(rng, lambda: random_value([1, 2])),
            "cost_centers": _random_list(rng, lambda: _random_cost_center(rng)),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def random_entry_set() -> dict:
        return {
            "employee": {"account_id": random_value([None, 1, 2, 3])},
            "start_date": random_date(),
            "time_entries": _random_list(rng, random_record, 6),
        }

    root_key = next(iter(ENDPOINTS[endpoint].layout.levels))
    return json.dumps(
        {
            root_key: _random_list(
                rng,
                random_entry_set if endpoint == "time_entries" else random_record,
                5,
            )
        },
        indent=rng.choice([None, 1]),
    )


def _random_cost_center(rng: Random) -> dict:
    return {
        "index": rng.choice([None, 0, 1, 1, 8]),
        "value": rng.choice(
            [None, *({"id": cost_center_id} for cost_center_id in IDS)]
        ),
    }


def _random_employee_tables(rng: Random) -> dict[str, list]:
    def random_custom_field() -> dict:
        return {
            "name": rng.choice([None, "Technician Level", "technician level"]),
            "value": rng.choice(TEXTS),
        }

    def random_manager(employee_id: int) -> dict:
        return {
            "index": rng.choice([None, 0]),
            "empl_ref": {
                "account_id": rng.choice(
                    [None, 99, *[employee_id - 1] * 9, employee_id + 1]
                )
            },
        }

    statuses = [None, "Active", "Active", "active ", "Terminated"]
    details = [
        {
            "id": employee_id,
            **{
                name: rng.choice(TEXTS)
                for name in ("first_name", "last_name", "photo_href")
            },
            "social_security": "000-00-0000",
            "national_id_numbers": ["000-00-0000"],
            "address": rng.choice(
                [None, {"street": rng.choice(TEXTS), "city": rng.choice(TEXTS)}]
            ),
            "cost_centers_info": (
                {"defaults": _random_list(rng, lambda: _random_cost_center(rng), 5)}
                if employee_id
                else None
            ),
            "managers": _random_list(rng, lambda: random_manager(employee_id), 4),
        }
        for employee_id in PERSON_IDS[:-2]
    ]
    employees = [
        (
            employee_id,
            rng.choice(TEXTS),
            rng.choice(statuses),
            _random_list(rng, random_custom_field),
        )
        for employee_id in rng.choices(PERSON_IDS, k=50)
    ]
    return {"employees": employees, "employee_details": details}


def _files(rng: Random) -> dict[str, list]:
    file_ids = ["root-live", *(f"{rng.choice('aZé😀')}{index}" for index in range(90))]
    timestamps = [
        "2024-03-10T06:59:59.999Z",
        "2024-03-24T04:30:00.000Z",
        "2024-11-03T05:30:00.000Z",
        "2024-02-30T00:00:00.000Z",
        "soon",
    ]

    def random_listing_item(index: int) -> dict:
        is_staff_folder = index < 30
        user_id_tag = (
            rng.choice([*map(str, PERSON_IDS), "01", "2.0", None])
            if is_staff_folder
            else None
        )
        parent_ids = (
            ["root-live", "root-live", "root-archive", *file_ids[1:4]]
            if is_staff_folder
            else file_ids[:35]
        )
        return {
            "id": file_ids[index],
            "name": rng.choice(["", "a/b", "IMG.jpg"]),
            "created_time": rng.choice([*timestamps, "2024-03-10T06:59:59Z"]),
            "modified_time": rng.choice(timestamps),
            "mime_type": (
                FOLDER_MIME_TYPE
                if is_staff_folder == (rng.random() < 0.9)
                else "image/jpeg"
            ),
            "properties": (
                {"user_id": user_id_tag, "source": " scan "}
                if rng.random() < 0.9
                else None
            ),
            "parents": (
                _random_list(rng, lambda: rng.choice(parent_ids), 4) if index else None
            ),
        }

    update_times = [
        None,
        datetime(2024, 1, 1, tzinfo=UTC),
        datetime(2024, 3, 24, 4, 30, tzinfo=UTC),
    ]
    return {
        "file_listing": _add_duplicates(
            rng, [random_listing_item(index) for index in range(len(file_ids))]
        ),
        "file_contents": [
            (file_id, rng.choice([None, b"", b"\x00\xff", file_id.encode(), b"same"]))
            for file_id in file_ids[:-5]
        ],
        "avatar_registry": [
            (
                employee_id,
                rng.choice([None, "gone", *file_ids[28:]]),
                "old",
                rng.choice(update_times),
            )
            for employee_id in range(10, 28)
        ],
    }
