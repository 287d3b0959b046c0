"""Generate small edge-case raw tables that satisfy only the source data contracts.

All values are synthetic. They are drawn from small pools to produce key collisions, tied timestamps, timestamps on
the jobs' cutoffs, orphaned foreign keys and frequent nulls in nullable columns.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql.types import ArrayType, DataType, StructType

from crewledger.sources.raw import declared_schema
from crewledger.vocabulary import ACCOUNT_STATUSES, ASSIGNMENT_STATUSES

NULL_FRACTION = 0.1
TICK = timedelta(microseconds=1)

CUTOFF_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "2022-01-01",
        "2022-07-01",
        "2023-06-30 23:59:59.999",
        "2023-07-01",
        "2024-01-01",
        "2024-01-31 12:00",
        "2024-03-10 02:30",
        "2024-04-01",
        "2024-05-01",
        "2024-05-17",
        "2024-06-01",
        "2024-06-25",
        "2024-06-29 20:00",
        "2024-06-30 07:00",
        "2024-07-01",
    )
]
TIMES = [
    *(time + step * TICK for time in CUTOFF_TIMES for step in (-1, 0, 1)),
    datetime(1500, 2, 28, 23, 59, 59, 500_000),
    datetime(1969, 12, 31, 23, 59, 30, 250_000),
    datetime(2023, 11, 5, 1, 30),
    datetime(9000, 12, 31, 1, 2, 3),
]
# Cluster status changes within a few seconds either side of an hour boundary to exercise the readiness rules.
STATUS_TIMES = [
    datetime(2024, 4, 1) + timedelta(seconds=step / 2) for step in range(-6, 7)
] * 4 + TIMES
FEED_TIMES = [f"{time:%Y/%m/%d %H:%M:%S.%f}" for time in TIMES] * 2 + [
    "2024/02/30 10:00:00.000000",
    "2024/05/18 24:00:00.000000",
    "2024/05/18 16:44:60.000000",
    "2024/05/18 16:44:48.038",
    "2024/5/18 16:44:48.038105",
    " 2024/05/18 16:44:48.038105",
    "2024/05/18 16:44:48.038105\n",
    "2024-05-18 16:44:48",
    "",
]
COUNTRIES = ["XA", "XB", "QM", "QN", "QT", "XI", "XS"]
EDGE_CASE_COUNTRIES = [*COUNTRIES * 3, "xa", "xı", "xſ", " XA", "", "ZZ"]
LOCALES = ["qaa_XAA", "qab_QMA", "qa", "qac_X"]
ADDRESSES = [f"192.0.2.{host}" for host in range(1, 25)] + [
    "2001:DB8::1",
    "2001:db8::1",
    "",
]
CAMPAIGNS = [
    "Spring_Campaign_1",
    "spring campaign 1",
    "Campaign",
    "Campaign\n",
    "",
    "é",
    "ü",
    *"abcdefghijklmnopqr",
]
EMAILS = [
    "a@example.org",
    "A@example.org",
    " a@example.org",
    "a.1+x@example.org",
    "b@x@y.test",
    "b",
    "é😀@x",
    "",
]
WORDS = "my pay for task 7 in été did not come so please look at it".split()
TICKETS = [
    *(" ".join(WORDS[start:end]) for start in range(4) for end in range(11, 16)),
    *(separator.join(WORDS).upper() for separator in (", ", "_", "\u00a0")),
    *(" ".join([*WORDS[::-1][:11], extra]) for extra in "abcdefgh"),
    "so so " * 6,
    "",
]
STREETS = [
    "1 Elm Road",
    "1, ELM road",
    "Elm Road 1",
    "1 Elm Rd",
    "1 Elms Roads",
    "1 lm Roa",
    "x1 Elm Road",
    "1 Élm Röad",
    "1 élm 😀oad",
    "12 Elm Road",
    "1-2 Elm Road",
    "ab",
    "a",
    "xy",
    "abc",
    "cab",
    " - ",
]

VALUE_POOLS: dict[str, list[Any]] = {
    "user_id": list(range(-1, 48)),
    "project_id": list(range(9)),
    "locale_id": [1, 1, 1, 2, 2, 8, 99],
    "assignment_id": list(range(420)),
    "invoice_id": list(range(160)),
    "login_id": list(range(700)),
    "quality_id": list(range(250)),
    "exam_id": list(range(8)),
    "batch_no": [1, 2, 7],
    "load_no": [1, 2, 5],
    "step_order": [1, 1, 2, 3, 0],
    "units": [-3, 0, 1, 7, 1000, 1001, 2**31 - 1],
    "millis": [-5_400_000, -1, 0, 3_599_999, 3_600_000, 9_000_000],
    "epoch_seconds": [
        -(2**63),
        -62135596801,
        -62135596800,
        -1,
        1660521599,
        1660521600,
        1710037800,
        253402300799,
        253402300800,
        2**63 - 1,
    ],
    "latitude": [0.0, 10.5, -10.5, 45.0, 45.0, 89.0, 90.5, float("nan")],
    "longitude": [0.0, 179.9, -179.9, 20.25, 20.25, -180.0, 180.5],
    "user_status": [
        *ACCOUNT_STATUSES,
        *["ACTIVE", "TERMINATED"] * 4,
        "CONTRACT_PENDING",
        "active",
        "",
    ],
    "assignment_status": [
        *ASSIGNMENT_STATUSES,
        "ACTIVE",
        "ACTIVE",
        "REVOKED",
        "active",
    ],
    "new_status": [
        *ACCOUNT_STATUSES,
        *ASSIGNMENT_STATUSES,
        *["ACTIVE"] * 7,
        "REVOKED",
        "active",
        "",
        "a,b",
    ],
    "termination_reason": ["MALICIOUSNESS", "MALICIOUSNESS", "QUALITY", ""],
    "project_status": ["ENABLED", "ENABLED", "ENABLED", "DISABLED"],
    "project_type": ["SEARCH", "SOCIAL"],
    "rate_type": ["HOURLY", "HOURLY", "PIECERATE", "FIXED_FEE"],
    "special_type": ["HOURLY", "BONUS"],
    "province": [None, None, "North"],
    "invoice_status": ["PAID", "PAID", "PAID", "APPROVED", "REJECTED", "paid"],
    "event_type": ["SUBMITTED", "RETURNED"],
    "activity_type": ["LOGIN", "LOGIN", "PROJECT_VIEW", "LOGOUT"],
    "login_result": ["SUCCESS", "FAILURE"],
    "feed_name": ["quality", "quality", "quality", "check", "Quality"],
    "fraud_score": ["0", "007", "999", "1000", "-1", " 40", "40\n", "٤٠", ""],
    "process_type": [
        "REGISTRATION",
        "REGISTRATION",
        "QUALIFICATION",
        "QUALIFICATION",
        "OTHER",
    ],
    "step_status": ["COMPLETE", "COMPLETE", "COMPLETE", "SKIPPED"],
    "attribute_name": ["document", "quiz_mapping"],
    "attribute_value": [
        "a",
        "a",
        "B",
        '[{"quizId":1}]',
        '[{"quizId":2}]',
        ' [{"x":[1],"quizId":"02"},{"quizId":3}] ',
        '[{"quizId":1}',
        '[{"quizId":1}] x',
        "[{'quizId':1}]",
        '{"quizId":1}',
        '[{"quizId":1.0}]',
        '[{"quizId":-1}]',
        "[]",
        "[null]",
        '[{"quizId":1234567890123456789}]',
        '[{"quizid":1}]',
        '[[{"quizId":1}]]',
        '[{"quizId":null}]',
        "",
    ],
    "usage_type": ["QUALIFICATION", "QUALIFICATION", "REGISTRATION"],
    "language_status": ["ACTIVE", "ACTIVE", "INACTIVE"],
    "mail_type": ["RECRUITMENT", "RECRUITMENT", "PROJECT_OPERATIONAL", "NEWS"],
    "team_types": ["PROJECT_MANAGER", "project_manager", "SUPPORT"],
    "tenant": ["agency", "Agency", ""],
    "event_name": ["VerifyEmailSuccess", "VerifyEmailSuccess", "PageView"],
    "insert_id": [*(f"e{n}" for n in range(40)), ""],
    "internal_notes": [
        "Not Managed, Auditor",
        "Managed Map Search",
        "PAID Speech",
        "not managed  search",
        "Not  Managed",
    ],
    "note_text": [
        "INTEGRITY_Audit",
        "integrityXaudit",
        "a integrity_cleared fraud",
        "\nChEaT",
        "ſuspicious",
        "～fraud",
        "😀fraud",
    ],
    "phone": ["+999 00-12", "(999) 0012", "1-2", " - ", ""],
    "page_url": [
        "https://a.test:80/x/y?utm_source=s#top",
        "http://a.test?q=/b&xutm_source=t&utm_source=u",
        "a.test",
        "android-app://app.test/p",
        "hthttp://tps://a.test/",
        "a.test/?utm_source=&b",
        "/\n?utm_source=autm_source=b",
        "a.test?x",
        "",
    ],
    "created_at": FEED_TIMES,
    "login_at": FEED_TIMES,
    "country": EDGE_CASE_COUNTRIES,
    "country_code": EDGE_CASE_COUNTRIES,
    "language_code": ["qaa", "qaa", "qab", "zzz"],
    "primary_locale": [None, None, *LOCALES],
    "locale_code": [*LOCALES, "unknown"],
    "ip_address": ADDRESSES,
    "utm_campaign": CAMPAIGNS + CAMPAIGNS[:2] * 4,
    "email": EMAILS,
    "owner_email": EMAILS,
    "body": TICKETS,
    "street": STREETS,
    "postal_code": [*["Z1 1", "z11"] * 5, "Z2", "."],
    "postal_country": [*["XA", "x-a"] * 5, "QM"],
    "browser_zone": ["North", "South", "East", "north"],
    "zone_name": ["North", "South", "East", "West"],
    "resume_text": ["A@EXAMPLE.org +999 00 12", "B é 1 or 2", "É", " ", ""],
}
VALUE_POOLS_BY_TYPE: dict[str, list[Any]] = {
    "bigint": [1, 2, 3, 4],
    "int": [0, 0, 1, 1, 1, 2, -1],
    "double": [0.5, 2.0, 17.25],
    "boolean": [True, False, False],
    "string": ["a", "B", "", " ", "é"],
    "timestamp_ntz": TIMES,
    "date": [
        *(time.date() for time in TIMES),
        datetime(2021, 9, 5).date(),
        datetime(2021, 9, 6).date(),
    ],
    "decimal(10,4)": [
        Decimal(text) for text in ("0.3", "-0.3", "0.005", "12.3456", "999999.9999")
    ],
    "decimal(12,2)": [
        Decimal(text)
        for text in (
            "-0.01",
            "0",
            "49.99",
            "50",
            "140",
            "150",
            "1150",
            "2049.99",
            "2050",
        )
    ],
}

# Row count and non-null columns per table. The first column is the primary key, except in the last two tables.
TABLE_SPECS = {
    "contributors": (44, "user_id user_status date_created"),
    "projects": (7, "project_id project_name project_status date_created"),
    "assignments": (
        400,
        "assignment_id user_id project_id assignment_status date_created",
    ),
    "status_changes": (3000, "change_id user_id date_created"),
    "activity_log": (700, "log_id activity_type date_created"),
    "ip_feed": (900, "arrival_id batch_no feed_name"),
    "invoices": (150, "invoice_id user_id invoice_status date_created"),
    "invoice_lines": (1200, "line_id invoice_id is_special"),
    "process_steps": (
        1000,
        "step_id process_id user_id process_type step_order step_status date_created",
    ),
    "account_details": (60, "user_id"),
    "support_tickets": (60, "ticket_id date_created"),
    "zone_countries": (10, "entry_id zone_name"),
    "web_events": (200, "event_name epoch_seconds"),
    "exam_batches": (30, "exam_id load_no"),
}
LOOKUP_CODES = {
    "locale": LOCALES,
    "country": COUNTRIES,
    "language": ["qaa", "qab"],
    "internal_ip": ADDRESSES[:2],
    "suspicious_ip": ADDRESSES[1:3],
    "paid_campaign": CAMPAIGNS[:1],
}
TABLES_WITH_DUPLICATES = (
    "status_changes",
    "activity_log",
    "web_events",
    "exam_batches",
    "support_tickets",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict[str, Any]]]:
    rng = random.Random(seed)

    def make_value(name: str, data_type: DataType, required: bool = False) -> Any:
        if not required and rng.random() < NULL_FRACTION:
            return None
        if isinstance(data_type, ArrayType):
            return [
                make_value(name, data_type.elementType) for _ in range(rng.randrange(5))
            ]
        if isinstance(data_type, StructType):
            return {
                field.name: make_value(field.name, field.dataType)
                for field in data_type
            }
        return rng.choice(
            VALUE_POOLS.get(name) or VALUE_POOLS_BY_TYPE[data_type.simpleString()]
        )

    def make_records(table: str, size: int, required: str) -> list[dict[str, Any]]:
        schema = declared_schema(table)
        required_columns = required.split()
        return [
            {
                field.name: make_value(
                    field.name, field.dataType, field.name in required_columns
                )
                for field in schema
            }
            for _ in range(size)
        ]

    tables = {table: make_records(table, *spec) for table, spec in TABLE_SPECS.items()}
    for table, (size, required) in list(TABLE_SPECS.items())[:-2]:
        for record, key in zip(
            tables[table], rng.sample(range(size + size // 20 + 1), size), strict=True
        ):
            record[required.split()[0]] = key
    for record in tables["status_changes"]:
        record["date_created"] = rng.choice(STATUS_TIMES)
    tables["exam_batches"] = list(
        {
            (row["exam_id"], row["load_no"]): row for row in tables["exam_batches"]
        }.values()
    )
    for table in TABLES_WITH_DUPLICATES:
        tables[table] += rng.choices(tables[table], k=len(tables[table]) // 5)
        rng.shuffle(tables[table])

    codes = [
        (kind, code) for kind, kind_codes in LOOKUP_CODES.items() for code in kind_codes
    ]
    tables["lookups"] = [
        {**record, "lookup_id": i, "kind": kind, "code": code}
        for i, ((kind, code), record) in enumerate(
            zip(codes, make_records("lookups", len(codes), ""), strict=True), 1
        )
    ]
    return tables
