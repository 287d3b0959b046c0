"""Generate scaled-up, optionally skewed copies of the raw tables for ``task_balance`` and benchmarking.

Usage: python -m tools.scale_data SOURCE_DIR TARGET_DIR COPIES [SKEW]

Each copy gets its own IDs, addresses and emails. A skew profile then assigns a hot key to a third of the rows.
"""

import sys
from pathlib import Path

import duckdb

# The bigint and string key columns of each table. The first column is the row identifier.
KEY_COLUMNS = {
    "contributors": ("user_id", "email phone payee_code"),
    "projects": ("project_id customer_id client_id", ""),
    "assignments": (
        "assignment_id user_id project_id registration_process_id qualification_process_id",
        "",
    ),
    "status_changes": ("change_id user_id project_id", ""),
    "activity_log": ("log_id user_id project_id", "ip_address"),
    "ip_feed": ("arrival_id quality_id login_id user_id", "ip_address email"),
    "invoices": ("invoice_id user_id", ""),
    "invoice_lines": ("line_id invoice_id assignment_id project_id", ""),
    "process_steps": ("step_id process_id user_id", ""),
    "web_events": ("user_id", "insert_id distinct_id"),
    "exam_batches": ("exam_id", ""),
    "account_details": ("user_id", "postal_code photo_hash resume_hash"),
    "support_tickets": ("ticket_id user_id", ""),
}
KEY_STRIDE = 10_000_000
NESTED_KEYS = {
    "contributors": [
        f"[struct_update(e, quiz_id := e.quiz_id + n * {KEY_STRIDE}) FOR e IN quiz_attempts] AS quiz_attempts",
    ],
    "projects": [
        f"[struct_update(e, quiz_id := e.quiz_id + n * {KEY_STRIDE}, item_ids := [i + n * {KEY_STRIDE} FOR i IN e.item_ids])"
        " FOR e IN quizzes] AS quizzes",
        f"[struct_update(e, quiz_id := e.quiz_id + n * {KEY_STRIDE}, item_id := e.item_id + n * {KEY_STRIDE})"
        " FOR e IN questions] AS questions",
    ],
    "support_tickets": ["replace(body, ' ', n || ' ') AS body"],
}
# Hot keys are chosen so that no query's *output* grows quadratically, since no query plan could mitigate that.
SKEWS = {
    "user": {
        **dict.fromkeys(
            ["assignments", "activity_log", "ip_feed", "invoices", "process_steps"],
            {"user_id": "8"},
        ),
        "web_events": {"distinct_id": "'hot'"},
    },
    "log_user": {
        "status_changes": {"user_id": "if(project_id IS NULL, user_id, 8)"},
        "web_events": {"user_id": "8"},
    },
    "project": dict.fromkeys(
        ["assignments", "status_changes", "activity_log", "invoice_lines"],
        {"project_id": "project_id * 0 + 1"},
    ),
    "other": {
        "contributors": {"email": "'hot@example.org'", "phone": "'+999 1'"},
        "projects": {"customer_id": "1", "client_id": "1"},
        "status_changes": {"user_id": "8", "project_id": "project_id * 0 + 1"},
        "activity_log": {
            "ip_address": "if(date_created < '2024-05-17', 'hot', ip_address)"
        },
        "ip_feed": {"quality_id": "1"},
        "invoice_lines": {"invoice_id": "1", "assignment_id": "1"},
        "web_events": {"insert_id": "NULL"},
        "account_details": {"street": "'1 Hot Road'", "postal_code": "'hot'"},
        "support_tickets": {
            "body": "'one two three four five six seven eight nine ten'"
        },
    },
    "copies": {},
}
TABLES_WITH_DUPLICATES = (
    "status_changes",
    "activity_log",
    "web_events",
    "exam_batches",
)


def main(
    source_dir: str, target_dir: str, copies: str, skew: str | None = None
) -> None:
    Path(target_dir).mkdir(parents=True)
    for table in ("lookups", "zone_countries"):
        duckdb.sql(
            f"COPY (FROM '{source_dir}/{table}.parquet') TO '{target_dir}/{table}.parquet'"
        )
    for table, (bigint_keys, string_keys) in KEY_COLUMNS.items():
        source_file = f"'{source_dir}/{table}.parquet'"
        key_exprs = [
            f"{column} + n * {KEY_STRIDE} AS {column}" for column in bigint_keys.split()
        ]
        key_exprs += [
            f"if(n = 0, {column}, n || ':' || {column}) AS {column}"
            for column in string_keys.split()
        ]
        key_exprs += NESTED_KEYS.get(table, [])
        query = f"SELECT t.* REPLACE ({', '.join(key_exprs)}) FROM {source_file} t, range({copies}) r(n)"
        if hot_keys := SKEWS.get(skew, {}).get(table):
            predicate = f"hash({'insert_id' if table == 'web_events' else bigint_keys.split()[0]}) % 3 = 0"
            skew_exprs = ", ".join(
                f"if({predicate}, {value}, {column}) AS {column}"
                for column, value in hot_keys.items()
            )
            query = f"SELECT * REPLACE ({skew_exprs}) FROM ({query})"
        if skew == "copies" and table in TABLES_WITH_DUPLICATES:
            [(duplicate_count,)] = duckdb.sql(
                f"SELECT count(*) * {copies} // 2 FROM {source_file}"
            ).fetchall()
            query += f" UNION ALL SELECT t.* FROM (FROM {source_file} ORDER BY 1 DESC LIMIT 1) t, range({duplicate_count})"
        duckdb.sql(
            f"COPY ({query}) TO '{target_dir}/{table}.parquet' (ROW_GROUP_SIZE 30000)"
        )


if __name__ == "__main__":
    main(*sys.argv[1:])
