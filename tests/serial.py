"""Reference implementation of write replay: apply statements sequentially to in-memory tables."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

from coachlake.definitions import build_query
from coachlake.model import (
    CORE_TABLES,
    TABLES,
    OnDelete,
    Table,
    children_of,
    enforced_foreign_keys,
)
from tests.support import query, parse_value

# Queries for errors that can be detected from the request alone. Later checks take precedence.
_REQUEST_ERROR_CHECKS = [
    ("fault", "checked_writes", "fault <> 'no_parent'"),
    ("'missing_value'", "request_keys", "verb = 'delete' AND row_key IS NULL"),
    ("reason", "check_write_rights", "true"),
]


class SerialDatabase:
    """Replay a folder's write requests and expose the final `tables` and per-request `outcomes`."""

    def __init__(self, folder: str):
        def read(name: str, key: str) -> dict:
            return {
                row[key]: row
                for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            }

        self.tables = {name: read(name, TABLES[name].key) for name in CORE_TABLES}
        self.outcomes, self._faults = {}, {}
        for error_expr, name, condition in _REQUEST_ERROR_CHECKS:
            sql = f"SELECT request_id, {error_expr} FROM ({build_query(name)}) WHERE {condition}"
            self._faults.update(query(folder, sql))
        for (_, name, verb), requests in self._statements(
            read("write_request", "request_id")
        ):
            self._run(TABLES.get(name), verb, requests)

    def _statements(self, requests: dict):
        last_key = {
            n: max(self.tables[n], default=0) for n in CORE_TABLES if TABLES[n].serial
        }
        statements = defaultdict(list)
        for request in sorted(
            requests.values(), key=lambda r: (r["issued_at"], r["request_id"])
        ):
            name, request["phone"] = request["table_name"], request["client_phone"]
            if request["verb"] == "insert" and name in last_key:
                request[TABLES[name].key] = last_key[name] = last_key[name] + 1
            statements[request["batch_id"], name, request["verb"]].append(request)
        return statements.items()

    def _run(self, table: Table, verb: str, requests: list[dict]) -> None:
        errors = [self._faults.get(request["request_id"]) for request in requests]
        if not any(errors):
            staged = self._images(table, verb, requests)
            errors = [
                self._trouble(table, verb, r[table.key], staged, requests)
                for r in requests
            ]
        fatal_errors = set(errors) - {None, "no_row"}
        for request, error in zip(requests, errors):
            outcome = error or ("batch_rejected" if fatal_errors else "applied")
            self.outcomes[request["request_id"]] = outcome
        for key, row in () if fatal_errors else staged.items():
            if verb == "delete":
                self._delete(table.name, key)
            else:
                self.tables[table.name][key] = row

    def _images(self, table: Table, verb: str, requests: list[dict]) -> dict:
        """Return the staged version of each row that the statement matches or inserts, by key."""
        stored, staged = self.tables[table.name], {}
        for request in requests:
            key = request[table.key]
            if verb != "insert" and key not in stored:
                continue
            row = staged.setdefault(
                key, dict.fromkeys(table.columns) | stored.get(key, {})
            )
            payload = {} if verb == "delete" else json.loads(request["payload"])
            payload = table.defaults | payload if verb == "insert" else payload
            for column, data_type in table.columns.items():
                if request.get(column) is not None:
                    row[column] = request[column]
                elif column in payload and column not in request:
                    row[column] = parse_value(payload[column], data_type)
        return staged

    def _trouble(
        self, table: Table, verb: str, key, staged: dict, requests: list[dict]
    ):
        matches = [request for request in requests if request[table.key] == key]
        if key not in staged:
            return "no_row"
        if verb == "delete":
            return "blocked" if self._is_blocked(table.name, key) else None
        if verb == "insert" and (key in self.tables[table.name] or len(matches) > 1):
            return "duplicate"
        if self._breaks_unique(table, key, staged, requests):
            return "duplicate"
        for fk in enforced_foreign_keys(table, CORE_TABLES):
            if (
                {request[fk.column] for request in matches}
                - {None}
                - self.tables[fk.parent].keys()
            ):
                return "no_parent"
        return None

    def _breaks_unique(
        self, table: Table, key, staged: dict, requests: list[dict]
    ) -> bool:
        def sets_unique_column(request: dict) -> bool:
            payload_fields = json.loads(request["payload"]).keys() - request.keys()
            return any(
                request.get(c) is not None or c in payload_fields for c in table.unique
            )

        unique_key = [staged[key][column] for column in table.unique]
        affected_keys = {
            request[table.key] for request in requests if sets_unique_column(request)
        }
        if key not in affected_keys or None in unique_key:
            return False
        other_rows = [
            row for k, row in self.tables[table.name].items() if k not in affected_keys
        ]
        other_rows += [
            row for k, row in staged.items() if k in affected_keys and str(k) < str(key)
        ]
        return any(
            unique_key == [row[column] for column in table.unique] for row in other_rows
        )

    def _children(self, name: str, key) -> list[tuple]:
        return [
            (child.name, fk, child_key)
            for child, fk in children_of(name)
            for child_key, row in self.tables[child.name].items()
            if row[fk.column] == key
        ]

    def _is_blocked(self, name: str, key) -> bool:
        return any(
            fk.on_delete is OnDelete.RESTRICT
            or (fk.on_delete is OnDelete.CASCADE and self._is_blocked(child, child_key))
            for child, fk, child_key in self._children(name, key)
        )

    def _delete(self, name: str, key) -> None:
        del self.tables[name][key]
        for child, fk, child_key in self._children(name, key):
            if fk.on_delete is OnDelete.CASCADE:
                self._delete(child, child_key)
            else:
                self.tables[child][child_key][fk.column] = None
