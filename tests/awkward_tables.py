"""Edge-case input tables that satisfy only their not-null and key constraints.

All names, addresses, statements and malformed files are synthetic. Every table is skewed so that
one hot key holds about a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from tests.support import utc, write_tables

NAN, INFINITY = float("nan"), float("inf")
WORDS = "steel Steel the very very quiet license rights REST café größe 軽量 4k x_2 100% a+b".split()
SEPARATORS = [" ", " ", ", ", " ", "́", "\n", "\x0b", " 🙂 ", "-"]
NAMES = [
    "ann",
    "Ann",
    "anna",
    "ann_lee",
    "ann lee",
    "bob",
    "bobby",
    "zoë",
    "",
    "__",
    "x" * 51,
]
EMAILS = ["a@x.test", "A@X.test", "É@x.test", "é@x.test", "e" * 101]
JSON_VALUES = [
    "null",
    "true",
    "false",
    '"yes"',
    '"no"',
    "24",
    "24.0",
    "2.4e1",
    "13.5",
    "1",
    "-7",
    "1.005",
    "3000000000",
    '"24"',
    '" 24"',
    '"red"',
    '"foldable"',
    '["foldable", "magnetic"]',
    '[["foldable"]]',
    '{"foldable": null}',
    '{"color": "red"}',
    '{"color": 5, "ports": [{"type": "usb"}, {"count": 2}]}',
    '{"ports": [{"type": "usb", "count": 2.0}]}',
    "[]",
    "{}",
]
NON_OBJECT_JSON_LINES = [
    "",
    " ",
    "[1]",
    "24",
    "null",
    '{"name": "cut',
    '{"name": "a"} x',
    "{} {}",
    "{},1]",
]
DATES = [
    "2025-03-09T02:30:00Z",
    "2025-03-09T02:30:00",
    "2024-02-29T23:59:59.123456+05:30",
    "2025-01-01T00:00:00.5-23:59",
    "2025-01-01T00:00:00.1234567Z",
    "2025-03-09 02:30:00",
    "2025-03-09 24:00:00",
    "2025-02-30T10:00:00Z",
    "2025-4-2",
    "2025-13-1",
    "2025-04-02 ",
    "2025-04-02\n",
    "1749536170000",
    1749536170000,
    123456789012345,
    -5,
    1.5,
    "",
    True,
    None,
]
SQL_FRAGMENTS = [
    "SELECT",
    "t1.c_2",
    "'it''s'",
    "''",
    "'",
    "1.5",
    "-3",
    ",",
    " , ",
    "?",
    " ",
    "\t\n",
]
HTML_FRAGMENTS = [
    "<p class='a'>",
    "</p>",
    "<!-- <b> -->",
    "<!--",
    "<!DOCTYPE html>",
    "<SCRIPT src=x>if (a<b) '</style>'</script >",
    "<style>p {}</STYLE>",
    "<script",
    "<scripts>",
    "1 < 2",
    "<3",
    "<a",
    ">",
    "&amp;lt;",
    "&lt;b&gt;",
    "&nbsp;",
    "&copy;&middot;&quot;&apos;",
    "&#233;&#x1F642;&#10;",
    "&#xD800;&#1114112;&#;&euro;&amp",
    " \t\n",
    " ",
    "words and wörds",
]
COMMANDS = """
    GET | GET | SET 98 | SET 007 | SET token | SET 999999999999999998 | SET | SET a NX | SET b nx
    SET c XX | SET a NX EX 40 | SET b ex 900 NX | SET 5 EX 90000 | SET c XX EX 5 | SET a NX XX
    SET a EX | SET a EX soon | SET NULL | SET a NX NULL | INCR | incr | INCR | DECR | CAPINCR
    CAPINCR | CAPINCR | EXPIRE 30 | EXPIRE 90000 | EXPIRE -1 | EXPIRE | DELIFEQ a | DELIFEQ b
    DELIFEQ | HSET f 1 g x | HSET f 5 f 007 | HSET f | HSET f NULL | HINCRBY f 3 | HINCRBY g -2
    HINCRBY h 0 | HINCRBY f x | HINCRBY big 600000000000000000 | HINCRBY big -5 | HGET f | HGETALL
    SADD a b | SADD c NULL a | SADD d | SISMEMBER a | SISMEMBER z | SINTER k1 | SINTER k2 hot
    SINTER NULL | SINTER | SUNION k1 NULL k1 | SDIFF k2 | SDIFF hot | SDIFF | ZADD 1 a 1.0 b
    ZADD -0 c 0 B | ZADD 5 a 7 a | ZADD 2.5 é 1e3 d | ZADD 3 | ZADD 9 e | ZRANK a | ZREVRANGE 0 2
    ZREVRANGE -2 -1 | LPUSH a b | LPUSH c NULL d | lpush e | RPUSH f g h | RPUSH a | LPOP | RPOP
    LTRIM 0 8 | LTRIM 1 -1 | LTRIM -9 -2 | LTRIM -20 7 | LTRIM 0 | LTRIM a 1 | LRANGE 0 -1
    LRANGE 2 90 | LRANGE 3 1 | PING
"""
KEYS = [
    "k1",
    "k2",
    "{user:1}:a",
    "{user:1}:b",
    "{user:}:",
    "{USER:2}:a",
    "a{}{b}",
    "{{é}}",
    "",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    factory = RowFactory(seed)
    write_tables(
        output_dir,
        app_users=[factory.user(i) for i in range(1, 81) if i % 9],
        shop_orders=[factory.order(i) for i in range(200)],
        order_items=[factory.item(i) for i in range(400)],
        products=[factory.product(i) for i in range(120)],
        activity_log=factory.with_copies([factory.activity(i) for i in range(900)]),
        raw_files=[
            factory.bulk_file(i) if i % 3 else factory.command_file(i)
            for i in range(60)
        ],
        saved_searches=[factory.search(i) for i in range(240)],
        change_log=factory.with_copies([factory.change(i) for i in range(700)]),
        command_log=factory.sample([factory.command(i) for i in range(2_000)], 2_000),
        statement_log=[factory.statement(i) for i in range(500)],
        lock_samples=factory.with_copies([factory.lock() for _ in range(260)]),
        server_stats=factory.with_copies(
            [factory.server_sample(i) for i in range(240)]
        ),
        documents=[factory.document(i) for i in range(60)],
        pages=[factory.page(i) for i in range(200)],
        log_positions=factory.with_copies(
            [factory.log_position(i) for i in range(240)]
        ),
        buffer_pages=[factory.buffer_page(i) for i in range(400)],
        product_changes=factory.with_copies(
            [factory.product_change(i) for i in range(400)]
        ),
    )


def encode_command(*args: str) -> str:
    bulk_strings = "".join(f"${len(arg.encode())}\r\n{arg}\r\n" for arg in args)
    return f"*{len(args)}\r\n{bulk_strings}"


class RowFactory(random.Random):
    def pick(self, *options: Any) -> Any:
        return self.choice(options)

    def maybe(self, value: Any, null_rate: float = 0.12) -> Any:
        return None if self.random() < null_rate else value

    def skewed(self, num_keys: int) -> int:
        return 1 if self.random() < 0.35 else self.randrange(num_keys)

    def some(self, options: list, max_count: int) -> list:
        return self.choices(options, k=self.randint(0, max_count))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def instant(self, days: int = 60, step_hours: int = 12) -> datetime:
        steps = days * 24 // step_hours
        return utc(2026, 1, 1) + timedelta(
            hours=step_hours * self.randint(-steps, steps)
        )

    def money(self) -> Decimal:
        return Decimal(
            self.pick("0", "-5.10", "99.99", "100", "500", "1500", "2600.01")
        )

    def text(self, max_words: int) -> str:
        return "".join(
            word + self.choice(SEPARATORS) for word in self.some(WORDS, max_words)
        )

    def point(self) -> dict | None:
        lon = self.pick(
            0.0, 1.0, 2.0, 179.9, -180.0, self.uniform(-1, 4), self.uniform(-1, 4)
        )
        lat = self.pick(
            0.0, 1.0, 2.0, 89.99, 90.0, self.uniform(-1, 4), self.uniform(-1, 4)
        )
        if self.random() < 0.06:
            lon = self.pick(None, NAN, INFINITY, 200.0)
        return self.maybe({"lon": lon, "lat": lat}, 0.03)

    def account(self) -> dict:
        name = self.choice(NAMES) + self.pick("", "", str(self.randrange(90)))
        return {
            "username": self.maybe(name),
            "email": self.maybe(self.choice(EMAILS)),
            "status": self.pick(
                "active", "active", "inactive", "suspended", "Active", "", None
            ),
            "age": self.pick(0, 30, 30, 255, 256, -1, 2**31 - 1, None),
            "country_code": self.pick("US", "US", "us", "USA", "", None),
        }

    def attributes(self, max_fields: int) -> str:
        if self.random() < 0.1:
            return self.choice(NON_OBJECT_JSON_LINES)
        typical_values = {
            "features": JSON_VALUES[16:20],
            "warranty_months": JSON_VALUES[5:15],
            "wireless": JSON_VALUES[:5],
            "specs": JSON_VALUES[20:],
        }
        fields = (
            f'"{name}": {self.choice(self.pick(typical_values[name], typical_values[name], JSON_VALUES))}'
            for name in self.sample(
                list(typical_values), self.randint(max_fields - 1, max_fields)
            )
        )
        return "{" + ", ".join(fields) + "}"

    def user(self, user_id: int) -> dict:
        account = self.account()
        return account | {
            "user_id": user_id,
            "username": f"{self.choice(NAMES)}{user_id}",
            "email": account["email"] or "a@x.test ",
            "first_name": self.maybe(self.choice(NAMES)),
            "created_at": self.maybe(self.instant()),
            "updated_at": self.maybe(self.instant()),
            "home": self.point(),
        }

    def order(self, order_id: int) -> dict:
        return {
            "order_id": order_id,
            "user_id": self.skewed(90),
            "order_date": self.maybe(self.pick(self.instant(10), self.instant(400))),
            "total_amount": self.money(),
            "status": self.pick("delivered", "delivered", "pending", "Delivered", None),
            "shipping_country": self.pick(
                "US", "GB", "CA", "DE", "us", "other", "", None
            ),
        }

    def item(self, row_index: int) -> dict:
        return {
            "item_id": row_index * 7 % 400,
            "order_id": self.skewed(220),
            "product_id": self.skewed(130),
            "quantity": self.pick(1, 2, 0, -1, 65_535, 65_536, 2**31 - 1),
            "unit_price": self.money(),
        }

    def product(self, product_id: int) -> dict:
        reviews = [
            self.maybe(
                {
                    "author": self.pick("ann", "Ann", None),
                    "rating": self.pick(5, 1, None),
                }
            )
            for _ in range(self.randrange(4))
        ]
        return {
            "product_id": product_id,
            "product_name": self.text(3),
            "category": self.maybe(self.pick("", "steel", "steel", *WORDS)),
            "price": self.money(),
            "stock_quantity": self.pick(5, 5, 0, -1, None),
            "description": self.maybe(self.text(25)),
            "created_at": self.maybe(self.instant(120)),
            "view_count": self.pick(0, 10, 500, -3, None),
            "tags": self.maybe(self.some(["eco", "Eco", "quiet sale", "", None], 4)),
            "attributes": self.maybe(self.attributes(4)),
            "reviews": self.maybe(reviews),
        }

    def activity(self, log_id: int) -> dict:
        ts = self.pick(self.instant(2, 1), self.instant(1_600))
        ts += timedelta(minutes=self.pick(0, 59))
        lo = self.instant(35, 2)
        hi = lo + timedelta(hours=self.pick(0, -2, 2, 2, 26, 900))
        fields = (
            f'"{name}": {self.choice(JSON_VALUES)}'
            for name in ("ip", "device", "amount")
        )
        details_json = "{" + ", ".join(fields) + "}"
        return {
            "log_id": log_id,
            "user_id": self.skewed(90),
            "activity_type": self.pick(
                "view", "follow", "purchase", "booking", "signup", None
            ),
            "activity_date": ts.date(),
            "ts": ts,
            "received_at": ts + timedelta(minutes=self.pick(0, 61, 62, 120, 4_000)),
            "points": self.pick(1, -4, 2**31 - 1, None),
            "details": self.pick(
                details_json, details_json, self.choice(NON_OBJECT_JSON_LINES), None
            ),
            "page_url": self.maybe("/home"),
            "device_type": self.pick("phone", "Phone", None),
            "country_code": self.pick("US", "", None),
            "followed_id": self.maybe(self.pick(self.skewed(90), self.randrange(90))),
            "room_id": self.maybe(self.skewed(6)),
            "during": self.maybe({"lo": self.maybe(lo), "hi": self.maybe(hi)}),
            "signup": self.maybe(self.account()),
        }

    def document_line(self) -> str:
        review = self.pick(
            {"user": "a", "rating": 5}, {"rating": 4.0}, {"mood": 1}, {}, None, 3
        )
        document = {
            "product_id": self.pick("p1", "p2", "p3", None, 7),
            "name": self.maybe(self.text(2)),
            "description": self.pick(
                self.text(8), self.text(8), self.text(8), ["steel"]
            ),
            "price": self.pick(10, 1.005, -2.675, 999999999.999, 1e9, 1e-7, "10", None),
            "stock_count": self.pick(3, 3, -(2**31), 2**31, 2**63, 3.0, True, None),
            "created_at": self.choice(DATES),
            "reviews": self.pick([], [review], [{"comment": "ok"}, review], review),
            self.pick("category", "category", "Name", "a.b"): self.pick(
                "x", {"c": [[{"d": 1.5}]]}
            ),
        }
        fields = self.sample(list(document.items()), self.randint(0, 5))
        line = json.dumps(dict(fields), ensure_ascii=self.pick(True, False))
        return (
            self.choice(NON_OBJECT_JSON_LINES)
            if self.random() < 0.12
            else line + self.pick("", "", "\r")
        )

    def bulk_file(self, file_id: int) -> dict:
        lines = []
        for _ in range(self.randrange(25)):
            metadata = {
                "_index": self.pick("outlet", "", "a/b=c", "123", 5, None),
                "_id": self.pick("hot", "hot", "p1", "", "1:2", 5, None),
            }
            fields = self.sample(list(metadata.items()), self.randint(0, 2))
            action = json.dumps({"index": dict(fields)})
            invalid_action = self.pick(
                '{"store": {}}', '{"index": []}', *NON_OBJECT_JSON_LINES
            )
            lines += [
                invalid_action if self.random() < 0.1 else action,
                self.document_line(),
            ]
        body = "\n".join(lines[: self.pick(None, None, -1)]) + self.pick(
            "", "\n", "\n", "\n\n"
        )
        return self._file(file_id, "bulk", body)

    def command_file(self, file_id: int) -> dict:
        arg_values = ["set", "k", "", "größe", "a\r\nb", "*1\r\n$1\r\nx\r\n", "$3"]
        body = "".join(
            encode_command(*self.choices(arg_values, k=self.randint(1, 4)))
            for _ in range(self.randrange(8))
        )
        malformed_frames = [
            "*0\r\n",
            "*2\r\n$1\r\na\r\n",
            "*1\r\n$1\r\nab\r\n",
            "*1\r\n$-1\r\n",
        ]
        tail = self.pick("", "", *malformed_frames) + self.pick(
            "", encode_command("PING"), "*"
        )
        return self._file(file_id, "commands", body + tail)

    def _file(self, file_id: int, kind: str, body: str) -> dict:
        received_at = self.instant(60, 24 * 10)
        return {
            "file_id": file_id,
            "received_at": received_at,
            "kind": kind,
            "dataset": "catalog",
            "body": body,
        }

    def search(self, search_id: int) -> dict:
        kind = "match phrase bool fuzzy substring contains radius polygon".split()[
            search_id % 8
        ]
        query_by_kind = {
            "fuzzy": self.choice(NAMES),
            "substring": self.text(2)[: self.randrange(9)],
        }
        return {
            "search_id": search_id,
            "kind": kind,
            "query_text": self.maybe(
                query_by_kind.get(kind, self.text(3)), 0.3 if kind == "bool" else 0.1
            ),
            "should_text": self.maybe(self.text(2), 0.3),
            "must_not_text": self.maybe(self.text(1), 0.3),
            "category": self.pick("steel", "", None, None, None),
            "min_views": self.pick(0, 11, None, None, None),
            "tags": self.maybe(self.some(["eco", "", None], 2), 0.5),
            "fragment": self.maybe(self.attributes(self.pick(1, 2)), 0.2),
            "centre": self.point(),
            "radius_km": self.pick(
                0.0, 0.5, 30.0, 160.0, 9e3, 1e9, -1.0, NAN, INFINITY, None
            ),
            "corners": self.maybe([self.point() for _ in range(self.randint(2, 7))]),
        }

    def change(self, row_index: int) -> dict:
        row = {
            "seq": row_index * 3,
            "origin": f"src-{self.skewed(3)}",
            "txn": self.pick(
                1, self.randrange(70), self.randrange(70), self.randrange(70)
            ),
            "ts": self.instant(10),
            "op": self.pick(
                "insert", "update", "update", "delete", "commit", "commit", "truncate"
            ),
        }
        if row["op"] == "commit":
            return row
        return row | {
            "table_name": self.pick(
                "app_users", "app_users", "app_users", "trial_users", None
            ),
            "row_id": self.maybe(self.skewed(110), 0.05),
            "old_row": self.pick(self.account(), self.account(), {}, None),
            "new_row": self.pick(self.account(), self.account(), {}, None),
        }

    def command(self, row_index: int) -> dict:
        cmd, *args = self.choice(COMMANDS.strip().replace("\n", "|").split("|")).split()
        if self.random() < 0.006:
            cmd, args = self.pick("DEL", "unlink"), []
        cold_key = f"{{user:{self.randrange(400)}}}:x"
        return {
            "seq": row_index * 1_000_003,
            "ts": utc(2026, 1, 31, 22, 55)
            + timedelta(seconds=2 * row_index, microseconds=row_index % 2),
            "client_id": self.maybe(self.randrange(5)),
            "cmd": cmd,
            "cache_key": self.pick(
                "hot", "hot", "hot", *self.choices(KEYS, k=4), cold_key
            ),
            "args": [None if arg == "NULL" else arg for arg in args],
        }

    def statement(self, row_index: int) -> dict:
        base_ts = utc(2026, 1, 31, self.pick(0, 22, 23), self.pick(0, 30))
        return {
            "entry_id": row_index * 7 % 500,
            "host": f"db-{self.skewed(5)}",
            "ts": base_ts
            - timedelta(days=self.pick(0, 0, 0, 0, -2, 1, 2, 6, 7, 89, 90)),
            "sql_text": self.maybe("".join(self.some(SQL_FRAGMENTS, 5))),
            "table_name": self.pick("users", "users", "Users", "", None),
            "op": self.pick("select", "insert", "update", "delete", "SELECT", None),
            "index_name": self.pick("pk", "", None),
            "elapsed_us": self.pick(
                5, 500_000, 5_000_000, 10_000_001, self.randrange(10**7), None
            ),
            "wait_event": self.maybe(self.choice(WORDS)),
            "wait_us": self.pick(0, 5, 1_005, None),
            "log_level": self.pick("error", "error", "ERROR", None),
            "message": self.pick(
                "Connection lost", "read_timeout", "timeouts", "", None
            ),
        }

    def lock(self) -> dict:
        pid = self.randrange(24)
        return {
            "host": f"db-{self.skewed(4)}",
            "ts": self.pick(
                utc(2026, 1, 30), utc(2026, 1, 30), utc(2026, 1, 30, 0, 0, 0, 1)
            ),
            "pid": pid,
            "db_user": self.maybe("app"),
            "sql_text": self.maybe(f"UPDATE t{pid}"),
            "locktype": "tuple",
            "relation_id": self.pick(1, 2, None),
            "page_no": self.pick(1, None),
            "tuple_no": self.pick(1, None),
            "is_granted": self.pick(True, False),
        }

    def server_sample(self, row_index: int) -> dict:
        gtid_entries = [
            "src-0:1-30:33",
            "src-1:1-20:5-9:40-45",
            "src-1:21",
            "src-2:0-900",
            "new:4",
        ]
        gtid_entries += [
            "src-0",
            "src-2:9-3",
            "src-1:1-x",
            ":4",
            "",
            "src-0:" + "9" * 20,
        ]
        table_stats = [
            {
                "table_name": self.pick("users", "orders", None),
                "seq_scan": self.pick(3, 3, 0, None),
                "seq_tup_read": self.pick(10, 10, 99, None),
                "n_live_tup": self.pick(800, 5, 0, None),
                "n_dead_tup": self.pick(0, 1, 160, 161, None),
            }
            for _ in range(self.randrange(9))
        ]
        index_stats = [
            {
                "table_name": "users",
                "index_name": self.maybe("by_age"),
                "is_unique": self.pick(False, False, False, True, None),
                "idx_scan": self.pick(0, 0, 0, 1, None),
                "size_bytes": self.pick(
                    0, 10_239, 10_240, 10_752, 10 * 2**20 - 1, 2**45, None
                ),
            }
            for _ in range(self.randrange(9))
        ]
        return {
            "host": f"db-{self.skewed(12)}",
            "ts": utc(2025, 12, 22) + timedelta(hours=2 * row_index),
            "health": self.pick("green", "yellow", "red", "RED", None),
            "heap_pct": self.pick(75.0, 75.1, 85.0, 99.0, NAN, INFINITY, None),
            "disk_pct": self.pick(10.0, 90.0, 90.5, None),
            "pending_tasks": self.pick(10, 11, 51, None),
            "read_requests": self.maybe(self.pick(800 * row_index, 800 * row_index, 0)),
            "disk_reads": self.maybe(self.pick(8, 8, 8, 1) * row_index),
            "docs_indexed": self.maybe(
                self.pick(1_000 * row_index, 1_000 * row_index - 200, 5)
            ),
            "executed_set": self.maybe(",".join(self.some(gtid_entries, 5))),
            "table_stats": self.maybe([*table_stats, None], 0.5),
            "index_stats": self.maybe([*index_stats, None], 0.5),
        }

    def document(self, doc_id: int) -> dict:
        lang = self.pick("en", "en", "EN", "de", None)
        return {"doc_id": doc_id, "text": self.maybe(self.text(12)), "lang": lang}

    def page(self, page_id: int) -> dict:
        return {
            "page_id": page_id,
            "html": self.maybe("".join(self.some(HTML_FRAGMENTS, 7)), 0.03),
        }

    def log_position(self, row_index: int) -> dict:
        def generate_lsn() -> str | None:
            valid_lsn = f"{self.pick(0, 1, 1, 0xFFFFFFFF):X}/{self.pick(0, 5, 2**30, 2**30 + 6):08x}"
            return self.pick(
                *[valid_lsn] * 12, "1/", "g/1", "0/123456789", " 0/1", "0/1\n", None
            )

        host, time_step = (
            (0, row_index // 3)
            if row_index % 3 == 0
            else (row_index % 12, row_index // 12 * 4)
        )
        lsn_columns = ("written_lsn", "flushed_lsn", "replayed_lsn", "checkpoint_lsn")
        return {name: generate_lsn() for name in lsn_columns} | {
            "host": f"db-{host}",
            "ts": utc(2026, 1, 31)
            + timedelta(minutes=15 * time_step, microseconds=self.pick(0, 0, 7)),
            "source_host": self.pick("db-0", "db-0", "db-1", "DB-1", None),
        }

    def buffer_page(self, buffer_id: int) -> dict:
        return {
            "buffer_id": buffer_id,
            "host": f"db-{self.skewed(6)}",
            "page_type": self.pick("index", "index", "Index", "", None),
            "table_name": self.pick("users", "users", "Users", None),
            "index_name": self.pick("pk", "", None),
            "is_dirty": self.pick(True, False, None),
        }

    def product_change(self, row_index: int) -> dict:
        after_image = {
            "product_name": self.maybe(self.text(2)),
            "price": self.maybe(self.money()),
        }
        return {
            "seq": row_index * 3,
            "ts": self.instant(1),
            "op": self.pick("insert", "update", "update", "update", "delete", "Update"),
            "old_id": self.maybe(self.skewed(160)),
            "new_id": self.maybe(self.skewed(160)),
            "new_row": self.maybe(after_image),
        }
