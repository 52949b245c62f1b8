"""Sequential reference implementation of a key-value store, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta


def integer(text: str | None) -> int | None:
    return (
        int(text) if text is not None and re.fullmatch(r"-?[0-9]{1,18}", text) else None
    )


def sort_commands(log: list[dict]) -> list[tuple]:
    return [
        (row["seq"], row["ts"], row["cmd"].upper(), row["cache_key"], row["args"])
        for row in sorted(log, key=lambda row: row["seq"])
    ]


class StringStoreModel:
    def __init__(self, log: list[dict]) -> None:
        self.values = {}
        self.deadlines = {}
        self.conditional_writes = []
        self.reads = []
        for seq, now, cmd, key, args in sort_commands(log):
            self._execute(seq, now, cmd, key, args)

    def live(self, as_of: datetime) -> list[tuple]:
        entries = [
            (key, value, self.deadlines.get(key)) for key, value in self.values.items()
        ]
        return [entry for entry in entries if entry[2] is None or entry[2] > as_of]

    def _execute(self, seq, now, cmd, key, args) -> None:
        has_expired = key in self.deadlines and self.deadlines[key] <= now
        value = None if has_expired else self.values.get(key)
        if cmd == "GET":
            self.reads.append((seq, key, value))
        elif cmd == "SET" and args and None not in args:
            self._set(seq, now, key, args, value)
        elif cmd in ("INCR", "DECR", "CAPINCR"):
            counter = 0 if value is None else integer(value)
            if counter is not None and (cmd != "CAPINCR" or counter < 100):
                if has_expired:
                    self._remove(key)
                self.values[key] = str(counter + (-1 if cmd == "DECR" else 1))
        elif cmd == "EXPIRE" and len(args) == 1 and integer(args[0]) is not None:
            if value is not None:
                self.deadlines[key] = now + timedelta(seconds=int(args[0]))
        elif cmd == "DELIFEQ" and len(args) == 1:
            self.conditional_writes.append((seq, key, cmd, value, value == args[0]))
            if value == args[0]:
                self._remove(key)
        elif cmd in ("DEL", "UNLINK"):
            self._remove(key)

    def _set(self, seq, now, key, args, old_value) -> None:
        condition = None
        ttl_seconds = None
        options = iter(args[1:])
        for option in map(str.upper, options):
            if option in ("NX", "XX") and condition is None:
                condition = option
            elif (
                option != "EX" or (ttl_seconds := integer(next(options, None))) is None
            ):
                return
        should_write = {
            None: True,
            "NX": old_value is None,
            "XX": old_value is not None,
        }[condition]
        if condition:
            self.conditional_writes.append(
                (seq, key, condition, old_value, should_write)
            )
        if should_write:
            self._remove(key)
            self.values[key] = args[0]
            if ttl_seconds is not None:
                self.deadlines[key] = now + timedelta(seconds=ttl_seconds)

    def _remove(self, key) -> None:
        self.values.pop(key, None)
        self.deadlines.pop(key, None)


def quota_requests(log: list[dict], cap: int = 100) -> list[tuple]:
    counters, requests = defaultdict(int), []
    for seq, _, cmd, key, args in sort_commands(log):
        if cmd == "SET" and len(args) == 1 and integer(args[0]) is not None:
            counters[key] = int(args[0])
        elif cmd in ("DEL", "UNLINK"):
            counters[key] = 0
        elif cmd == "CAPINCR":
            accepted = counters[key] < cap
            counters[key] += accepted
            requests.append((seq, key, accepted, counters[key]))
        else:
            counters[key] += {"INCR": 1, "DECR": -1}.get(cmd, 0)
    return requests


def hash_fields(log: list[dict]) -> list[tuple]:
    hashes = defaultdict(dict)
    for _, _, cmd, key, args in sort_commands(log):
        if cmd in ("DEL", "UNLINK"):
            hashes[key].clear()
        elif cmd == "HSET" and len(args) % 2 == 0 and None not in args:
            hashes[key].update(zip(args[::2], args[1::2]))
        elif cmd == "HINCRBY" and len(args) == 2:
            operands = integer(hashes[key].get(args[0], "0")), integer(args[1])
            if None not in operands:
                hashes[key][args[0]] = str(sum(operands))
    return [(key, *entry) for key, fields in hashes.items() for entry in fields.items()]


def between(elements: list, start: int, stop: int) -> list[tuple]:
    """Return (index, element) pairs in [start, stop]; negative bounds count from the end."""
    start, stop = (
        bound + len(elements) if bound < 0 else bound for bound in (start, stop)
    )
    return [
        (pos, element) for pos, element in enumerate(elements) if start <= pos <= stop
    ]


def lists(log: list[dict]) -> dict[str, list]:
    lists_by_key = defaultdict(list)
    for _, _, cmd, key, args in sort_commands(log):
        current, values = lists_by_key[key], [arg for arg in args if arg is not None]
        if cmd == "LTRIM" and len(args) == 2 and None not in map(integer, args):
            lists_by_key[key] = [
                element for _, element in between(current, *map(int, args))
            ]
        else:
            lists_by_key[key] = {
                "LPUSH": values[::-1] + current,
                "RPUSH": current + values,
                "LPOP": current[1:],
                "RPOP": current[:-1],
                "DEL": [],
                "UNLINK": [],
            }.get(cmd, current)
    return lists_by_key


def list_elements(log: list[dict]) -> list[tuple]:
    return [
        (key, *entry)
        for key, values in lists(log).items()
        for entry in enumerate(values)
    ]
