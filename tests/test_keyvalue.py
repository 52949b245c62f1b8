"""Tests for key-value state, checked against a reference model that runs commands sequentially."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tallyhouse.jobs.common import AS_OF
from tallyhouse.jobs.keyvalue import files, state, traffic
from tallyhouse.jobs.streams.live_tables import stream_live_keys
from tallyhouse.keyvalue import boards, counters, hashes, sets, strings
from tallyhouse.keyvalue.rewrite import to_replayable_log, rewrite_log
from tallyhouse.sources.command_files import parse_command_files
from tallyhouse.sources.landed_files import read_folder
from tallyhouse.sources.tables import SCHEMAS, load_table
from tests import keyvalue_model as model
from tests.plan_summary import PlanSummary
from tests.support import assert_same_rows, read_rows, collect_rows, write_tables


def make_single_key_log(commands):
    """Build a one-key log from commands like ``"SET a NX"``, a second apart, just before AS_OF."""
    return [
        {
            "seq": seq,
            "ts": AS_OF - timedelta(seconds=len(commands) - seq),
            "cmd": command.split()[0],
            "cache_key": "hot",
            "args": command.split()[1:],
        }
        for seq, command in enumerate(commands)
    ]


def create_log_df(spark, log):
    return spark.createDataFrame(log, SCHEMAS["command_log"])


def test_string_values_and_ttls_match_model(spark, data_dir):
    log = read_rows(data_dir, "command_log")
    live_entries = {
        key: (
            value,
            -1 if expiry is None else math.ceil((expiry - AS_OF).total_seconds()),
        )
        for key, value, expiry in model.StringStoreModel(log).live(AS_OF)
    }
    string_commands = ("GET", "SET", "INCR", "DECR", "CAPINCR")
    keys = {row["cache_key"] for row in log if row["cmd"].upper() in string_commands}
    expected = [(key, *live_entries.get(key, (None, -2))) for key in keys]
    assert_same_rows(state.replay_string_keys(spark, data_dir), expected)


def test_stream_live_keys_matches_model(spark, data_dir):
    expected = model.StringStoreModel(read_rows(data_dir, "command_log")).live(AS_OF)
    assert_same_rows(stream_live_keys(spark, data_dir), expected)


def test_conditional_writes_ignore_counters(spark, data_dir):
    log = [
        r
        for r in read_rows(data_dir, "command_log")
        if r["cmd"].upper() not in counters.COUNTER_COMMANDS
    ]
    expected = model.StringStoreModel(log).conditional_writes
    assert_same_rows(state.conditional_write_outcomes(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "replay"),
    [
        (state.bounded_counter_outcomes, model.quota_requests),
        (state.replay_hashes, model.hash_fields),
        (state.replay_lists, model.list_elements),
    ],
)
def test_replayed_state_matches_model(spark, data_dir, job, replay):
    assert_same_rows(job(spark, data_dir), replay(read_rows(data_dir, "command_log")))


@given(
    st.lists(st.sampled_from(counters.COUNTER_COMMANDS), max_size=60),
    st.integers(-40, 60),
)
def test_counter_effect_matches_sequential_replay(commands, initial_value):
    accumulator = counters.CounterEffectAccumulator(cap=10)
    expected = initial_value
    for command in commands:
        accumulator.add(command)
        expected += {"INCR": 1, "DECR": -1, "CAPINCR": expected < 10}[command]
    assert (
        counters.apply_counter_effect(initial_value, accumulator.effect()) == expected
    )


def test_key_expires_exactly_at_ttl(spark):
    log = make_single_key_log(["SET a EX 2", "SET b NX", "SET c NX"])
    outcomes_df = strings.conditional_writes(create_log_df(spark, log)).select(
        "seq", "applied"
    )
    assert_same_rows(outcomes_df, [(1, False), (2, True)])


@pytest.mark.parametrize("refused", ["SET b XX", "DELIFEQ b", "EXPIRE 5"])
def test_rejected_write_on_expired_key_leaves_state_unchanged(spark, refused):
    log = make_single_key_log(["SET a EX 10", refused, "SET c NX"])
    for row, seconds in zip(log, (0, 20, 5)):
        row["ts"] = AS_OF + timedelta(seconds=seconds)
    last_write_df = strings.conditional_writes(create_log_df(spark, log)).filter(
        "seq = 2"
    )
    assert_same_rows(last_write_df.select("value_before", "applied"), [("a", False)])
    assert model.StringStoreModel(log).conditional_writes[-1][-2:] == ("a", False)


def test_set_stores_value_when_expiry_exceeds_timestamp_range(spark, tmp_path):
    log = make_single_key_log(["SET old", "SET new EX 9999999999999"])
    input_dir = write_tables(tmp_path, command_log=log)
    [(_, value, ttl)] = collect_rows(state.replay_string_keys(spark, input_dir))
    assert value == "new" and ttl > 9 * 10**12


def test_hincrby_is_ignored_once_value_has_nineteen_digits(spark):
    log = make_single_key_log(
        ["HSET n 999999999999999999", "HINCRBY n 1", "HINCRBY n -5", "HINCRBY m 2"]
    )
    fields_df = hashes.hash_fields(create_log_df(spark, log))
    assert_same_rows(fields_df, [("hot", "n", str(10**18)), ("hot", "m", "2")])


def test_large_hash_is_single_map_and_lookup_pushes_down_key_filter(spark, tmp_path):
    log = make_single_key_log(["HSET " + " ".join(f"f{n} v{n}" for n in range(10_001))])
    state.replay_hashes(spark, write_tables(tmp_path, command_log=log))
    lookup_df = spark.table("hash_maps").filter("cache_key = 'hot'")
    assert "EqualTo(cache_key,hot)" in PlanSummary.of(lookup_df).pushed_filters
    assert lookup_df.collect() == [
        ("hot", {f"f{n}": f"v{n}" for n in range(10_001)}, 10_001)
    ]


def test_rewritten_log_files_rebuild_same_state(spark, data_dir, tmp_path):
    files.rewrite_command_log(spark, data_dir, chunk_elements=3, out_dir=str(tmp_path))
    parts = sorted(tmp_path.glob("command_files/part-*"))
    (tmp_path / "joined").mkdir()
    (tmp_path / "joined" / "commands").write_bytes(
        b"".join(part.read_bytes() for part in parts)
    )
    parsed_df = parse_command_files(
        read_folder(spark, str(tmp_path / "joined"), "node")
    )
    log_df = to_replayable_log(
        parsed_df.withColumn("seq", col("offset")), AS_OF + timedelta(days=9)
    )

    new_log = log_df.toArrow().to_pylist()
    old_log = read_rows(data_dir, "command_log")
    assert not any(row["is_damaged"] for row in new_log)
    assert max(Counter((row["cache_key"], row["cmd"]) for row in new_log).values()) == 1
    assert_same_rows(
        model.StringStoreModel(new_log).live(AS_OF),
        model.StringStoreModel(old_log).live(AS_OF),
    )
    assert_same_rows(model.hash_fields(new_log), model.hash_fields(old_log))
    assert_same_rows(model.list_elements(new_log), model.list_elements(old_log))
    for rebuild in (sets.set_members, boards.board_scores):
        assert_same_rows(
            rebuild(log_df), rebuild(load_table(spark, data_dir, "command_log"))
        )


def test_large_set_is_rewritten_as_one_command_in_multiple_chunks(spark):
    log_df = create_log_df(
        spark, make_single_key_log(["SADD " + " ".join(map(str, range(10_001)))])
    )
    chunks_df = rewrite_log(log_df, AS_OF).select(
        "seq", "chunk", "arg_count", size("args")
    )
    assert_same_rows(chunks_df, [(1, 0, 10_001, 10_000), (1, 1, 10_001, 1)])


def slot_of(key):
    hash_tag, closing_brace, _ = key.partition("{")[2].partition("}")
    crc = 0
    for byte in (hash_tag if closing_brace and hash_tag else key).encode():
        crc ^= byte << 8
        for _ in range(8):
            crc = (crc << 1 ^ (0x1021 if crc & 0x8000 else 0)) & 0xFFFF
    return crc % 16_384


def test_key_slot_skew_matches_reference_crc16(spark, data_dir):
    assert slot_of("123456789") == 12_739
    keys = [row["cache_key"] for row in read_rows(data_dir, "command_log")]
    cmd_counts = Counter(map(slot_of, keys))
    key_counts = Counter(map(slot_of, set(keys)))
    expected = [
        (slot, key_counts[slot], n, n * 16_384 / len(keys))
        for slot, n in cmd_counts.items()
    ]
    assert_same_rows(traffic.key_slot_skew(spark, data_dir), expected)
