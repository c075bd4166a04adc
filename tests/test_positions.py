"""Saved positions, resume positions, lag and consumption progress on made-up rows."""

from paystream.sources.positions import consumer_lag, consumption_progress, resume_positions, saved_positions
from tests.fixtures import envelopes


def test_progress_keeps_topic_names_whole(spark):
    logs = envelopes(spark, "pay-log", ["a", "b", "c"])
    assert [tuple(r) for r in consumption_progress(logs).collect()] == [("pay-log", 0, 3)]


def test_saved_positions_split_at_last_dash(spark):
    store = spark.createDataFrame(
        [
            ("offsets:grp", "recharge-notify-2", "40"),
            ("offsets:grp", "pay-log-0", "1"),
            ("other:grp", "t-0", "5"),
            ("offsets:grp", "nodash", "5"),
            ("offsets:grp", "t-x", "5"),
            ("offsets:grp", "t-1", "5a"),
        ],
        "hash_key string, field string, value string",
    )
    got = {tuple(r) for r in saved_positions(store).collect()}
    assert got == {("grp", "recharge-notify", 2, 40), ("grp", "pay-log", 0, 1)}


def test_resume_reads_unsaved_partitions_from_earliest(spark):
    logs = envelopes(spark, "recharge-notify", [str(i) for i in range(9)], partitions=3)
    store = spark.createDataFrame(
        [("offsets:g", "recharge-notify-0", "2"), ("offsets:g", "recharge-notify-1", "9")],
        "hash_key string, field string, value string",
    )
    saved = saved_positions(store)
    got = {(r.partition, r.start_offset, r.origin) for r in resume_positions(saved, logs).collect()}
    assert got == {(0, 2, "saved"), (1, 9, "saved"), (2, 0, "earliest")}
    lag = {(r.partition, r.lag) for r in consumer_lag(saved, logs).collect()}
    assert lag == {(0, 1), (1, 0), (2, 3)}


def test_starting_offsets_json_for_a_restart(spark):
    import json

    from paystream.sources.positions import starting_offsets_json

    logs = envelopes(spark, "recharge-notify", [str(i) for i in range(6)], partitions=2)
    store = spark.createDataFrame([("offsets:g", "recharge-notify-0", "2")], "hash_key string, field string, value string")
    text = starting_offsets_json(resume_positions(saved_positions(store), logs), "g")
    assert json.loads(text) == {"recharge-notify": {"0": 2, "1": 0}}
