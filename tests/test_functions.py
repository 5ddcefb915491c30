"""Column helpers on small hand-built rows."""

import datetime as dt
from decimal import Decimal


from metroflow.functions import columns as C


def test_whole_number_accepts_integer_text_and_floats(spark):
    df = spark.createDataFrame([("1",), ("1.0",), (" 2",), ("2.5",), ("bad",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(C.whole_number("v")).collect()]
    assert got == [1, 1, 2, None, None, None, None]


def test_to_integer_rounds_half_up(spark):
    df = spark.createDataFrame([(1.5,), (2.4,), (2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(C.to_integer("v")).collect()] == [2, 2, 3, None]


def test_surrogate_keys_differ_for_null_and_empty(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(C.surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 3
    assert all(len(k) == 32 and k == k.lower() for k in keys)


def test_surrogate_key_matches_md5_of_joined_text(spark):
    import hashlib

    df = spark.createDataFrame([(2, dt.datetime(2019, 1, 1, 0, 0, 5))], "v long, t timestamp_ntz")
    got = df.select(C.surrogate_key("v", C.timestamp_text("t"))).first()[0]
    assert got == hashlib.md5(b"2-2019-01-01 00:00:05").hexdigest()


def test_payment_labels(spark):
    df = spark.createDataFrame([(1,), (6,), (7,), (None,)], "p long")
    assert [r[0] for r in df.select(C.payment_label("p")).collect()] == ["Credit card", "Voided trip", None, None]


def test_duration_uses_whole_epoch_seconds(spark):
    rows = [
        (dt.datetime(2021, 6, 1, 0, 0, 0, 900000), dt.datetime(2021, 6, 1, 0, 0, 1, 100000)),
        (dt.datetime(2021, 6, 1, 1, 0, 0), dt.datetime(2021, 6, 1, 0, 30, 0)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(C.duration("a", "b"), C.duration("a", "b", "minutes")).collect()
    assert got[0][0] == 1
    assert got[1][0] == -1800 and got[1][1] == -30.0


def test_parse_datetime_rejects_impossible_and_other_text(spark):
    df = spark.createDataFrame(
        [("2019-02-28 10:00:00",), ("2019-02-30 10:00:00",), ("not recorded",), ("2019/03/04 07:15",), ("",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(C.parse_datetime("t")).collect()]
    assert got == [dt.datetime(2019, 2, 28, 10), None, None, None, None, None]


def test_parse_datetime_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-03-10 02:30:00",)], "t string")
        got = df.select(C.parse_datetime("t"), C.month_start(C.parse_datetime("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == dt.datetime(2019, 3, 10, 2, 30)
    assert got[1] == dt.datetime(2019, 3, 1)


def test_decimal_keeps_cents(spark):
    df = spark.createDataFrame([(0.29,), (12.35,)], "v double")
    assert [r[0] for r in df.select(C.to_decimal("v")).collect()] == [Decimal("0.290000000"), Decimal("12.350000000")]


def test_replace_text_is_exact(spark):
    df = spark.createDataFrame([("Boro Zone",), ("boro zone",), ("Yellow Zone",)], "s string")
    got = [r[0] for r in df.select(C.replace_text("s", "Boro Zone", "Green Zone")).collect()]
    assert got == ["Green Zone", "boro zone", "Yellow Zone"]


def test_event_instant_round_trips_through_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 2, 30),), (dt.datetime(2021, 6, 1, 23, 59, 59),)], "t timestamp_ntz")
        got = [r[0] for r in df.select(C.wall_clock(C.event_instant("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2021, 6, 1, 23, 59, 59)]
