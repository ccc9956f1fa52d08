from datetime import date, datetime

from pyspark.sql.functions import struct

from sylvamix.functions import times
from tests.support.expressions import assert_maps, evaluate
from tests.support.odd_rows import DST_GAP_TIMESTAMP


def test_parse_slashed_time_validates_value_and_format(spark):
    invalid = [
        "2025/2/29 1:00",
        "2025/3/1 24:00",
        "2025/3/1 1:5",
        "25/3/1 1:05",
        "2025/3/1 1:05 ",
        "",
    ]
    valid = {
        "2025/3/9 2:30": DST_GAP_TIMESTAMP,
        "1900/12/31 23:59": datetime(1900, 12, 31, 23, 59),
    }

    assert_maps(spark, times.parse_slashed_time, dict.fromkeys(invalid) | valid)


def test_parse_utc_time_validates_value_and_format(spark):
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00Z\n",
        None,
    ]

    assert_maps(
        spark,
        times.parse_utc_time,
        dict.fromkeys(invalid) | {"2025-03-09T02:30:00Z": DST_GAP_TIMESTAMP},
    )


def test_period_starts_ignore_session_time_zone(spark):
    def period_starts(timestamp):
        two_week_start = times.period_start(timestamp, 14)
        return struct(
            times.hour_start(timestamp), times.week_start(timestamp), two_week_start
        )

    (row,) = evaluate(spark, period_starts, [DST_GAP_TIMESTAMP], "timestamp_ntz")

    assert row == (datetime(2025, 3, 9, 2), date(2025, 3, 3), date(2025, 2, 27))
