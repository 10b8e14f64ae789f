from datetime import date, datetime

import pytest

from tests.support import evaluate, settings
from tidemill.functions import dates
from tidemill.plans.orders.validation import TIMESTAMP_FORMATS

DATE_KEYS = {
    "2018-03-07 10:00:00": 20180307,
    "2023-03-07T10:00:00": 20230307,
    "2023-3-7": 20230307,
    "2024-02-29": 20240229,
    "2023-3-7 10:00:00": -1,
    " 2023-03-07": -1,
    "2023-3-7\n": -1,
    "2018-02-30": -1,
    "07/03/2023 10:00": -1,
    "2023-03": -1,
    "": -1,
    None: -1,
}

TIMES = {
    "2025-06-02T17:47:24": datetime(2025, 6, 2, 17, 47, 24),
    "2025-06-02t17:47:24": datetime(2025, 6, 2, 17, 47, 24),
    "06/02/2025 12:05 AM": datetime(2025, 6, 2, 0, 5),
    "06/02/2025 12:05 pm": datetime(2025, 6, 2, 12, 5),
    "02-06-2025 17:47": datetime(2025, 6, 2, 17, 47),
    "JUNE 02 2025, 17:47:24": datetime(2025, 6, 2, 17, 47, 24),
    "2099-01-01": datetime(2099, 1, 1),
    "0": datetime(1970, 1, 1),
    "1748886444": datetime(2025, 6, 2, 17, 47, 24),
    # This time falls in New York's daylight saving gap.
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "17488864440": None,
    "06/02/2025 00:05 AM": None,
    "2025-06-02T24:00:00": None,
    "2025-06-02T17:47:60": None,
    "31-06-2025 17:47": None,
    "Jun 02 2025, 17:47:24": None,
    "2025-06-02 ": None,
    "2025-6-2": None,
    None: None,
}


def test_date_key_requires_valid_date_in_first_ten_characters(spark):
    actual = evaluate(
        spark, lambda text: dates.date_key(dates.parse_date_prefix(text)), DATE_KEYS
    )
    assert actual == list(DATE_KEYS.values())


def test_date_key_round_trips(spark):
    days = [date(2024, 2, 29), date(1999, 12, 31), date(9999, 1, 1), None]
    assert (
        evaluate(
            spark, lambda day: dates.date_from_key(dates.date_key(day)), days, "date"
        )
        == days
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_parsing_and_formatting_ignore_session_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed = evaluate(
            spark,
            lambda text: dates.parse_time(text, TIMESTAMP_FORMATS.values()),
            TIMES,
        )
        dst_gap_times = [datetime(2025, 3, 9, 2, 30, 0, 999_999)]
        formatted = evaluate(spark, dates.clock_text, dst_gap_times, "timestamp_ntz")
    assert dict(zip(TIMES, parsed)) == TIMES
    assert formatted == ["2025-03-09 02:30:00"]


def test_season_is_derived_from_month(spark):
    days = [date(2024, month, 1) for month in (12, 2, 3, 5, 6, 8, 9, 11)] + [None]
    expected = ["Winter"] * 2 + ["Spring"] * 2 + ["Summer"] * 2 + ["Fall"] * 2 + [None]
    assert evaluate(spark, dates.season, days, "date") == expected
