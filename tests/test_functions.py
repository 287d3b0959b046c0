import calendar
import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from crewledger.functions import dates, geo, lists, numbers, parsing, text, urls


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def at(iso_time: str):
    return dates.timestamp_ntz_literal(datetime.fromisoformat(iso_time))


def strings(*values: str | None):
    return [lit(value).cast("string") for value in values]


def test_one_microsecond_across_new_year_crosses_every_boundary(evaluate):
    saturday = at("2022-12-31 23:59:59.999999")
    sunday = at("2023-01-01")
    units = [
        "microsecond",
        "millisecond",
        "second",
        "minute",
        "hour",
        "day",
        "week",
        "month",
        "quarter",
        "year",
    ]
    assert (
        evaluate(
            *(dates.count_period_boundaries(unit, saturday, sunday) for unit in units)
        )
        == [1] * 10
    )
    assert (
        evaluate(
            *(dates.count_period_boundaries(unit, sunday, saturday) for unit in units)
        )
        == [-1] * 10
    )


def test_boundaries_ignore_daylight_saving_and_the_unix_epoch(evaluate):
    assert evaluate(
        dates.count_period_boundaries(
            "hour", at("2024-03-10 01:59"), at("2024-03-10 02:30")
        ),
        dates.count_period_boundaries(
            "minute", at("1969-12-31 23:59:30"), at("1970-01-01 00:00:10")
        ),
        dates.count_period_boundaries("week", at("2024-06-30"), at("2024-07-06 23:59")),
        dates.hour_start(at("2024-03-10 02:30:01")),
    ) == [1, 1, 0, datetime(2024, 3, 10, 2)]


def test_unknown_units_raise_value_error():
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_number("fortnight", "time")
    with pytest.raises(ValueError, match="furlong"):
        geo.great_circle_distance("a", "b", "c", "d", unit="furlong")


def test_calendar_periods(evaluate):
    assert evaluate(
        dates.week_start(at("2024-06-28"), calendar.SATURDAY),
        dates.week_start(at("2024-06-29"), calendar.SATURDAY),
        *(
            dates.period_end(unit, at("2024-02-10"))
            for unit in ("month", "quarter", "year")
        ),
    ) == [
        date(2024, 6, 22),
        date(2024, 6, 29),
        date(2024, 2, 29),
        date(2024, 3, 31),
        date(2024, 12, 31),
    ]
    assert evaluate(dates.add_interval(at("2024-01-31 08:00"), 1, "month")) == [
        datetime(2024, 2, 29, 8)
    ]


def test_epoch_seconds_to_date_returns_null_when_out_of_range(evaluate):
    seconds = [-1, -62135596800, -62135596801, 253402300799, 253402300800, 2**63 - 1]
    actual = evaluate(*(dates.epoch_seconds_to_date(lit(value)) for value in seconds))
    assert actual == [date(1969, 12, 31), date.min, None, date.max, None, None]


def test_integer_division_and_null_safe_sums(evaluate):
    assert evaluate(
        numbers.truncate_divide(lit(-7), 2),
        numbers.floor_divide(lit(-7), 2),
        numbers.truncate_divide(lit(2**62 + 1), 1),
        numbers.null_safe_sum(lit(None), lit(2), lit(3)),
    ) == [-3, -4, 2**62 + 1, 5]


def test_feed_time_requires_exact_format(evaluate):
    valid = "2024/02/29 16:44:48.038105"
    # Synthetic malformed variants of the valid timestamp.
    invalid = [
        valid + "\n",
        " " + valid,
        valid[:-3],
        valid.replace("/", "-"),
        "2023" + valid[4:],
        "0000" + valid[4:],
        "",
        None,
    ]
    actual = evaluate(*map(parsing.feed_time, strings(valid, *invalid)))
    assert actual == [datetime(2024, 2, 29, 16, 44, 48, 38105), *[None] * len(invalid)]


def test_parse_digits_accepts_only_ascii_digits(evaluate):
    inputs = strings("007", "1000", "-1", " 4", "4\n", "٤", "")
    assert evaluate(*(parsing.parse_digits(value, 3, "int") for value in inputs)) == [
        7,
        *[None] * 6,
    ]


def test_json_value_returns_null_for_malformed_json(evaluate):
    # Synthetic malformed variants of the valid JSON.
    invalid = [
        '[{"id":4}] x',
        '[{"id":4}]]',
        '[{"id":4}],1',
        "[{'id':4}]",
        '[{"id":4},',
        "",
        None,
    ]
    inputs = strings(' [{"id":4},5] ', *invalid)
    assert evaluate(*(parsing.json_value(value, "$[0].id") for value in inputs)) == [
        "4",
        *[None] * 7,
    ]


def test_case_folding_is_ascii_only(evaluate):
    assert evaluate(text.ascii_upper(lit("xıé"))) == ["Xıé"]
    notes = strings("a FRAUD_x", "fraudAx", "ſcam", "1+1")
    actual = evaluate(
        *(text.contains_any(note, ["fraud_x", "scam", "1+1"]) for note in notes)
    )
    assert actual == [True, False, False, True]


def test_find_first_keyword_uses_keyword_order_not_text_position(evaluate):
    notes = strings("Search, then Map Search", "search", None)
    actual = evaluate(
        *(
            text.find_first_keyword(
                note, {"Map Search": "maps", "Search": "web"}, "none"
            )
            for note in notes
        )
    )
    assert actual == ["maps", "none", "none"]


def test_surrogate_key_encodes_null_as_empty_string(evaluate):
    key = text.surrogate_key(lit(7), lit(None), lit(date(2024, 6, 30)))
    assert evaluate(key) == [hashlib.md5(b"7--2024-06-30").hexdigest()]


def test_latest_element_orders_by_time_then_position(evaluate):
    elements = expr(
        "array(struct(2, 'a'), struct(2, 'b'), struct(null, 'c'), null, struct(1, 'd'))"
    ).cast("array<struct<at: int, name: string>>")
    assert evaluate(
        lists.latest_element(elements, "at")["name"],
        lists.latest_element(elements, "at", lambda element: element["name"] > "b")[
            "name"
        ],
        lists.latest_element(elements, "at", lambda element: element["at"] > 2),
    ) == ["b", "d", None]


def test_great_circle_distance_handles_date_line_and_antipodes(evaluate):
    def distance(*coordinates, unit="mi"):
        return geo.great_circle_distance(*map(lit, coordinates), unit=unit)

    miles_per_degree = 3961 * math.pi / 180
    actual = evaluate(
        distance(0, 179.5, 0, -179.5),
        distance(10, 20, -10, -160),
        distance(0, 0, 1, 0, unit="km"),
    )
    assert actual == pytest.approx(
        [miles_per_degree, 180 * miles_per_degree, 1.60934 * miles_per_degree]
    )
    assert evaluate(distance(48.1, 11.5, 48.1, 11.5), distance(None, 0, 0, 0)) == [
        0,
        None,
    ]


@pytest.mark.parametrize(
    ("url", "parts"),
    [
        ("https://a.test:80/x/y?utm_source=s#top", ["a.test:80", "x/y", "s#top"]),
        ("http://a.test?xutm_source=t&utm_source=u", ["a.test", "", "t"]),
        ("android-app://app.test/p", ["app.test", "/app.test/p", None]),
        ("a.test", ["a.test", "a.test", None]),
        ("a.test/?utm_source=&b", ["a.test", "", None]),
        (None, [None, None, None]),
    ],
)
def test_url_parts(evaluate, url, parts):
    (url,) = strings(url)
    assert (
        evaluate(
            urls.url_host(url),
            urls.url_path(url),
            urls.url_parameter(url, "utm_source"),
        )
        == parts
    )
