import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from martwright.functions.dates import hour_start
from martwright.functions.geo import great_circle_km
from martwright.functions.money import percent, ratio
from martwright.functions.parsing import is_parseable, parse_as, parse_date_key
from martwright.functions.text import fold_case_and_accents
from martwright.schemas import AMOUNT, LATITUDE, TEXT, TIMESTAMP, INTEGER
from tests.support import collect_tuples

# The malformed values are synthetic.
PARSE_CASES = {
    TEXT: {" a ": " a ", " ": " "},
    INTEGER: {
        "0": 0,
        "007": 7,
        "999999999": 999_999_999,
        **dict.fromkeys(["1234567890", "-1", "+1", "1.0", " 1", "1\n", "١", "one"]),
    },
    AMOUNT: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "0" * 50 + "7": Decimal("7.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "9" * 50, "5.", ".5", "1,50", "1e2", "+1", "1 ", "NaN"]
        ),
    },
    LATITUDE: {"-23.123456785": Decimal("-23.12345679"), "-123.4": None},
    TIMESTAMP: {
        "04-09-16 21:15": datetime(2016, 9, 4, 21, 15),
        "4-9-16 1:05": datetime(2016, 9, 4, 1, 5),
        "31-12-69 23:59": datetime(2069, 12, 31, 23, 59),
        "01-01-70 00:00": datetime(1970, 1, 1),
        "15-10-17 00:30": datetime(2017, 10, 15, 0, 30),
        **dict.fromkeys(
            [
                "01-01-18 24:00",
                "01-01-18 10:60",
                "01-01-18 10:5",
                "01-01-2018 10:00",
                "01-01-18 10:00 ",
            ]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("declared_type", PARSE_CASES)
def test_parsing_requires_exact_format(spark, settings, declared_type, ansi):
    settings(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    expected = {**PARSE_CASES[declared_type], "": None, None: None}
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    result_df = input_df.select(
        "text", parse_as("text", declared_type), is_parseable("text", declared_type)
    )
    assert collect_tuples(result_df) == [
        (text, value, value is not None) for text, value in expected.items()
    ]


def test_date_keys_are_parsed_only_for_valid_dates(spark):
    expected_keys = {}
    for year in range(1970, 2070):
        for month in range(14):
            for day in range(33):
                try:
                    key = int(f"{date(year, month, day):%Y%m%d}")
                except ValueError:
                    key = None
                expected_keys[f"{day}-{month}-{year % 100:02d} 9:30"] = key
                expected_keys[f"{day:02d}-{month:02d}-{year % 100:02d} 23:59"] = key
    input_df = spark.createDataFrame([(text,) for text in expected_keys], "text string")
    assert (
        dict(collect_tuples(input_df.select("text", parse_date_key("text"))))
        == expected_keys
    )


def test_ratio_and_percent_round_half_up_without_double_rounding(spark):
    rng = random.Random(5)
    divisors = [rng.choice([8, 200, -400, rng.randint(1, 9999)]) for _ in range(3000)]
    cents = [(rng.randint(-1_000_000, 1_000_000), divisor) for divisor in divisors]
    # The second pair falls just below a rounding midpoint, so double rounding would round it up.
    cents += [(201, 200), (5 * 10**13, 10**18 + 1), (7, 0)]
    pairs = [
        (Decimal(dividend).scaleb(-2), Decimal(divisor).scaleb(-2))
        for dividend, divisor in cents
    ]
    df = spark.createDataFrame(pairs, "a decimal(20,2), b decimal(20,2)").select(
        ratio("a", "b"), percent("a", "b")
    )
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        expected = [
            (round(a / b, 2), round(100 * a / b, 2)) if b else (None, None)
            for a, b in pairs
        ]
    assert collect_tuples(df) == expected


def test_folding_lowercases_and_strips_precomposed_and_combining_accents(spark):
    names = {
        "SÃO Çedro": "sao cedro",
        "sa\u0303o": "sao",
        " Zeta ": " zeta ",
        "Việt": "viet",
        "Øl": "øl",
        None: None,
    }
    input_df = spark.createDataFrame([(name,) for name in names], "name string")
    assert (
        dict(
            collect_tuples(
                input_df.select("name", fold_case_and_accents("name").alias("folded"))
            )
        )
        == names
    )


def test_great_circle_distances(spark):
    points = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 0.0, 90.0),
        (33.0, 0.0, -33.0, 180.0),
        (None, 0.0, 0.0, 0.0),
    ]
    routes_df = spark.createDataFrame(points, "a double, b double, c double, d double")
    same, quarter, antipodal, missing = (
        row[0] for row in routes_df.select(great_circle_km(*"abcd")).collect()
    )
    assert (same, missing) == (0, None)
    assert (quarter, antipodal) == pytest.approx((10007.543, 20015.087))


def test_hour_start_preserves_hour_in_dst_gap(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    timestamps_df = spark.sql("SELECT TIMESTAMP_NTZ '2018-11-04 00:59:59' AS moment")
    assert collect_tuples(timestamps_df.select(hour_start("moment"))) == [
        (datetime(2018, 11, 4),)
    ]
