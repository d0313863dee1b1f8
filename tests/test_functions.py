"""Edge-case tests for row-level expressions. The malformed payloads are synthetic test data."""

from datetime import date

import numpy as np
import pytest

from shelfrank.functions import parsing
from shelfrank.functions.scores import min_max_normalize, ranking_key
from shelfrank.functions.sql import literal
from shelfrank.functions.times import between_days, utc_day
from shelfrank.operators.demand import with_demand_index
from shelfrank.operators.listings import drop_unavailable, normalize_types
from tests.helpers import column, table, utc


def evaluate_expression(spark, build_expr, texts):
    df = table(spark, "text string", [(text,) for text in texts])
    return column(
        df.selectExpr("text", f"{build_expr('text')} AS value"), "value", "text"
    )


def test_parses_lead_time_weeks(spark):
    valid = {
        "12 Weeks": 12,
        "1Week": 1,
        "007 Weeks": 7,
        "6-8 Weeks": 8,
        "1.5 Weeks": 5,
        "2 Days, 3\nWeeks": 3,
    }
    invalid = [
        None,
        "",
        "3 weeks",
        "5 Days",
        "３ Weeks",
        "4 Weeks",
        "4\x0bWeeks",
        f"{2**63} Weeks",
        "1" * 20_000,
    ]
    assert evaluate_expression(spark, parsing.leadtime_weeks, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parses_decimal_numbers(spark):
    valid = {" 15 ": 15.0, "-2.5E-1": -0.25, "+.5": 0.5, "1e1": 10.0}
    invalid = [None, "", "NaN", "Infinity", "1,200", "1d", "0x1F", "1\n", "1e"]
    assert evaluate_expression(spark, parsing.decimal_number, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parses_integers_exactly_up_to_64_bits(spark):
    valid = {
        "12.0": 12,
        " 1e1 ": 10,
        "-0.0": 0,
        "250e-1": 25,
        f"{2**63 - 1}.0": 2**63 - 1,
        f"{-2**63}": -(2**63),
    }
    invalid = [
        None,
        "2.7",
        "1e-30",
        f"{2**63}",
        f"{2**63}.0",
        f"{2**60}.5",
        "1e999999999",
        "N/A",
    ]
    assert evaluate_expression(spark, parsing.whole_number, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parses_json_demand_history(spark):
    cases = {
        '{"demand_totals":[{"demand_index":1.5},{}]}': (1.5, 2),
        ' {"a":[1], "demand_totals" : [ {"demand_index":"2e1"} ] } ': (20.0, 1),
        '{"demand_totals":[{},{"demand_index":1}]}': (None, 2),
        '{"demand_totals":[]}': (None, 0),
        '{"demand_totals":[{"demand_index":1.5}]': (None, None),
        '{"demand_totals":[{"demand_index":1.5}]}]}': (None, None),
        '{"Demand_Totals":[{"demand_index":1.5}]}': (None, None),
        '[{"demand_totals":[{"demand_index":1.5}]}]': (None, None),
    }
    df = with_demand_index(
        table(spark, "demand_totals string", [(text,) for text in cases])
    )
    assert {text: (index, periods) for text, index, periods in df.collect()} == cases


def test_score_rounding_matches_numpy(spark):
    df = spark.range(100_001).selectExpr(
        f"{min_max_normalize('id', '0D', '100000D')} AS score"
    )
    assert column(df, "score") == (np.arange(100_001) / 100_000 * 100).round(2).tolist()


def test_ranking_key_ignores_floating_point_error_and_rounds_half_away_from_zero(spark):
    expected = {
        0.1 + 0.2: 3e8,
        0.3: 3e8,
        0.1434035625: 143403563,
        -0.1434035625: -143403563,
    }
    df = table(spark, "score double", [(score,) for score in expected])
    assert (
        column(df.selectExpr("score", f"{ranking_key('score')} AS key"), "key", "score")
        == expected
    )


def test_literals_round_trip_in_non_utc_session_time_zone(spark, configured):
    values = [
        "it's \\ ${spark.app.name}\n",
        -(2**63),
        -1e-300,
        float("inf"),
        True,
        None,
        date(2024, 2, 29),
    ]
    values.append(utc("2024-02-09 23:59:59.25"))
    with configured({"spark.sql.session.timeZone": "America/Lima"}):
        df = spark.range(1).selectExpr(
            *(f"{literal(value)} AS c{i}" for i, value in enumerate(values))
        )
        assert list(df.toArrow().to_pylist()[0].values()) == values


@pytest.mark.parametrize(
    "moment",
    ["1969-12-31 23:59:59.5", "2024-02-09 00:00:00", "2024-02-09 23:59:59.999999"],
)
def test_utc_day_ignores_session_time_zone(spark, configured, moment):
    with configured({"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert (
            spark.range(1).selectExpr(utc_day(literal(utc(moment)))).first()[0]
            == utc(moment).date()
        )


def test_between_days_supports_max_date(spark):
    assert (
        spark.range(1)
        .filter(
            between_days(literal(utc("9999-12-31 23:59:59.999999")), date.max, date.max)
        )
        .count()
        == 1
    )


def test_null_availability_is_treated_as_unavailable(spark):
    available = [(0, 12), (5, None), (None, 2)]
    unavailable = [(0, 13), (0, None), (None, 13), (None, None)]
    df = table(spark, "inventory long, leadtime_weeks long", available + unavailable)
    assert list(map(tuple, drop_unavailable(df).collect())) == available


def test_normalize_types_casts_numeric_columns(spark):
    df = normalize_types(
        table(
            spark,
            "inventory double, moq int",
            [(2.7, 5), (float("nan"), None), (1e30, 0)],
        )
    )
    assert df.dtypes == [("inventory", "bigint"), ("moq", "double")]
    assert list(map(tuple, df.collect())) == [(3, 5.0), (None, None), (None, 0.0)]
