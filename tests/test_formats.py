import math
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from boxsift.functions.formats import (
    clock_text,
    metric_text,
    metrics_text,
    rate_text,
    si_text,
)
from tests.support import create_df


def evaluate_expression(spark, expression, values):
    df = create_df(
        spark,
        [(None if value is None else float(value),) for value in values],
        "x double",
    )
    return [text for (text,) in df.select(expression(col("x"))).collect()]


@pytest.mark.parametrize(
    "expression, cases",
    [
        (
            clock_text,
            {
                0: "00:00",
                59.9: "00:59",
                60: "01:00",
                3600: "1:00:00",
                6160: "1:42:40",
                238113: "66:08:33",
                None: None,
            },
        ),
        (
            si_text,
            {
                0: "0.00",
                9: "9.00",
                99: "99.0",
                999: "999",
                9994: "9.99k",
                9999: "10.0k",
                99499: "99.5k",
                99999: "100k",
            },
        ),
        (
            si_text,
            {
                999999: "1.00M",
                1e24 - 1: "1.0Y",
                1e27 - 1: "1000.0Y",
                -1500: "-1.50k",
                None: None,
            },
        ),
        (
            si_text,
            {0.125: "0.12", 0.375: "0.38", 2.675: "2.67", 100.5: "100", 999.5: "1.00k"},
        ),
        (lambda x: si_text(x, 1024), {1000: "0.98k", 1152: "1.12k", 2**30: "1.00G"}),
        (
            lambda x: rate_text(x, "B"),
            {
                None: "?B/s",
                0: "?B/s",
                0.25: "4.00s/B",
                1: "1.00B/s",
                2500: "2.50kB/s",
                -0.5: "-0.50B/s",
            },
        ),
        (
            metric_text,
            {
                0.321034: "0.321",
                543: "543",
                1e6: "1e+6",
                1239876: "1.24e+6",
                1245: "1245.0",
                124500: "1.24e+5",
            },
        ),
        (
            metric_text,
            {
                0: "0",
                -0.5: "-.5",
                1e-5: "1e-5",
                0.00025: "0.00025",
                999.5: "1e+3",
                1.5e-10: "1.5e-10",
                1e100: "1e+100",
            },
        ),
        (
            metric_text,
            {None: "None", math.nan: "nan", math.inf: "inf", -math.inf: "-inf"},
        ),
    ],
)
def test_formats_known_values(spark, expression, cases):
    assert evaluate_expression(spark, expression, cases) == list(cases.values())


def test_metric_text_is_exact_or_rounded_half_even_to_three_significant_digits(spark):
    rng = random.Random(6)
    values = [
        rng.randrange(-10_000, 10_000, 5) * rng.choice([2, 10]) ** rng.randint(-12, 14)
        for _ in range(20_000)
    ]
    for value, text in zip(values, evaluate_expression(spark, metric_text, values)):
        exact = Decimal(float(value))
        assert Decimal(text) == round(exact, 2 - exact.adjusted()) or text == repr(
            float(value)
        )
        assert len(text) <= len(f"{Decimal(repr(float(value))):f}")


def test_metrics_text_sorts_by_key(spark):
    metrics = create_df(
        spark,
        [({"gen": 543.0, "float": 0.321034, "Z": None},)],
        "m map<string, double>",
    )
    assert (
        metrics.select(metrics_text(col("m"))).first()[0]
        == "Z=None, float=0.321, gen=543"
    )
