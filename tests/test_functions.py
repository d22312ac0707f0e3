"""Column expressions on small rows built here, odd values included."""

import datetime as dt
import random

from pyspark.sql import functions as F

from staylens.functions.numeric import haversine_km, printf_cell
from staylens.functions.text import (amenity_flag, clean_category, parse_iso_date, parse_price,
                                     property_type_group)


def test_price_parsing(spark):
    df = spark.createDataFrame([("$1,250.00",), ("-$40",), ("$0.00",), ("1.2.3",), (None,), ("",)], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    assert got == [1250.0, 40.0, 0.0, None, None, None]


def test_dates(spark):
    df = spark.createDataFrame([("2020-02-29",), ("2021-02-29",), (None,), (" 2020-01-05 ",),
                                ("2020-01-05 10:00:00",), ("2020-1-5",), ("unknown",)], "d string")
    got = [r[0] for r in df.select(parse_iso_date("d")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, dt.date(2020, 1, 5), dt.date(2020, 1, 5), None, None]


def test_property_groups(spark):
    df = spark.createDataFrame([("Private room in hotel",), ("Room in aparthotel",), ("Boat",), (None,),
                                ("Entire rental unit",), ("Shared room in hostel",)], "t string")
    got = [r[0] for r in df.select(property_type_group("t")).collect()]
    assert got == ["Private room", "Hotel room", "Other", "Other", "Entire place", "Shared room"]


def test_unicode_strip(spark):
    df = spark.createDataFrame([("  Old Town\t",), (None,), ("Leith",)], "n string")
    assert [r[0] for r in df.select(clean_category("n")).collect()] == ["Old Town", "Unknown", "Leith"]


def test_printf_cells_match_python(spark):
    rng = random.Random(7)
    values = [55.94805, 55.94815, 55.94825, -3.12345, -3.1999, 0.0, None]
    values += [round(rng.uniform(55.8, 56.05), rng.choice([5, 6])) for _ in range(3000)]
    values += [round(rng.uniform(-3.35, -2.95), 5) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(printf_cell("x", 4)).collect()]
    for v, cell in zip(values, got):
        if v is None:
            assert cell is None
        else:
            assert cell == int(round(float("%.4f" % v) * 10000)), v
    assert got[:3] == [559481, 559481, 559483]


def test_haversine_one_degree(spark):
    df = spark.createDataFrame([(55.0, -3.0, 56.0, -3.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert abs(km - 111.194927) < 1e-6


def test_amenity_overmatch(spark):
    df = spark.createDataFrame([('["Dishwasher", "Pool table"]',), (None,)], "a string")
    got = df.select(amenity_flag("a", "washer"), amenity_flag("a", "pool|hot tub")).collect()
    assert tuple(got[0]) == (1, 1) and tuple(got[1]) == (0, 0)


def test_window_free_expressions_stay_jvm(spark):
    df = spark.range(3).select(parse_price(F.lit("$5.00")).alias("p"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
