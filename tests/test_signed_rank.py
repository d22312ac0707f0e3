"""The signed-rank test against plain mid-ranks."""

import math
import random

import pytest

from staylens.plans.stats import hypothesis_weekend_price, signed_rank_test


def test_statistics_match_plain_ranks(spark):
    rng = random.Random(1)
    d = [float(rng.randint(-3, 6)) for _ in range(200)]
    row = signed_rank_test(spark.createDataFrame([(x,) for x in d], "d double")).first()
    sizes = sorted(abs(x) for x in d if x)
    m, ties = len(sizes), sum(sizes.count(s) ** 3 - sizes.count(s) for s in set(sizes))
    w = sum(sizes.index(x) + (sizes.count(x) + 1) / 2 for x in d if x > 0)
    z = (w - m * (m + 1) / 4 - 0.5) / math.sqrt(m * (m + 1) * (2 * m + 1) / 24 - ties / 48)
    median = sum(sorted(d)[99:101]) / 2
    assert tuple(row) == pytest.approx((200, sum(x > 0 for x in d), sum(x < 0 for x in d), median, w, z,
                                        math.erfc(z / math.sqrt(2)) / 2, 1 - 4 * w / (m * (m + 1))))


@pytest.mark.parametrize("values, want", [([], (0, 0, 0, None)), ([0.0], (1, 0, 0, 0.0))])
def test_without_differences_nothing_is_tested(spark, values, want):
    row = signed_rank_test(spark.createDataFrame([(x,) for x in values], "d double")).first()
    assert tuple(row) == (*want, None, None, None, None)


def test_weekend_prices_of_a_snapshot(spark, sf001):
    row = hypothesis_weekend_price(spark, sf001).first()
    assert row.n_listings >= row.n_higher + row.n_lower
