"""Near-duplicate pairs and flags against every pair of made-up listings."""

import difflib
import random

from staylens.operators import near_duplicates
from staylens.operators.near_duplicates import flag_near_duplicates, near_duplicate_pairs

SCHEMA = "id long, host_id long, latitude double, longitude double, name string"


def _all_pairs(rows):
    out = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1:4] == b[1:4] and None not in (*a, *b):
                ratio = difflib.SequenceMatcher(None, a[4], b[4]).ratio()
                if ratio >= 0.9:
                    out[a[0], b[0]] = ratio
    return out


def test_pairs_and_flags_match_every_pair(spark):
    rng = random.Random(8)
    names = ["Old Town flat 1", "Old Town flat 2", "Old Town Flat 12", "flat Old Town 1", "abcdefghij klm", "klm abcdefghij", "", None, "Cosy",
             "a" * 250, "ab" * 150, "ba" * 150, "tide", "diet", "private diet tide room", "private tide diet room"]
    rows = [(i, rng.randint(1, 3), rng.choice([55.9, 55.95, None]), -3.2, rng.choice(names)) for i in rng.sample(range(10_000), 220)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = _all_pairs(rows)
    assert {(r.listing_id_a, r.listing_id_b): r.name_similarity for r in near_duplicate_pairs(df).collect()} == want
    flagged = {r.id for r in flag_near_duplicates(df).where("is_potential_duplicate").collect()}
    assert flagged == {i for pair in want for i in pair}


def test_a_host_with_very_many_equal_names(spark):
    """All pairs of these would be five thousand million."""
    rows = spark.range(100_000).selectExpr("id", "1L host_id", "55.9D latitude", "-3.2D longitude", "if(id = 7, 'Barn', 'Room') name")
    assert flag_near_duplicates(rows).where("is_potential_duplicate").count() == 99_999


def test_names_without_a_partner_are_never_split(spark, monkeypatch):
    kept = []

    def record(df):
        kept.append(near_duplicates_materialize(df))
        return kept[-1]

    near_duplicates_materialize = near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", record)
    rows = spark.range(300).selectExpr("id", "greatest(id, 2L) host_id", "55.9D latitude", "-3.2D longitude",
                                       "concat('Flat number ', id) name")
    assert {r.id for r in flag_near_duplicates(rows).where("is_potential_duplicate").collect()} == {0, 1, 2}
    assert [df.count() for df in kept if "_toks" in df.columns] == [3]
