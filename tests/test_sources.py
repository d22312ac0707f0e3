"""Reading and landing raw files that the tests write (made-up listing text)."""

import gzip
import os
import tempfile
from staylens.sources.raw import load_raw

# A made-up listing row: a quoted name with a comma, a line break and a
# doubled quote, a null token and an id beyond 2^53.
CSV = (
    'id,name,host_id,price,host_response_rate,latitude\n'
    '1234567890123456789,"Flat, ""sunny""\nwith view",7,"$1,250.00",N/A,55.95\n'
    '12,Plain,8,$80.00,97%,\n'
)


def test_csv_fields_nulls_and_big_ids(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "listings.csv"), "w", encoding="utf-8") as fh:
        fh.write(CSV)
    df = load_raw(spark, folder, "listings")
    rows = sorted(df.select("id", "name", "host_response_rate", "latitude", "price").collect(),
                  key=lambda r: r["id"])
    assert len(rows) == 2
    assert rows[1]["id"] == 1234567890123456789
    assert rows[1]["name"] == 'Flat, "sunny"\nwith view'
    assert rows[1]["host_response_rate"] is None
    assert rows[0]["latitude"] is None and rows[0]["host_response_rate"] == "97%"
    assert "review_scores_rating" in df.columns and len(df.columns) == 63
