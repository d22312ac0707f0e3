"""staylens: short-term-rental market analytics on Spark.

The package turns one raw scrape of a city's rental market (listings, a
year-ahead availability calendar, guest reviews and the neighbourhood list)
into cleaned and enriched listing tables, a star schema for SQL, market
summaries, spatial and distribution tables, rank-based hypothesis tests,
regressions and cross-validated price models.

Layout:

* ``sources``   - declared raw schemas, CSV/Parquet readers, landing.
* ``functions`` - column expressions (parsing, geometry, binning).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - named jobs taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental metrics.
"""

from staylens.config import MarketConfig

__all__ = ["MarketConfig"]
