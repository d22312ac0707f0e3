"""Near-duplicate listing pairs.

Two listings of one host at the same rounded location are near duplicates
when their names are at least 90% similar under the gestalt (Ratcliff /
Obershelp) matching ratio.  Pairs are blocked on (host, 4-decimal latitude,
4-decimal longitude) and, inside a block, only pairs that could reach the
threshold are scored: the ratio 2M/(|a|+|b|) needs M matching characters, so
the names must share at least ``c·|s|`` characters (``c = t/(2-t)``) of
their character multisets.  A prefix filter over characters ordered from
rarest to commonest finds every pair meeting that bound without
enumerating every pair of a large block; the exact ratio is then computed
on those candidates only.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from staylens.functions.numeric import printf_cell
from staylens.functions.text import parse_price
from staylens.session import materialize

BLOCK = ["host_id", "_lat_cell", "_lon_cell"]


@pandas_udf(T.DoubleType())
def gestalt_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Matching ratio of ``a`` (first) against ``b`` (second), case-sensitive."""
    out = []
    for x, y in zip(a, b):
        if x is None or y is None:
            out.append(None)
        else:
            out.append(difflib.SequenceMatcher(None, x, y).ratio())
    return pd.Series(out, dtype="float64")


def block_keys(listings: DataFrame) -> DataFrame:
    """Add the blocking cells: coordinates as ``printf('%.4f')`` prints them."""
    return listings.withColumns({"_lat_cell": printf_cell("latitude", 4),
                                 "_lon_cell": printf_cell("longitude", 4)})


def _name_tokens(threshold: float) -> tuple[Column, Column, Column]:
    """``(tokens, length, need)`` of a name whose code points are in ``_chars``.

    A token is a code point with its occurrence number (so a multiset of
    characters becomes a set); the empty name has one token of its own.
    ``need`` is the least number of shared tokens a partner must have:
    a ratio ``2M/(|a|+|b|) ≥ t`` needs ``M ≥ c·|s|`` matching characters,
    ``c = t/(2-t)``, and matching characters are shared tokens.
    """
    c = threshold / (2.0 - threshold)
    tokens = F.expr("CASE WHEN size(_chars) = 0 THEN array('') ELSE transform(_chars, (ch, i) -> "
                    "concat(ch, '#', size(filter(slice(_chars, 1, i + 1), x -> x = ch)))) END")
    length = F.size("_chars")
    need = F.greatest(F.floor(length * F.lit(c - 1e-9)), F.lit(1))
    return tokens, length, need


def _candidate_pairs(named: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs of one block sharing a prefix token, with their names.

    Prefix filtering: with the tokens of every name in one global order,
    two names sharing at least ``need`` tokens share one among the first
    ``len - need + 1`` tokens of each.  The order is rarest first (by how
    many names hold the token), so prefixes hold rare characters and
    unrelated names in a large block seldom meet; the token counts are one
    row per distinct token.  Names that are alone in their block have no
    partner and are left out before any of this.
    """
    tokens, length, need = _name_tokens(threshold)
    shared = named.groupBy(*BLOCK).agg(F.count("*").alias("_names")).where("_names > 1")
    # Names are short to read and long to split, so they are spread over all cores, and split once.
    spread = named.join(shared, BLOCK, "left_semi").repartition(named.sparkSession.sparkContext.defaultParallelism)
    base = materialize(spread.withColumn("_chars", F.expr("regexp_extract_all(name, '(?s)(.)', 1)")).select(
        "id", *BLOCK, "name", length.alias("_len"), need.alias("_need"), tokens.alias("_toks")))
    tok = base.select("id", "host_id", "_lat_cell", "_lon_cell", "name", "_len", "_need",
                      F.explode("_toks").alias("_tok"))
    freq = tok.groupBy("_tok").agg(F.count(F.lit(1)).alias("_f"))
    order = Window.partitionBy("id").orderBy("_f", "_tok")
    prefix = (tok.join(freq, "_tok")
              .withColumn("_r", F.row_number().over(order))
              .filter(F.col("_r") <= F.greatest(F.col("_len"), F.lit(1)) - F.col("_need") + 1)
              .drop("_r", "_f", "_need")
              .join(base.select("id", "_toks"), "id"))
    a = prefix.alias("a")
    b = prefix.alias("b")
    keys = ["host_id", "_lat_cell", "_lon_cell", "_tok"]
    joined = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys])
    lo, hi = F.least("a._len", "b._len"), F.greatest("a._len", "b._len")
    # Length bound: 2·min/(|a|+|b|) must reach the threshold.
    fits = (F.lit(2.0) * lo >= F.lit(threshold - 1e-12) * (lo + hi)) | (hi == 0)
    # Exact multiset bound, checked JVM-side before any ratio is computed:
    # the names must share at least t/2·(|a|+|b|) characters.
    return (joined.filter((F.col("a.id") < F.col("b.id")) & fits)
            .select(F.col("a.host_id").alias("host_id"),
                    F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
                    F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                    F.col("a._toks").alias("toks_a"), F.col("b._toks").alias("toks_b"),
                    F.col("a._len").alias("len_a"), F.col("b._len").alias("len_b"))
            .dropDuplicates(["id_a", "id_b"])
            .filter(F.size(F.array_intersect("toks_a", "toks_b"))
                    >= F.ceil(F.lit(threshold / 2.0 - 1e-12) * (F.col("len_a") + F.col("len_b"))))
            .drop("toks_a", "toks_b", "len_a", "len_b"))


def _named_nodes(listings: DataFrame) -> DataFrame:
    """One row for all listings of a host that share a cell and a name: ``id`` (the least), ``last`` and ``n``."""
    return (block_keys(listings).where("_lat_cell is not null and _lon_cell is not null and name is not null")
            .groupBy(*BLOCK, "name").agg(F.min("id").alias("id"), F.max("id").alias("last"), F.count("*").alias("n")))


def _similar_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of nodes with similar names: ``id_a``, ``id_b``, ``host_id`` and the ratio either way (``ab``, ``ba``).

    The ratio depends on which name comes first, and either may hold the
    smaller listing id.  A node of several listings is also paired with itself.
    """
    alike = nodes.where("n > 1").select("host_id", F.col("id").alias("id_a"), F.col("id").alias("id_b"),
                                        F.col("name").alias("name_a"), F.col("name").alias("name_b"))
    return (_candidate_pairs(nodes, threshold).select(alike.columns).unionByName(alike)
            .withColumns({"ab": gestalt_ratio("name_a", "name_b"), "ba": gestalt_ratio("name_b", "name_a")})
            .where(F.greatest("ab", "ba") >= threshold).drop("name_a", "name_b"))


def near_duplicate_pairs(listings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs ``(host_id, listing_id_a, listing_id_b, name_similarity)`` with a < b.

    ``listings`` must hold one row per id.  Null names never match, and
    rows without both coordinates are never blocked together.  Names are
    compared once, however many listings share them.
    """
    nodes = materialize(_named_nodes(listings))
    members = (block_keys(listings).select("id", *BLOCK, "name")
               .join(nodes.select(F.col("id").alias("node"), *BLOCK, "name"), [*BLOCK, "name"]).select("id", "node"))
    a, b = (members.select(F.col("id").alias(f"listing_{k}"), F.col("node").alias(f"id_{k}")) for k in "ab")
    first = F.col("listing_a") < F.col("listing_b")
    return (_similar_nodes(nodes, threshold).join(a, "id_a").join(b, "id_b")
            .where(F.when(F.col("id_a") == F.col("id_b"), first).otherwise(F.lit(True)))
            .select("host_id", F.least("listing_a", "listing_b").alias("listing_id_a"),
                    F.greatest("listing_a", "listing_b").alias("listing_id_b"),
                    F.when(first, F.col("ab")).otherwise(F.col("ba")).alias("name_similarity"))
            .where(F.col("name_similarity") >= threshold))


def flag_near_duplicates(listings: DataFrame, threshold: float = 0.9, flag: str = "is_potential_duplicate") -> DataFrame:
    """Mark every listing that is in a near-duplicate pair, without listing the pairs.

    A listing has a match among those of a similar name if one with a larger id
    matches as the second name, or one with a smaller id as the first; so for each
    node the largest and the smallest partner decide for all its listings.
    """
    nodes = materialize(_named_nodes(listings))
    similar = _similar_nodes(nodes, threshold)
    either = similar.select("id_a", "id_b", "ab", "ba").union(similar.select("id_b", "id_a", "ba", "ab"))
    partner = nodes.select(F.col("id").alias("id_b"), F.col("id").alias("least"), F.col("last").alias("most"))
    reach = (either.join(partner, "id_b").groupBy(F.col("id_a").alias("id")).agg(
        F.max(F.when(F.col("ab") >= threshold, F.col("most"))).alias("_most"),
        F.min(F.when(F.col("ba") >= threshold, F.col("least"))).alias("_least")))
    found = nodes.join(reach, "id").select(*BLOCK, "name", "_most", "_least")
    matched = F.coalesce(F.col("id") < F.col("_most"), F.lit(False)) | F.coalesce(F.col("id") > F.col("_least"), F.lit(False))
    ids = (block_keys(listings).select("id", *BLOCK, "name").join(found, [*BLOCK, "name"]).where(matched)
           .select("id", F.lit(True).alias("_matched")))
    return listings.join(ids, "id", "left").withColumn(flag, F.coalesce("_matched", F.lit(False))).drop("_matched")


def near_duplicate_pairs_without_names(listings: DataFrame) -> DataFrame:
    """Pairs of one host and rounded location with equal room type text and
    equal non-null parsed price; ``name_similarity`` is null.

    Every pair sharing the full key is a result, so the equi-join emits
    only matching pairs.
    """
    base = (block_keys(listings)
            .withColumn("_price", parse_price("price"))
            .filter(F.col("_lat_cell").isNotNull() & F.col("_lon_cell").isNotNull()
                    & F.col("room_type").isNotNull() & F.col("_price").isNotNull())
            .select("id", "host_id", "_lat_cell", "_lon_cell", "room_type", "_price"))
    keys = ["host_id", "_lat_cell", "_lon_cell", "room_type", "_price"]
    a, b = base.alias("a"), base.alias("b")
    joined = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys])
    return (joined.filter(F.col("a.id") < F.col("b.id"))
            .select(F.col("a.host_id").alias("host_id"), F.col("a.id").alias("listing_id_a"),
                    F.col("b.id").alias("listing_id_b"),
                    F.lit(None).cast("double").alias("name_similarity")))
