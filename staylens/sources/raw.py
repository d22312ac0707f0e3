"""Reading and landing the raw scrape tables.

Landing binds columns by name to the declared schema (missing columns are
added as null, extra ones kept), turns the scrape's null tokens into real
nulls and keeps every row: repeated rows and ids are cleaned later, by jobs
that say how.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.schemas import RAW_TABLES, struct_type

# Text values the scrape uses for "no value"; matched exactly, case-sensitive.
NULL_TOKENS = ["", "N/A", "NA", "None", "null", "nan"]


def _hadoop(path: str):
    """Spark's file system for a path, and the path in it."""
    context = SparkSession.active().sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(context._jsc.hadoopConfiguration()), found


def table_path(tables_dir: str, name: str) -> str | None:
    """Location of a raw table in a folder: ``name.parquet``, ``name.csv`` or ``name.csv.gz``.

    Spark's own file system is asked, so a path without a scheme means the
    cluster's default store, not the driver's disk.
    """
    for suffix in (".parquet", ".csv", ".csv.gz"):
        path = f"{tables_dir.rstrip('/')}/{name}{suffix}"
        files, found = _hadoop(path)
        if files.exists(found):
            return path
    return None


def source_files(tables_dir: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of every file of the raw tables; it changes when any of them does."""
    listed = []
    for name in RAW_TABLES:
        path = table_path(tables_dir, name)
        if path:
            files, found = _hadoop(path)
            listed += [(s.getPath().toString(), s.getLen(), s.getModificationTime())
                       for s in ([files.getFileStatus(found)] if files.getFileStatus(found).isFile()
                                 else files.listStatus(found))]
    return tuple(sorted(listed))


def finished_folders(folder: str) -> list[str]:
    """Names of the tables in ``folder`` that were written to their end; none if it doesn't exist."""
    files, found = _hadoop(folder)
    if not files.exists(found):
        return []
    written = [s.getPath() for s in files.listStatus(found) if s.isDirectory()]
    return sorted(p.getName() for p in written if files.exists(_hadoop(f"{p.toString()}/_SUCCESS")[1]))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw file.  CSV is read as text with quoted multi-line fields;
    a gzipped file is not splittable, so callers should land it once."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return (spark.read.option("header", True).option("multiLine", True)
            .option("escape", '"').option("quote", '"')
            .option("inferSchema", False).csv(path))


def bind_columns(df: DataFrame, table: str) -> DataFrame:
    """Bind columns by name to the declared types, adding absent ones as null.

    Values that do not fit their declared type become null (``try_cast``),
    as a coercing reader would; extra input columns are kept after the
    declared ones.
    """
    present = {c: df.schema[c].dataType for c in df.columns}
    cols: list[Column] = []
    for name, dtype in RAW_TABLES[table]:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif present[name] == dtype:
            cols.append(F.col(name))
        elif isinstance(present[name], T.StringType) and isinstance(dtype, (T.LongType, T.DoubleType)):
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    declared = {n for n, _ in RAW_TABLES[table]}
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extra)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    """Replace exact null tokens in every text column by null."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            c = F.col(f.name)
            out.append(F.when(F.array_contains(tokens, c), F.lit(None).cast("string"))
                       .otherwise(c).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def null_token_count(df: DataFrame) -> Column:
    """Aggregate expression: text cells of ``df`` holding a null token."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    parts = [F.count_if(F.array_contains(tokens, F.col(c))) for c in _text_columns(df)]
    if not parts:
        return F.lit(0).cast("bigint")
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def load_raw(spark: SparkSession, tables_dir: str, table: str, land: bool = True,
             keep_texts: tuple[str, ...] = ()) -> DataFrame | None:
    """A raw table bound to its declared schema; ``None`` when the folder lacks it.

    With ``land`` the null tokens are turned into nulls as well; the columns in
    ``keep_texts`` also stay as delivered, under their names with ``_text`` added.
    """
    path = table_path(tables_dir, table)
    if path is None:
        return None
    df = bind_columns(read_table(spark, path), table)
    if not land:
        return df
    as_delivered = {f"{c}_text": F.struct(c) for c in keep_texts}  # a struct is no text, so its tokens stay
    return null_tokens_to_null(df.withColumns(as_delivered)).withColumns(
        {f"{c}_text": F.col(f"{c}_text").getField(c) for c in keep_texts})


def empty_raw(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], struct_type(table))
