"""File sources and sinks: typed CSV reads, fallback reads and table writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from basketlens.functions.naming import normalize_name

# Text tokens the reader treats as missing values.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


# One CSV dialect for reads and writes. A quote inside a quoted field is doubled and
# outer spaces are text, so every value comes back as it was written.
CSV_DIALECT = {"header": True, "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | None = None,
                   header_names: bool = True) -> DataFrame:
    """Read a headed CSV as text, turn missing-value tokens into NULL and cast
    the declared columns by name; undeclared columns stay text.

    Header matching uses normalised names, so raw headers may differ in case and
    punctuation from the declared ones. A line break inside quotes can only stand in a
    text column: a table without text columns is read in splits, by many tasks per
    file, while a file with text columns is read whole by one task and should be
    delivered in parts.
    """
    declared = {} if schema is None else {normalize_name(f.name): f for f in schema.fields}
    raw = spark.read.options(**CSV_DIALECT, multiLine=True).csv(path)
    fields = [declared.get(normalize_name(c)) for c in raw.columns]
    if all(f is not None and not isinstance(f.dataType, StringType) for f in fields):
        raw = spark.read.options(**CSV_DIALECT).csv(path)
    cols = []
    for c, f in zip(raw.columns, fields):
        v = F.col(f"`{c}`")
        v = F.when(~v.isin(*MISSING_TOKENS), v)
        cols.append((v.cast(f.dataType) if f else v).alias(f.name if f else c))
    return raw.select(*cols)


def read_csv_dates(spark: SparkSession, path: str, date_columns, schema=None) -> DataFrame:
    """Typed CSV read that also parses ``date_columns`` as timestamps."""
    df = read_csv_typed(spark, path, schema)
    return df.withColumns({c: F.to_timestamp_ntz(F.col(c).cast("string")) for c in date_columns
                           if isinstance(df.schema[c].dataType, StringType)})


def is_missing_path(err: AnalysisException) -> bool:
    """True if the error says the input path does not exist."""
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if callable(cond) else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_with_fallback(spark: SparkSession, paths, fmt: str = "parquet", **options) -> DataFrame:
    """Read a table from the first location that exists.

    Only a missing path moves on to the next location; any other error is
    raised. Fails with the last missing-path error if none exists.
    """
    last = None
    for p in paths:
        try:
            df = spark.read.format(fmt).options(**options).load(p)
            df.schema  # resolves the path now, so a missing one fails here
            return df
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            last = err
    if last is None:
        raise ValueError("no locations given")
    raise last


def csv_text(df: DataFrame) -> DataFrame:
    """Every column as the text a CSV file holds: timestamps to the microsecond,
    numbers in full, NaN as missing."""
    def text(name, kind):
        c = F.col(f"`{name}`")
        return F.when(~F.isnan(c), c) if isinstance(kind, (DoubleType, FloatType)) else c

    return df.select(*[text(f.name, f.dataType).cast("string").alias(f.name) for f in df.schema.fields])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                **options) -> None:
    """Write ``df`` as a folder of part files. CSV files have a header and come back
    unchanged through :func:`read_csv_typed`, but for missing-value tokens."""
    if fmt == "csv":
        df, options = csv_text(df), CSV_DIALECT | options
    df.write.mode(mode).format(fmt).options(**options).save(path)
