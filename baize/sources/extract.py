"""Reading the flat extract: declared schema, conformance, typing and quarantine.

A row conforms when every text fits its target column, every money value is below 100,000,000
in absolute value (so it fits ``decimal(10,2)``), and every time and payment date that is present
parses strictly (see :mod:`baize.functions.dates`).  Nulls conform.  Conforming rows become
staging with typed values; the others go to the quarantine with the sorted names of their failing
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baize.functions.dates import parse_date_or_time, parse_time
from baize.sources.schemas import EXTRACT, MONEY, STAGING

# Character limits of the extract's text columns, from the columns they feed.
TEXT_LIMITS = {
    "customer_name": 255,
    "customer_email": 255,
    "customer_phone": 50,
    "staff_name": 255,
    "staff_role": 100,
    "table_type": 50,
    "service_name": 100,
    "payment_status": 50,
}
MONEY_COLUMNS = ["hourly_rate", "amount_billed", "service_cost", "payment_amount"]
MONEY_LIMIT = 100_000_000
TIME_COLUMNS = ["start_time", "end_time"]
DATE_COLUMNS = ["payment_date"]


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The flat extract (Parquet) under its declared schema."""
    return spark.read.schema(EXTRACT).parquet(path)


def read_extract_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """The flat extract as CSV with a header, under the same declared schema.

    ``null_value`` is the text that stands for null; with the default, empty fields are null
    and empty text cannot be told apart from it.  Spaces around values are kept (trailing spaces
    are meaningful spellings).  Malformed lines fail the read rather than turning into nulls.
    """
    return (
        spark.read.schema(EXTRACT)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def violations() -> list[tuple[str, str, Column]]:
    """(column, violation, condition) for every domain rule of the extract, by column name."""
    rules: list[tuple[str, str, Column]] = []
    for c, limit in TEXT_LIMITS.items():
        rules.append((c, "too_long", F.length(F.col(c)) > limit))
    for c in MONEY_COLUMNS:
        rules.append((c, "overflow", F.abs(F.col(c)) >= MONEY_LIMIT))
    for c in TIME_COLUMNS:
        rules.append((c, "unparseable", F.col(c).isNotNull() & parse_time(c).isNull()))
    for c in DATE_COLUMNS:
        rules.append((c, "unparseable", F.col(c).isNotNull() & parse_date_or_time(c).isNull()))
    return sorted(rules, key=lambda r: r[0])


def failed_columns() -> Column:
    """Sorted names of the row's failing columns (empty when the row conforms)."""
    flags = [F.when(cond, F.lit(c)) for c, _, cond in violations()]
    return F.array_compact(F.array(*flags))


def with_failures(extract: DataFrame) -> DataFrame:
    """The extract's columns plus ``failed``."""
    return extract.select(*[F.col(f.name) for f in EXTRACT.fields], failed_columns().alias("failed"))


def typed(rows: DataFrame) -> DataFrame:
    """Conforming rows → staging types: parsed times, money as decimal(10,2)."""
    out = []
    for f in STAGING.fields:
        c = F.col(f.name)
        if f.name in TIME_COLUMNS:
            c = parse_time(c)
        elif f.name in DATE_COLUMNS:
            c = parse_date_or_time(c)
        elif f.name in MONEY_COLUMNS:
            c = c.cast(MONEY)
        out.append(c.alias(f.name))
    return rows.select(*out)


def staging(extract: DataFrame) -> DataFrame:
    """The rows of the extract that conform, typed; repeated rows kept."""
    return typed(with_failures(extract).where(F.size("failed") == 0).drop("failed"))


def quarantine(extract: DataFrame) -> DataFrame:
    """The non-conforming rows exactly as read, with their failing columns."""
    return with_failures(extract).where(F.size("failed") > 0)


def domain_counts(extract: DataFrame) -> DataFrame:
    """One row per (column_name, violation) with the number of rows having it (> 0 only).

    All rules are counted in a single aggregation pass over the extract.
    """
    rules = violations()
    counts = extract.agg(
        *[F.count(F.when(cond, True)).alias(f"v{i}") for i, (_, _, cond) in enumerate(rules)]
    )
    stacked = ", ".join(f"'{c}', '{v}', v{i}" for i, (c, v, _) in enumerate(rules))
    return counts.selectExpr(
        f"stack({len(rules)}, {stacked}) as (column_name, violation, n_rows)"
    ).where(F.col("n_rows") > 0)
