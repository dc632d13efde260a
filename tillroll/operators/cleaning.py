"""Cleaning the raw sales extract.

The steps run in a fixed order, and the order changes the result:

1. rename the headers (``normalize_column_names``);
2. parse the day-first dates (``parse_dates_dayfirst``), so rows that differ
   only in date padding become equal;
3. drop repeated rows (``drop_duplicate_rows``), comparing amounts as text;
4. drop rows lacking an order date, an amount, a region or a category
   (``drop_missing_required``), so a junk amount such as ``abc`` still counts
   as present;
5. turn the amount text into a number rounded to cents (``coerce_amount``);
   junk becomes null and the row stays.

Repeated rows are found by grouping on every column. Spark combines equal rows
inside each input partition before the shuffle, so even a group of copies
holding a large share of all rows moves one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first
from tillroll.functions.money import round_cents
from tillroll.functions.text import parse_decimal
from tillroll.operators.features import add_features
from tillroll.sources.extract import normalize_columns

DATE_COLUMNS = ("order_date", "ship_date")
REQUIRED = ("order_date", "sales", "region", "category")
COPIES = "_copies"
# Copies of one repeated row listed per task when repeats are expanded back
# into one quarantine row each; larger groups are split across tasks.
REPEATS_PER_TASK = 1 << 20


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename headers: strip, lower-case, spaces and hyphens to underscores."""
    return normalize_columns(df)


def parse_dates_dayfirst(df: DataFrame, cols: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """Parse day-first date texts; a text that is not a real date fails the job.

    Each text is parsed once into a staging column, then checked.
    """
    staged = df.withColumns({f"_parsed_{c}": F.try_to_date(F.col(c), "d/M/yyyy") for c in cols})
    checked = staged.withColumns(
        {c: parse_day_first(F.col(c), c, F.col(f"_parsed_{c}")) for c in cols})
    return checked.drop(*[f"_parsed_{c}" for c in cols])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each group of rows equal in every column (null equals null)."""
    return df.dropDuplicates()


LACKING = "_lacking"
BAD_AMOUNT = "_bad_amount"


def count_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row, with ``_copies``: how many times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def flagged_copies(conformed: DataFrame) -> DataFrame:
    """Distinct rows with their copy count and two flags: ``_lacking`` (a
    required value is missing) and ``_bad_amount`` (the amount text is no number).

    The flags are computed inside the aggregation, so filters on them stay
    above it: every consumer of this DataFrame shares one shuffle, which Spark
    reuses instead of planning one per consumer.
    """
    return conformed.groupBy(*conformed.columns).agg(
        F.count(F.lit(1)).alias(COPIES),
        F.max(lacks_required()).alias(LACKING),
        F.max(F.col("sales").isNotNull() & parse_decimal(F.col("sales")).isNull()).alias(BAD_AMOUNT),
    )


def lacks_required(cols: tuple[str, ...] = REQUIRED) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def drop_missing_required(df: DataFrame, cols: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Drop rows where any required value is null."""
    return df.dropna(how="any", subset=list(cols))


def coerce_amount(df: DataFrame, col: str = "sales") -> DataFrame:
    """Amount text to a double rounded to cents; text that is no number becomes null."""
    return df.withColumn(col, round_cents(parse_decimal(F.col(col))))


def conform(raw: DataFrame) -> DataFrame:
    """Steps 1 and 2: renamed headers and parsed dates."""
    return parse_dates_dayfirst(normalize_column_names(raw))


def latest_order_date(raw: DataFrame) -> Column:
    """The latest order date of the clean sales, as a scalar subquery.

    Repeated rows do not change a maximum, so it is taken over the parsed rows
    that have every required value, without the repeated-row shuffle: each
    task reads four columns and sends one value.
    """
    return conform(raw).filter(~lacks_required()).agg(F.max("order_date")).scalar()


def finish(distinct_rows: DataFrame) -> DataFrame:
    """Steps 4 and 5 and the derived columns, on rows already made distinct."""
    kept = distinct_rows.filter(~lacks_required())
    return add_features(coerce_amount(kept))


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean sales table: every cleaning step, then the eleven derived columns.

    ``raw`` is the extract as read by ``read_raw_extract`` (tokens as nulls).
    """
    return finish(drop_duplicate_rows(conform(raw)))


def audit_measures(missing: Column | None = None) -> dict[str, Column]:
    """Aggregates over the distinct rows and their copy counts giving the
    cleaning counts: rows in, repeats dropped, rows lacking a required value,
    rows kept."""
    n = F.col(COPIES)
    missing = lacks_required() if missing is None else missing
    return {
        "rows_in": F.coalesce(F.sum(n), F.lit(0)).cast("bigint"),
        "duplicates_dropped": F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint"),
        "missing_dropped": F.count_if(missing).cast("bigint"),
        "rows_out": F.count_if(~missing).cast("bigint"),
    }


def audit_counts(copies: DataFrame) -> DataFrame:
    """Cleaning counts from the distinct rows and their copy counts."""
    return copies.agg(*[c.alias(name) for name, c in audit_measures().items()])


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: rows in, repeats dropped, rows dropped for a missing required
    value, rows kept. Junk amounts are kept and not counted as dropped."""
    return audit_counts(count_copies(conform(raw)))


def expand_counts(df: DataFrame, count_col: str, per_task: int = REPEATS_PER_TASK) -> DataFrame:
    """Repeat each row ``count_col`` times, dropping that column.

    Large counts are cut into slices of at most ``per_task`` rows and the
    slices are spread over tasks before they are expanded, so no task lists a
    whole hot group.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    slices = (
        df.filter(n > 0)
        .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / per_task))))
        .withColumn("_size", F.least(F.lit(per_task), n - F.col("_slice") * per_task))
    )
    spread = slices.repartition(*cols[:1], "_slice")
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))).alias("_n")).select(*cols)


def repeated_copies(copies: DataFrame, key: str = "row_id") -> DataFrame:
    """One ``key`` row for every copy beyond the first of each repeated row
    (a group of k equal rows yields k - 1 rows)."""
    return expand_counts(copies.select(key, (F.col(COPIES) - 1).alias("_extra")), "_extra")


def quarantine_rows(copies: DataFrame) -> DataFrame:
    """Raw lines cleaning drops or keeps with an unreadable amount, with a reason.

    'duplicate': the extra copies of each repeated row; 'missing_required':
    distinct rows lacking a required value; 'bad_amount': kept rows whose amount
    text is not a number. ``copies`` may carry the flags of ``flagged_copies``.
    """
    has_flags = LACKING in copies.columns
    missing = F.col(LACKING) if has_flags else lacks_required()
    bad_amount = F.col(BAD_AMOUNT) if has_flags else parse_decimal(F.col("sales")).isNull()
    dup = repeated_copies(copies).withColumn("reason", F.lit("duplicate"))
    lacking = copies.filter(missing).select("row_id", F.lit("missing_required").alias("reason"))
    bad = copies.filter(~missing & bad_amount).select("row_id", F.lit("bad_amount").alias("reason"))
    return dup.unionByName(lacking).unionByName(bad)


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """``quarantine_rows`` of the raw extract."""
    return quarantine_rows(count_copies(conform(raw)))
