"""Cleaning of the customer purchases export and the summaries built on it.

The row steps run in a fixed order: deduplicate, fill missing values with 0,
drop outliers, split the name. Filling comes before the outlier filter so rows
with missing values are kept. Two deduplications are offered: the first row per
customer in file order, or one copy of each distinct row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import quality as q
from ordermill.operators.dedup import first_by_key
from ordermill.session import run_dir
from ordermill.sinks.parts import add_part, live_parts
from ordermill.tables import tables_of

PURCHASE_COLUMNS = ["Customer_ID", "Customer_Name", "Age", "Gender", "Purchase_Amount", "Purchase_Date"]
CLEAN_COLUMNS = ["First_Name", "Last_Name", "Age", "Gender", "Purchase_Amount", "Purchase_Date"]

# Inclusive age bands; every other age, the filled 0 included, is 'Other'.
AGE_BANDS = [("18-30", 18, 30), ("31-40", 31, 40), ("41-50", 41, 50), ("51-60", 51, 60), ("61-70", 61, 70)]

# Defaults for missing values and inclusive upper bounds for outliers.
FILL_DEFAULTS = {"Age": 0, "Purchase_Amount": 0.0}
UPPER_BOUNDS = {"Age": 100, "Purchase_Amount": 1000}


def load_purchases(spark: SparkSession, source) -> DataFrame:
    """The purchases export. To clean a CSV export, pass ``Tables`` that hold its rows as ``purchase_log``."""
    return tables_of(spark, source).purchase_log


def dedup_first_per_customer(df: DataFrame) -> DataFrame:
    """Keep each customer's row with the lowest ``row_seq`` (first in the file)."""
    return first_by_key(df, ["Customer_ID"], "row_seq")


def dedup_whole_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row over the purchase columns, ignoring ``row_seq``."""
    return first_by_key(df, PURCHASE_COLUMNS, "row_seq")


def fill_missing(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    defaults = defaults or FILL_DEFAULTS
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def drop_outliers(df: DataFrame, upper_bounds: dict | None = None) -> DataFrame:
    cond = F.lit(True)
    for c, v in (upper_bounds or UPPER_BOUNDS).items():
        cond = cond & (F.col(c) <= F.lit(v))
    return df.where(cond)


def split_name(df: DataFrame, column: str = "Customer_Name") -> DataFrame:
    """First and second space-separated tokens, '' when missing, NULL for a NULL name."""
    return df.withColumns({
        "First_Name": F.split_part(F.col(column), F.lit(" "), F.lit(1)),
        "Last_Name": F.split_part(F.col(column), F.lit(" "), F.lit(2)),
    })


def encode_binary(df: DataFrame, column: str = "Gender", zero_value: str = "Female",
                  out: str = "Gender_Binary") -> DataFrame:
    """0 where ``column`` equals ``zero_value`` exactly, else 1 (NULL included)."""
    return df.withColumn(out, F.when(F.col(column) == zero_value, F.lit(0)).otherwise(F.lit(1)))


def cleaned_rows(df: DataFrame, dedup: str = "first") -> DataFrame:
    """Deduplicated, zero-filled rows without outliers, all purchase columns kept."""
    deduped = dedup_first_per_customer(df) if dedup == "first" else dedup_whole_rows(df)
    return drop_outliers(fill_missing(deduped))


def clean(df: DataFrame, dedup: str = "first") -> DataFrame:
    """The row-level steps end to end, returning the cleaned columns."""
    return split_name(cleaned_rows(df, dedup)).select(*CLEAN_COLUMNS)


def _store(spark: SparkSession, df: DataFrame, label: str, target: str | None) -> DataFrame:
    target = target or f"{run_dir(spark, label)}/{label}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def clean_purchases(spark: SparkSession, source, target: str | None = None, gate: bool = False) -> DataFrame:
    """Clean the export keeping the first row per customer, store the table and return it.

    With ``gate``, the raw export must first pass the quality rules; a failing
    rule stops the job before anything is written.
    """
    raw = load_purchases(spark, source)
    if gate:
        q.gate(quality_report(raw))
    return _store(spark, clean(raw, "first"), "clean_purchases", target)


def load_delivery(spark: SparkSession, delivery: DataFrame, target: str, report_dir: str) -> None:
    """Replace the table at ``target`` by the cleaned rows of ``delivery``, if that passes its quality rules.

    The report is stored in any case. A failing rule then raises
    :class:`ordermill.operators.quality.QualityGateError`, and the table stays
    as it was. Read it with :func:`ordermill.sinks.parts.read_parts`.
    """
    q.gate(_store(spark, quality_report(delivery), "purchase_quality_report", report_dir))
    add_part(clean(delivery), target, replaces=live_parts(spark, target))


def clean_purchases_distinct(spark: SparkSession, source) -> DataFrame:
    """Cleaning with whole-row deduplication (row position ignored) instead of first per customer."""
    return clean(load_purchases(spark, source), "distinct")


def total_by_gender(spark: SparkSession, source) -> DataFrame:
    """Sum of cleaned purchase amounts per stored gender value (NULL its own group)."""
    rows = cleaned_rows(load_purchases(spark, source))
    return rows.groupBy("Gender").agg(F.sum("Purchase_Amount").alias("total_purchase_amount"))


def age_group(age) -> F.Column:
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = F.col(age).between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Other"))


def avg_by_age_group(spark: SparkSession, source) -> DataFrame:
    """Mean cleaned purchase amount per inclusive age band; filled zeros count."""
    rows = cleaned_rows(load_purchases(spark, source))
    return rows.groupBy(age_group("Age").alias("Age_Group")).agg(
        F.avg("Purchase_Amount").alias("avg_purchase_amount"))


def gender_binary(spark: SparkSession, source) -> DataFrame:
    """Cleaned rows with ``Gender_Binary``: 0 for exactly 'Female', else 1."""
    rows = cleaned_rows(load_purchases(spark, source))
    return encode_binary(rows).select("Customer_ID", "Gender", "Gender_Binary")


def monthly_by_gender(spark: SparkSession, source) -> DataFrame:
    """Monthly purchases, distinct buyers and amount per gender, from whole-row-deduplicated rows."""
    rows = cleaned_rows(load_purchases(spark, source), "distinct")
    return rows.groupBy(F.trunc("Purchase_Date", "month").alias("month"), "Gender").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("Customer_ID").alias("buyers"),
        F.sum("Purchase_Amount").alias("total_amount"),
    )


def quality_report(df: DataFrame, column: str = "Customer_ID") -> DataFrame:
    """Completeness and uniqueness of ``column`` over all raw rows, evaluated in one pass."""
    measures = {
        "is_complete": F.count_if(F.col(column).isNull()),
        "is_unique": F.count(column) - F.count_distinct(column),
    }
    r = q.one_pass(df, measures)
    return r.select(F.col("name").alias("rule"), F.lit(column).alias("column"), "rows",
                    F.col("value").alias("violations"), q.status(F.col("value")).alias("status"))


def purchase_quality_gate(spark: SparkSession, source, report_dir: str | None = None,
                          raise_on_fail: bool = False) -> DataFrame:
    """Evaluate the rules on the raw export, keep the report, and return it.

    The stored report survives a failing gate. With ``raise_on_fail`` a failing
    rule then raises :class:`ordermill.operators.quality.QualityGateError`, which
    is what a pipeline does before writing anything downstream.
    """
    report = _store(spark, quality_report(load_purchases(spark, source)), "purchase_quality_report", report_dir)
    if raise_on_fail:
        q.gate(report)
    return report


def first_row_per_customer(spark: SparkSession, source) -> DataFrame:
    """Each customer's first row of the export (lowest ``row_seq``)."""
    return dedup_first_per_customer(load_purchases(spark, source))


def distinct_purchase_rows(spark: SparkSession, source) -> DataFrame:
    """One copy of each distinct purchase row, file position ignored."""
    return dedup_whole_rows(load_purchases(spark, source)).select(PURCHASE_COLUMNS)


def filled_purchases(spark: SparkSession, source) -> DataFrame:
    """The export with missing ages and amounts replaced by 0."""
    return fill_missing(load_purchases(spark, source))


def purchases_within_bounds(spark: SparkSession, source) -> DataFrame:
    """Zero-filled rows with age at most 100 and amount at most 1000 (no lower bound)."""
    return drop_outliers(fill_missing(load_purchases(spark, source)))


def split_customer_names(spark: SparkSession, source) -> DataFrame:
    """Customer IDs with first and last names split from the full name."""
    return split_name(load_purchases(spark, source)).select("row_seq", "Customer_ID", "First_Name", "Last_Name")


def customer_id_uniqueness(spark: SparkSession, source) -> DataFrame:
    """Uniqueness of ``Customer_ID`` over the raw export: rows, repeats, PASS/FAIL."""
    return q.unique_report(load_purchases(spark, source), "purchase_log", ["Customer_ID"])


def export_completeness(spark: SparkSession, source) -> DataFrame:
    """Null counts for every column of the raw export; ``Customer_ID`` must be complete."""
    return q.null_report(load_purchases(spark, source), "purchase_log", ["Customer_ID"])


FIRST_ROW_PER_CUSTOMER_SQL = """
SELECT * FROM purchase_log QUALIFY row_number() OVER (PARTITION BY Customer_ID ORDER BY row_seq) = 1
"""
DISTINCT_PURCHASE_ROWS_SQL = """
SELECT DISTINCT Customer_ID, Customer_Name, Age, Gender, Purchase_Amount, Purchase_Date FROM purchase_log
"""
FILLED_PURCHASES_SQL = """
SELECT * REPLACE (COALESCE(Age, 0) AS Age, COALESCE(Purchase_Amount, 0) AS Purchase_Amount) FROM purchase_log
"""
PURCHASES_WITHIN_BOUNDS_SQL = """
SELECT * FROM (SELECT * REPLACE (COALESCE(Age, 0) AS Age, COALESCE(Purchase_Amount, 0) AS Purchase_Amount)
               FROM purchase_log) WHERE Age <= 100 AND Purchase_Amount <= 1000
"""
SPLIT_CUSTOMER_NAMES_SQL = """
SELECT row_seq, Customer_ID, split_part(Customer_Name, ' ', 1), split_part(Customer_Name, ' ', 2) FROM purchase_log
"""
TOTAL_BY_GENDER_SQL = """
WITH c AS (SELECT * REPLACE (COALESCE(Age, 0) AS Age, COALESCE(Purchase_Amount, 0) AS Purchase_Amount)
           FROM purchase_log QUALIFY row_number() OVER (PARTITION BY Customer_ID ORDER BY row_seq) = 1)
SELECT Gender, SUM(Purchase_Amount) FROM c WHERE Age <= 100 AND Purchase_Amount <= 1000 GROUP BY Gender
"""
AVG_BY_AGE_GROUP_SQL = """
WITH c AS (SELECT * REPLACE (COALESCE(Age, 0) AS Age, COALESCE(Purchase_Amount, 0) AS Purchase_Amount)
           FROM purchase_log QUALIFY row_number() OVER (PARTITION BY Customer_ID ORDER BY row_seq) = 1)
SELECT CASE WHEN Age BETWEEN 18 AND 30 THEN '18-30' WHEN Age BETWEEN 31 AND 40 THEN '31-40'
            WHEN Age BETWEEN 41 AND 50 THEN '41-50' WHEN Age BETWEEN 51 AND 60 THEN '51-60'
            WHEN Age BETWEEN 61 AND 70 THEN '61-70' ELSE 'Other' END AS Age_Group, AVG(Purchase_Amount)
FROM c WHERE Age <= 100 AND Purchase_Amount <= 1000 GROUP BY 1
"""
GENDER_BINARY_SQL = """
WITH c AS (SELECT * REPLACE (COALESCE(Age, 0) AS Age, COALESCE(Purchase_Amount, 0) AS Purchase_Amount)
           FROM purchase_log QUALIFY row_number() OVER (PARTITION BY Customer_ID ORDER BY row_seq) = 1)
SELECT Customer_ID, Gender, CASE WHEN Gender = 'Female' THEN 0 ELSE 1 END FROM c
WHERE Age <= 100 AND Purchase_Amount <= 1000
"""
