"""Weather observation reports: quality outcomes, monthly station summaries and a daily pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions import parse_yyyymmdd
from ordermill.tables import tables_of

ELEMENTS = ["PRCP", "TMAX", "TMIN", "SNOW", "SNWD"]


def _observations(spark: SparkSession, source) -> DataFrame:
    return tables_of(spark, source).weather_obs


def valid_rows(obs: DataFrame) -> DataFrame:
    """Rows with a real ``yyyyMMdd`` date (typed) and no failed quality flag, repeats included."""
    return (
        obs.where(F.col("q_flag").isNull())
        .withColumn("obs_date", parse_yyyymmdd("obs_date"))
        .where(F.col("obs_date").isNotNull())
    )


def quality_passed(obs: DataFrame) -> DataFrame:
    """Distinct rows with a real ``yyyyMMdd`` date (typed) and no failed quality flag."""
    return valid_rows(obs).distinct()


def quality_report(spark: SparkSession, source) -> DataFrame:
    """Per station and element: rows, failed quality checks, bad dates and exact repeats.

    Rows are first counted per distinct full row (map-side combined), then
    summed per station and element, so repeats come out of the same pass.
    """
    obs = _observations(spark, source)
    per_row = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("station_id", "element").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("q_flag").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("failed_qc"),
        F.sum(F.when(parse_yyyymmdd("obs_date").isNull(), F.col("n")).otherwise(F.lit(0))).alias("bad_date"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeats"),
    )


def station_monthly(spark: SparkSession, source) -> DataFrame:
    """Monthly precipitation total and temperature means per station, from quality-passed rows.

    ``days_observed`` counts the distinct days with any quality-passed
    observation that month; station-months without a PRCP, TMAX or TMIN row
    are left out.
    """
    rows = quality_passed(_observations(spark, source))
    el, v = F.col("element"), F.col("value")
    return rows.groupBy("station_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.sum(F.when(el == "PRCP", v)).cast("bigint").alias("prcp_total"),
        F.avg(F.when(el == "TMAX", v)).alias("tmax_mean"),
        F.avg(F.when(el == "TMIN", v)).alias("tmin_mean"),
        F.count_distinct("obs_date").alias("days_observed"),
        F.count_if(el.isin("PRCP", "TMAX", "TMIN")).alias("_core"),
    ).where(F.col("_core") > 0).drop("_core")


STATION_MONTHLY_SQL = """
WITH ok AS (SELECT DISTINCT station_id, strptime(obs_date, '%Y%m%d')::DATE AS obs_date, element, value, m_flag, q_flag, s_flag, obs_time
            FROM weather_obs WHERE q_flag IS NULL AND regexp_full_match(obs_date, '[0-9]{8}')
              AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL)
SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       CAST(SUM(value) FILTER (WHERE element = 'PRCP') AS BIGINT) AS prcp_total,
       AVG(value) FILTER (WHERE element = 'TMAX') AS tmax_mean, AVG(value) FILTER (WHERE element = 'TMIN') AS tmin_mean,
       COUNT(DISTINCT obs_date) AS days_observed
FROM ok GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE element IN ('PRCP', 'TMAX', 'TMIN')) > 0
"""


def daily_pivot(spark: SparkSession, source) -> DataFrame:
    """One row per station and day with each element's value (the largest if several differ)."""
    rows = valid_rows(_observations(spark, source))
    return rows.groupBy("station_id", "obs_date").agg(
        *[F.max(F.when(F.col("element") == e, F.col("value"))).alias(e.lower()) for e in ELEMENTS])


DAILY_PIVOT_SQL = """
WITH ok AS (SELECT DISTINCT station_id, strptime(obs_date, '%Y%m%d')::DATE AS obs_date, element, value
            FROM weather_obs WHERE q_flag IS NULL AND regexp_full_match(obs_date, '[0-9]{8}')
              AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL)
SELECT station_id, obs_date, MAX(value) FILTER (WHERE element = 'PRCP') AS prcp,
       MAX(value) FILTER (WHERE element = 'TMAX') AS tmax, MAX(value) FILTER (WHERE element = 'TMIN') AS tmin,
       MAX(value) FILTER (WHERE element = 'SNOW') AS snow, MAX(value) FILTER (WHERE element = 'SNWD') AS snwd
FROM ok GROUP BY 1, 2
"""

QUALITY_REPORT_SQL = """
SELECT station_id, element, COUNT(*) AS rows, COUNT(*) FILTER (WHERE q_flag IS NOT NULL) AS failed_qc,
       COUNT(*) FILTER (WHERE NOT (regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL)) AS bad_date,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM weather_obs w2
                                         WHERE w2.station_id = w.station_id AND w2.element = w.element)) AS repeats
FROM weather_obs w GROUP BY station_id, element
"""


def dry_spells(spark: SparkSession, source) -> DataFrame:
    """Per station and year: days with precipitation readings, dry ones, and the longest run of dry calendar days.

    A day takes the largest of its readings. In a run of dry days the date less
    the number of dry days so far stays the same, which gives each run its group.
    """
    day = (valid_rows(_observations(spark, source)).where(F.col("element") == "PRCP")
           .groupBy("station_id", "obs_date").agg((F.max("value") <= 0).alias("dry")))
    days = day.select("station_id", F.year("obs_date").alias("year"), F.unix_date("obs_date").alias("day"), "dry")
    so_far = F.count_if("dry").over(Window.partitionBy("station_id", "year").orderBy("day"))
    spells = (days.withColumn("spell", F.when(F.col("dry"), F.col("day") - so_far)).groupBy("station_id", "year", "spell")
              .agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("first")))
    dry = F.col("spell").isNotNull()
    # The longest spell; of equally long ones, the earliest.
    longest = F.max(F.when(dry, F.struct("days", F.negative("first").alias("first"))))
    return spells.groupBy("station_id", "year").agg(
        F.sum("days").alias("observed_days"), F.coalesce(F.sum(F.when(dry, F.col("days"))), F.lit(0)).alias("dry_days"),
        F.coalesce(longest["days"], F.lit(0)).cast("int").alias("longest_spell"),
        F.date_from_unix_date(F.negative(longest["first"])).alias("spell_start"))


DRY_SPELLS_SQL = """
WITH day AS (SELECT station_id, strptime(obs_date, '%Y%m%d')::DATE AS d, MAX(value) <= 0 AS dry FROM weather_obs
             WHERE q_flag IS NULL AND element = 'PRCP' AND regexp_full_match(obs_date, '[0-9]{8}')
               AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL GROUP BY 1, 2),
begun AS (SELECT *, dry AND NOT COALESCE(lag(dry) OVER w AND lag(d) OVER w = d - 1, FALSE) AS begins FROM day
          WINDOW w AS (PARTITION BY station_id, year(d) ORDER BY d)),
numbered AS (SELECT *, SUM(begins::INT) OVER (PARTITION BY station_id, year(d) ORDER BY d) AS nth FROM begun),
spell AS (SELECT station_id, year(d) AS year, nth, COUNT(*) AS n, MIN(d) AS first FROM numbered WHERE dry GROUP BY ALL),
best AS (SELECT * FROM spell QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY n DESC, first) = 1),
total AS (SELECT station_id, year(d) AS year, COUNT(*) AS observed, COUNT(*) FILTER (WHERE dry) AS dry FROM day GROUP BY ALL)
SELECT station_id, CAST(year AS INTEGER), observed, total.dry, COALESCE(n, 0), first FROM total LEFT JOIN best USING (station_id, year)
"""
