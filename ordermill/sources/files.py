"""CSV readers.

Production readers declare their schema; inference is offered for exploration
only, since it scans the data an extra time and can change types between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes inside values are doubled, and padding belongs to the value.
_VALUES_AS_WRITTEN = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header gives the names; every value is a string and empty fields are NULL."""
    return spark.read.options(**_VALUES_AS_WRITTEN, header="true", inferSchema="false").csv(path)


def read_csv_typed(spark: SparkSession, path: str, ddl: str | StructType, header: bool = True,
                   mode: str = "FAILFAST") -> DataFrame:
    """Read a CSV into a declared schema; malformed rows fail the job by default."""
    schema = StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl
    return (
        spark.read.schema(schema)
        .options(**_VALUES_AS_WRITTEN, header=str(header).lower(), mode=mode)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV and infer column types (an extra pass over the data)."""
    return spark.read.options(**_VALUES_AS_WRITTEN, header="true", inferSchema="true").csv(path)
