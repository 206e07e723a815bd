"""Access to the raw tables of one warehouse folder.

A folder holds one parquet dataset per table, named ``<table>.parquet``.
:class:`Tables` reads each with its declared schema; tests can instead hand in
DataFrames they built, so every job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import DDL, schema

# Lookup tables that stay small whatever the data volume (countries and
# world regions), with the row bound that is checked before broadcasting them.
SMALL_DIMENSIONS = {"trade_nation": 1000, "trade_region": 100}

# Outcome of the bound check per (application, file), so a session checks each file once.
_WITHIN_BOUND: dict[tuple[str, str], bool] = {}


class Tables:
    """Lazy, schema-checked access to the raw tables."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})
        self._within: dict[str, bool] = {}

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str], root: str | None = None) -> "Tables":
        """Tables backed by catalog tables (``{raw name: catalog table}``), the rest read from ``root``.

        Catalog tables keep their bucketing, so joins on the bucket key need no shuffle.
        """
        return cls(spark, root, frames={raw: spark.table(table) for raw, table in names.items()})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no folder to read {name} from")
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in DDL:
                reader = reader.schema(schema(name))
            self._frames[name] = reader.parquet(self.path(name))
        if name in SMALL_DIMENSIONS and name not in self._within:
            self._within[name] = self._is_within_bound(name)
            if self._within[name]:
                self._frames[name] = F.broadcast(self._frames[name])
        return self._frames[name]

    def _is_within_bound(self, name: str) -> bool:
        """Whether a small dimension has no more rows than its bound; reads one row more at most."""
        df, bound = self._frames[name], SMALL_DIMENSIONS[name]
        if self.root is None:
            return df.limit(bound + 1).count() <= bound
        key = (self.spark.sparkContext.applicationId, self.path(name))
        if key not in _WITHIN_BOUND:
            _WITHIN_BOUND[key] = df.limit(bound + 1).count() <= bound
        return _WITHIN_BOUND[key]

    def broadcast_lookup(self, df: DataFrame) -> DataFrame:
        """``df``, which has no more rows than the nation table, broadcast if that table met its bound."""
        self["trade_nation"]
        return F.broadcast(df) if self._within["trade_nation"] else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def tables_of(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept either a folder path or ready :class:`Tables`."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
