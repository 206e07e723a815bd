"""Declared schemas of the raw tables.

Readers apply these explicitly instead of trusting whatever a file carries, so
a drifted source fails loudly instead of silently changing types downstream.
Money is decimal(15,2) and rates decimal(4,2), so sums are exact.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    "trade_region": "r_regionkey BIGINT, r_name STRING, r_comment STRING",
    "trade_nation": "n_nationkey BIGINT, n_name STRING, n_regionkey BIGINT, n_comment STRING",
    "account": (
        "c_custkey BIGINT, c_name STRING, c_address STRING, c_nationkey BIGINT, c_phone STRING, "
        "c_acctbal DECIMAL(15,2), c_mktsegment STRING, c_comment STRING"
    ),
    "seller": (
        "s_suppkey BIGINT, s_name STRING, s_address STRING, s_nationkey BIGINT, s_phone STRING, "
        "s_acctbal DECIMAL(15,2), s_comment STRING"
    ),
    "product": (
        "p_partkey BIGINT, p_name STRING, p_mfgr STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_container STRING, p_retailprice DECIMAL(15,2), p_comment STRING"
    ),
    "partsupp": (
        "ps_partkey BIGINT, ps_suppkey BIGINT, ps_availqty INT, ps_supplycost DECIMAL(15,2), "
        "ps_comment STRING"
    ),
    "purchase_order": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DECIMAL(15,2), "
        "o_orderdate DATE, o_orderpriority STRING, o_clerk STRING, o_shippriority INT, o_comment STRING"
    ),
    "order_line": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DECIMAL(15,2), l_extendedprice DECIMAL(15,2), l_discount DECIMAL(4,2), "
        "l_tax DECIMAL(4,2), l_returnflag STRING, l_linestatus STRING, l_shipdate DATE, "
        "l_commitdate DATE, l_receiptdate DATE, l_shipinstruct STRING, l_shipmode STRING, "
        "l_comment STRING"
    ),
    "purchase_log": (
        "row_seq BIGINT, Customer_ID BIGINT, Customer_Name STRING, Age INT, Gender STRING, "
        "Purchase_Amount DOUBLE, Purchase_Date DATE"
    ),
    "exchange_payload": (
        "payload_id BIGINT, partition_key STRING, fetched_at TIMESTAMP_NTZ, body STRING"
    ),
    "weather_obs": (
        "station_id STRING, obs_date STRING, element STRING, value INT, m_flag STRING, "
        "q_flag STRING, s_flag STRING, obs_time STRING"
    ),
    "scraped_page": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
}

# Purchases export as typed by the warehouse (file columns, no row_seq).
PURCHASES_CSV_DDL = (
    "Customer_ID BIGINT, Customer_Name STRING, Age INT, Gender STRING, "
    "Purchase_Amount DOUBLE, Purchase_Date DATE"
)

# Weather observation files: headerless, all fields text except the value.
WEATHER_CSV_DDL = (
    "station_id STRING, obs_date STRING, element STRING, value INT, m_flag STRING, "
    "q_flag STRING, s_flag STRING, obs_time STRING"
)

# Exchange listing fields as the warehouse table declares them, in published order.
LISTING_DDL = (
    "id STRING, name STRING, rank BIGINT, percentTotalVolume DOUBLE, volumeUsd DOUBLE, "
    "tradingPairs STRING, socket BOOLEAN, exchangeUrl STRING, updated DOUBLE"
)
LISTING_COLUMNS = [
    "id", "name", "rank", "percentTotalVolume", "volumeUsd",
    "tradingPairs", "socket", "exchangeUrl", "updated",
]


def schema(name: str) -> StructType:
    """The declared StructType of a raw table."""
    return StructType.fromDDL(DDL[name])
