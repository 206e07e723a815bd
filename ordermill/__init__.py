"""ordermill: batch and streaming analytics for an order warehouse, built on PySpark.

The library reads the raw order tables (orders, lines, customers, sellers,
products, offers, nations, regions) and their side feeds (a purchases CSV
export, stored exchange-API responses, weather observation files and fetched
web pages), and turns them into business reports, warehouse marts, cleaned
tables and data-quality reports. Every job is a DataFrame plan that Spark
optimises and runs in parallel; nothing is collected to the driver.
"""

__version__ = "0.1.0"
