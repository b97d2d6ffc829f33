"""erpmeld: harmonize supply-chain extracts from several ERP systems with Spark.

The package turns raw material, plant, valuation and production-order extracts
into two data products with one schema for every source system:

* ``local_material``: one row per system, material and plant, with valuation
  prices, company code and currency;
* ``process_order``: one row per production order item, with planned and
  actual dates and on-time delivery measures.

Around them it offers deduplication with repeatable survivors, data-quality
reports (schema drift, profiles, key uniqueness, missing values), analytical
reports on delivery performance, and streaming jobs that keep the products
current as extract rows arrive.

Layout:

``sources``    reading extracts (Parquet, CSV) and writing/reading products
``functions``  column rules: date parsing, filters, keys, delivery measures
``operators``  reusable DataFrame operators: survivors, profiles, drift
``plans``      the product builds and the reports, as DataFrame plans
``streaming``  incremental maintenance from streams of extract rows
``jobs``       ready-to-run jobs that take a session and an extract folder
"""

__version__ = "0.1.0"
