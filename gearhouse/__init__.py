"""gearhouse: a sales warehouse for a bicycle retailer, built on Spark DataFrames.

Six raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a
silver layer, joined into a gold star schema (customer and product dimensions
and a sales fact) and served as KPI reports, exploratory summaries, rankings
and data-quality checks.

Subpackages:

* ``functions``  - column expressions (trimming, code decoding, date parsing,
  calendar month differences, truncating division).
* ``sources``    - declared schemas, CSV feed reader, table sinks and the
  warehouse folder layout.
* ``operators``  - generic DataFrame operators (cleansing rules, windows,
  dense surrogate keys, quality checks, top-k).
* ``plans``      - the warehouse itself: silver tables, star schema, reports,
  exploration, checks and the layer loads.
* ``streaming``  - incremental ingestion of sales lines and running daily totals.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
