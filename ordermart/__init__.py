"""ordermart: a retail order warehouse built on Spark DataFrames.

Raw order lines, customers, products, payments and shipments are cleaned by
ordered, auditable rules, modelled as a star schema (five dimensions and one
order-line fact), masked for display and summarised into revenue, customer and
product KPI tables. Every step is a function from DataFrames to DataFrames, so
Catalyst plans, prunes and pushes down the whole job.

Layout:

- ``ordermart.schemas``     declared schemas of the sources and outputs
- ``ordermart.functions``   column expressions: dates, amounts, masks, rounding
- ``ordermart.operators``   cleaning rules, numbering, dimensions, fact, KPIs, reports
- ``ordermart.sources``     readers and writers for CSV, JSON lines and Parquet
- ``ordermart.plans``       composed jobs: clean all sources, build the star, the full job
- ``ordermart.streaming``   landing-stream ingest and incremental merges
- ``ordermart.jobs``        one function per job, reading the raw tables from a folder
"""

__version__ = "0.1.0"
