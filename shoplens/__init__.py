"""shoplens: retail order analytics on Spark.

Raw shop exports (customers, products, orders, order lines and reviews) are read
from Parquet, cleaned with DataFrame operations, checked against the declared
keys and rules, and turned into sales, customer, product and review analyses.
Every analysis is a lazy DataFrame built from Spark's own operators, so Catalyst
prunes columns, pushes filters into the scan and plans the shuffles.

Layout:

* ``shoplens.sources``   reading the raw tables; CSV export and import.
* ``shoplens.functions`` column expressions: money, strict dates, text, status.
* ``shoplens.operators`` DataFrame-to-DataFrame analyses, checks and generators.
* ``shoplens.plans``     jobs over a folder of tables: loads, exports, reports,
                         and one entry point per named query.
* ``shoplens.streaming`` Structured Streaming versions of the order and review
                         feeds.
"""

__version__ = "0.1.0"
