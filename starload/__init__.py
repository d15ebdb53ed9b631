"""starload: a star-schema warehouse loader on Spark DataFrames.

The package loads an order-entry source (categories, products, customers,
order headers and order lines, landed as dated full extracts) into a star
schema: product and customer type-2 dimensions, a calendar dimension and an
order-line fact table.  It offers a flush-and-fill full reload and an
incremental load, both built from reusable DataFrame operators:

* ``sources``    reading landed extracts with declared schemas, quarantine of
                 rows that cannot be loaded, the staged warehouse store;
* ``functions``  column expressions (date keys, text cuts, decimal rounding)
                 and the calendar generator;
* ``operators``  surrogate keys, type-2 dimension sync, three-way merge,
                 foreign-key and history checks;
* ``plans``      the order star as a configuration of the operators, the
                 full and incremental pipelines and the status report;
* ``streaming``  micro-batch loading of landing extract files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
