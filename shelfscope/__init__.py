"""Product catalog and review analytics on Spark.

The package turns raw product dumps (multi-line text records of products, their
similar items, category paths and customer reviews) into a normalised,
constraint-checked seven-table catalog stored as Parquet, and answers report
questions over that catalog as lazy DataFrames.

Layout:

* ``sources``    -- reading dump lines and catalog tables, writing catalogs.
* ``operators``  -- record cutting, field extraction, normalisation, integrity.
* ``functions``  -- reusable column expressions (text clean-up, exact rounding).
* ``plans``      -- reports and analyses over a stored catalog.
* ``streaming``  -- Structured Streaming versions of loads and reports.
"""

__version__ = "0.1.0"
