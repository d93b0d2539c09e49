"""brewlake: whole-table Spark jobs for a coffee-shop web store.

The store keeps its catalog, carts, orders and users in a relational database
and logs every API request.  brewlake answers the store's questions -- catalog
search, product cards, cart pricing, checkout, order reports, table changes and
data-quality checks -- for every product, user or order at once, as DataFrame
transformations over nightly Parquet extracts of those tables.

Layout:

* ``sources``   -- declared schemas, typed loading, the request log, writers.
* ``functions`` -- reusable column expressions (money, text, paging, storage).
* ``operators`` -- the jobs themselves, one module per business area.
* ``streaming`` -- Structured Streaming versions of the request-log jobs.
* ``plans``     -- ready-to-run jobs that take ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
