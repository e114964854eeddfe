"""dimforge: build and load star-schema warehouses with Spark.

The library turns normalized operational tables into dimensional models:
deduplicated and flattened dimensions, a calendar dimension, and fact tables
whose dimension keys are resolved through joins and whose measures are
aggregated at a declared grain.  It also checks built tables against their
declared types, nullability, lengths and keys, and loads them into catalog
tables in dependency order, in append, refresh, restartable, incremental or
streaming form.

Everything is expressed with DataFrame and SQL operations so that Catalyst
plans the work and Spark distributes it.
"""

__version__ = "0.1.0"
