"""civicstar: Spark jobs that turn raw municipal extracts into a clean star schema.

The library reads delimited municipal files (outdoor terraces, premises census,
premises licences) and a JSON Lines book catalogue, cleans and types them with
built-in Spark expressions, deduplicates and joins them, and loads a dimensional
warehouse (five dimensions and one fact table) with stable surrogate keys,
integrity checks and repeatable, restartable loads.

Layers:

* ``civicstar.functions`` -- column expressions (null tokens, decimal-comma
  numbers, day-first dates, text normalisation, log scaling).
* ``civicstar.sources`` -- declared schemas, readers, delimited export and the
  Parquet warehouse.
* ``civicstar.operators`` -- DataFrame-to-DataFrame operators (sparse-column
  pruning, keep-first deduplication, skew-aware joins, sequential ids,
  dimension maintenance).
* ``civicstar.plans`` -- the jobs themselves, each a function of
  ``(spark, source_dir)`` returning a DataFrame.
* ``civicstar.streaming`` -- Structured Streaming variants of the ingest jobs.
"""

__version__ = "0.1.0"
