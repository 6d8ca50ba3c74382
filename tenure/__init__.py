"""tenure: customer-lifetime analytics on Spark DataFrames.

The package turns landed purchase logs, store survival records, raw landing
text and a keyed cell store's write log into cleaned tables, state-transition
models and fitted lifetime models.  Everything is expressed with the DataFrame
API and Spark ML so that Catalyst plans the work and executors do it.

Layout:

* ``tenure.sources``   -- reading tables and landing text, writing results.
* ``tenure.functions`` -- column expressions (hashes, keyed randomness, states).
* ``tenure.operators`` -- reusable DataFrame -> DataFrame / model operators.
* ``tenure.plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``tenure.streaming`` -- Structured Streaming versions of the loaders.
"""

__all__ = ["session"]
