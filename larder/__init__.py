"""larder: customer, place, clickstream and order analytics as Spark DataFrame jobs.

The package is organised by layer:

- ``larder.sources``   declared schemas, typed loaders, inline relations, table writers
- ``larder.functions`` column expressions (distance, text cleaning, JSON fields, time)
- ``larder.operators`` reusable table-in/table-out steps (ranking, skew-safe sequencing,
  spatial neighbour search, data-quality splits)
- ``larder.plans``     the analytics jobs themselves, one function per report
- ``larder.streaming`` Structured Streaming versions of the clickstream jobs

Every job is a plain function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and leaves planning to Catalyst.
"""

from larder.session import configure

__all__ = ["configure"]
