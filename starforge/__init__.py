"""starforge: a Spark-native loader and analysis kit for a travel-arrivals star schema.

Raw inputs (arrival records, daily city temperatures, city demographics, airport
codes and a code-list label file) are cleaned, decoded and imputed into a six-table
Parquet star schema, then checked for referential gaps and analysed by state.

Layout:

- ``functions``: column expressions (dates, keys, coordinates, rounding).
- ``sources``: readers, the label-file parser, sinks and awkward file formats.
- ``operators``: generic ``DataFrame -> DataFrame`` steps (cleaning, lookups,
  imputation, profiling, quality checks, sketches).
- ``plans``: the warehouse loaders and the reports built on them.
- ``streaming``: incremental versions of the loaders over arriving files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
