"""Location-aware restaurant recommendations as Spark jobs.

The package turns tables of users, restaurants, menus and reviews into
neighbourhood similarities, collaborative-filtering scores and
matrix-factorisation scores, computed for every user in one plan.

Layout:

* ``sources``   typed readers for the input tables and writers for the
  stored score tables (a folder per run, upserts, batched files).
* ``functions`` column expressions: great-circle distances, top-k helpers.
* ``operators`` DataFrame-to-DataFrame building blocks (radius join,
  ratings, similarity, CF, factorisation, validation, compaction, sketches).
* ``plans``     the named queries and the daily jobs that chain operators.
* ``streaming`` Structured Streaming versions of the rating and validation
  jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
