"""DataFrame-to-DataFrame transformations.

A *pair* is a source table and its destination. Operators process any number of pairs in a single
query plan: inputs have a ``pair_id`` column, and no operator assumes that a pair fits in one task.

Most operators are lazy. Those that need to compute table statistics, sort or iterate run that step
eagerly and materialize the result under ``spark.checkpoint.dir``.
"""
