"""Job entry points. Each job reads its tables from a data directory, writes any outputs, and returns its result.

``data_dir`` is a :class:`shutterlake.sources.dataset.Dataset` directory and is treated as read-only. ``output`` is
the job's output directory and defaults to a new directory under ``spark.checkpoint.dir``. The files in ``sql/`` are
DuckDB reference implementations of the relational jobs, and the tests check each job against its reference query.
"""
