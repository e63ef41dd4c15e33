"""The calling convention shared by every job.

A job is a function of a :class:`~tillsync.sources.tables.Source`. Decorated
with :func:`job`, it can also be called as ``fn(spark, base_dir, **params)``,
where ``base_dir`` is the folder that holds the landed tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession

from tillsync.sources.tables import Source


def as_source(spark_or_source, base_dir: str | None = None) -> Source:
    if isinstance(spark_or_source, Source):
        return spark_or_source
    if isinstance(spark_or_source, SparkSession):
        if base_dir is None:
            raise TypeError("a base folder is needed when a session is given")
        return Source(spark_or_source, base_dir)
    raise TypeError(f"expected a Source or a SparkSession, got {type(spark_or_source)!r}")


def job(fn):
    """Let ``fn(src, **params)`` also be called as ``fn(spark, base_dir, **params)``."""

    @functools.wraps(fn)
    def wrapper(spark_or_source, base_dir: str | None = None, **params):
        if isinstance(spark_or_source, Source):
            if base_dir is not None:
                raise TypeError("base_dir is only taken with a session")
            return fn(spark_or_source, **params)
        return fn(as_source(spark_or_source, base_dir), **params)

    return wrapper
