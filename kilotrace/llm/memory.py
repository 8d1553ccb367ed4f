"""Utilities for limiting Python worker memory usage.

Workers are reused across jobs and share executor memory with the JVM. Allocators retain freed memory for
reuse, so a worker's footprint would otherwise remain at the sum of every allocator's peak usage.
"""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrow buffers grow by doubling. Leave headroom so the row that exceeds the limit still fits in a 4 MB buffer.
_BATCH_BYTES = 3840 * 1024


def limit_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few megabytes, unless a limit is already configured.

    By default a batch of texts can reach 64 MB, with two copies in JVM off-heap memory and a third in the worker.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@contextmanager
def limited_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`limit_batches` only to jobs that run inside the ``with`` block."""
    was_set = spark.conf.get(_BATCH_SETTING, None) is not None
    limit_batches(spark)
    try:
        yield
    finally:
        if not was_set:
            spark.conf.unset(_BATCH_SETTING)


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's pool and from the C allocator used by NumPy and DuckDB."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing(step: Callable) -> Callable:
    """Decorate a function to release unused memory after each call."""

    @wraps(step)
    def wrapper(*args, **kwargs):
        result = step(*args, **kwargs)
        release_memory()
        return result

    return wrapper


class ManagedValue:
    """Owns a large ``value`` and releases its memory to the OS as soon as this wrapper is garbage collected."""

    def __init__(self, value: object):
        self.value = value

    def __del__(self) -> None:
        del self.value
        # The value may contain reference cycles, e.g. between an encoder and its cache.
        gc.collect()
        release_memory()
