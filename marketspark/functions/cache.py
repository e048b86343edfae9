"""Reuse of built column expressions within a Spark context.

Decoder expressions nest many higher-order functions; building one from Python takes
hundreds of gateway calls, while the finished Column is an immutable expression that
any number of DataFrames can share. Builders called with plain arguments (column
names, labels, numbers) are built once per Spark context.
"""

from __future__ import annotations

import functools
import weakref

from pyspark import SparkContext

_PLAIN = (str, int, float, bool, type(None))


def per_context(builder):
    """Memoise a Column builder per active Spark context and plain arguments."""
    built: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()

    @functools.wraps(builder)
    def wrapper(*args, **kwargs):
        values = list(args) + list(kwargs.values())
        context = SparkContext._active_spark_context
        if context is None or not all(isinstance(v, _PLAIN) for v in values):
            return builder(*args, **kwargs)
        per_key = built.setdefault(context, {})
        key = (args, tuple(sorted(kwargs.items())))
        if key not in per_key:
            per_key[key] = builder(*args, **kwargs)
        return per_key[key]

    return wrapper
