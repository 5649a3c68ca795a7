"""Every job and report as a function of a session and a data directory.

The directory holds the input tables as ``<name>.parquet``. Queries that write something take an ``output_dir``
and return their result as read back from it; without one they write to scratch space.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotledger.queries import (
    audit,
    billing,
    estimates,
    finance,
    refunds,
    steps,
    stock,
    streams,
)

TOPICS = (billing, steps, finance, refunds, audit, stock, streams, estimates)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of all topics, by name."""
    return {
        name: function
        for topic in TOPICS
        for name, function in vars(topic).items()
        if inspect.isfunction(function)
        and function.__module__ == topic.__name__
        and not name.startswith("_")
    }
