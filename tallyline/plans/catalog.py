"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.applications import diagnosis, parity, reconciliation
from tallyline.plans.keys import discovery
from tallyline.plans.payments import loading, reporting
from tallyline.plans.users import live, raw_log, trusted

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in (
        raw_log,
        trusted,
        live,
        reconciliation,
        diagnosis,
        parity,
        loading,
        reporting,
        discovery,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
