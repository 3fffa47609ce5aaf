"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhall.plans import (
    audits,
    catalog,
    estimates,
    holdings,
    learning,
    market,
    settlement,
    surveillance,
    views,
)
from tallyhall.streaming import alerts, application, delivery, windows
from tallyhall.streaming import catalog as live_catalog
from tallyhall.streaming import settlement as live_settlement
from tallyhall.streaming import views as live_views

_BATCH = (
    settlement,
    views,
    audits,
    catalog,
    holdings,
    market,
    surveillance,
    estimates,
    learning,
)
_STREAMING = (
    live_settlement,
    live_views,
    application,
    delivery,
    windows,
    alerts,
    live_catalog,
)

# A job is a public function defined in these modules whose first parameters are ``spark`` and ``tables``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_BATCH, *_STREAMING)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
}
