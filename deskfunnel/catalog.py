"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from deskfunnel.plans.carts import queries as carts
from deskfunnel.plans.feeds import queries as feeds
from deskfunnel.plans.handovers import queries as handovers
from deskfunnel.plans.loading import queries as loading
from deskfunnel.plans.models import queries as models
from deskfunnel.plans.orders import queries as orders
from deskfunnel.plans.quality import queries as quality
from deskfunnel.plans.reports import queries as reports
from deskfunnel.plans.steps import counting, reading, shaping
from deskfunnel.streaming import queries as streaming

Query = Callable[..., DataFrame]

_DOMAIN_MODULES = (
    loading,
    feeds,
    quality,
    reports,
    orders,
    carts,
    handovers,
    models,
    streaming,
)
_STEP_MODULES = (reading, shaping, counting)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*_DOMAIN_MODULES, *_STEP_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
