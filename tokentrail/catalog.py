"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tokentrail.analytics import queries as analytics
from tokentrail.models import queries as models
from tokentrail.plans import queries as plans
from tokentrail.quality import queries as quality
from tokentrail.reports import queries as reports
from tokentrail.sources import queries as sources
from tokentrail.steps import ingest, loading, reporting
from tokentrail.streaming import queries as streaming

JOB_MODULES = (reports, analytics, models, sources, quality, plans, streaming)
STEP_MODULES = (ingest, loading, reporting)

# Each query takes a SparkSession and a data directory; any other parameters have defaults.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES + STEP_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
