"""Registry of all queries that run on an extract, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import queries as analytics
from matchlake.feed import queries as feed
from matchlake.models import queries as models
from matchlake.plans import queries as jobs
from matchlake.plans import stages
from matchlake.quality import queries as quality
from matchlake.ratings import queries as ratings
from matchlake.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (jobs, stages, quality, feed, analytics, ratings, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
