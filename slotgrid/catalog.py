"""Registry of built-in queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slotgrid.plans.audits import queries as audits
from slotgrid.plans.enrollment import queries as enrollment
from slotgrid.plans.models import queries as models
from slotgrid.plans.occupancy import queries as occupancy
from slotgrid.plans.planning import queries as planning
from slotgrid.plans.reminders import queries as reminders
from slotgrid.plans.schedule import queries as schedule
from slotgrid.plans.worksheets import queries as worksheets
from slotgrid.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_BATCH_MODULES = (
    enrollment,
    occupancy,
    schedule,
    reminders,
    worksheets,
    audits,
    planning,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in (*_BATCH_MODULES, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
