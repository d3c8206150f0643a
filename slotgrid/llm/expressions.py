"""Array column expressions that run in near-linear time on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, including once per array element inside a
    lambda. Binding it to a lambda variable turns each reference into a lookup.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array with a Hillis-Steele scan."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    return let(numbers, lambda x: F.aggregate(_doubling_steps(F.size(x)), x, scan_step))


def _doubling_steps(size: Column) -> Column:
    return F.sequence(F.lit(0), F.log2(size).cast("int"))
