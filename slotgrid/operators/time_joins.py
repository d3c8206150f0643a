"""Time-range joins from cause events to subsequent effect events with the same key.

An effect matches a cause if ``cause_time <= effect_time < cause_time + within``. ``causes`` is
scanned several times, so it should be materialized.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.clock import interval, time_bucket
from slotgrid.operators.joins import broadcast_if_small, find_hot_keys, lookup_join
from slotgrid.operators.ordering import SortedGroups

_BUCKET = "_time_bucket"


@dataclass(frozen=True)
class ForwardJoinSpec:
    """The join key, timestamp columns and time window of a forward time-range join."""

    on: str
    cause_time: str
    effect_time: str
    within: timedelta

    def all_effects(
        self,
        causes: DataFrame,
        effects: DataFrame,
        time_bounds: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per matching cause and effect pair.

        Adding a time bucket to the join key limits comparisons to nearby events and spreads a hot
        key across its buckets. To scan ``causes`` only once, pass ``time_bounds``: a materialized
        ``outline`` of these causes or of a superset.
        """
        bucketed = causes.withColumn(_BUCKET, self._reached_buckets())
        candidates = self._near(causes if time_bounds is None else time_bounds, effects)
        return (
            bucketed.join(candidates, [self.on, _BUCKET])
            .where(self._in_time())
            .drop(_BUCKET)
        )

    def outline(self, causes: DataFrame) -> DataFrame:
        """Return each bucket's min and max cause time, whose windows cover those of all causes."""
        start = F.col(self.cause_time)
        bounds = F.array(F.min(start), F.max(start)).alias("ends")
        per_bucket = causes.groupBy(time_bucket(start, self.within)).agg(bounds)
        return per_bucket.select(F.explode("ends").alias(self.cause_time))

    def first_effect(self, causes: DataFrame, effects: DataFrame) -> DataFrame:
        """Return every cause with the time of its first matching effect, or null if there is none.

        This forward as-of join sorts both sides into one timeline per key without generating pairs.
        """
        effect_time = F.col(self.effect_time)
        candidates = self._near(causes, effects).select(self.on, effect_time)
        timeline = (
            causes.withColumn("_is_cause", F.lit(True))
            .unionByName(candidates.distinct(), allowMissingColumns=True)
            .withColumn("_moment", F.coalesce(self.cause_time, effect_time))
        )
        hot_keys = find_hot_keys(
            causes.select(self.on).union(candidates.select(self.on)), self.on
        )
        return (
            SortedGroups.of(timeline, ["_moment"], hot_keys)
            .with_least_from_here(self.effect_time, effect_time)
            .rows()
            .where("_is_cause")
            .select(
                *causes.columns,
                F.when(self._in_time(), effect_time).alias(self.effect_time)
            )
        )

    def _in_time(self) -> Column:
        start = F.col(self.cause_time)
        effect_time = F.col(self.effect_time)
        return (effect_time >= start) & (effect_time < start + interval(self.within))

    def _reached_buckets(self) -> Column:
        start = F.col(self.cause_time)
        end = start + interval(self.within)
        return F.explode(
            F.sequence(time_bucket(start, self.within), time_bucket(end, self.within))
        )

    def _near(self, causes: DataFrame, effects: DataFrame) -> DataFrame:
        """Filter effects to the buckets that overlap any cause's time window.

        Causes arrive in bursts, so this prunes most effects before the shuffle.
        """
        cause_buckets = causes.select(self._reached_buckets().alias(_BUCKET)).distinct()
        keyed = effects.where(F.isnotnull(self.on))
        bucketed = keyed.withColumn(
            _BUCKET, time_bucket(F.col(self.effect_time), self.within)
        )
        return lookup_join(bucketed, broadcast_if_small(cause_buckets), _BUCKET, "semi")
