"""Point-in-time joins of status readings to station history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.calendar import HOUR, floor_time
from spokeline.functions.projection import with_projected_coordinates
from spokeline.models import SNAPSHOT_KEY
from spokeline.models.geography import with_commune
from spokeline.models.staging import (
    select_keyed_readings,
    latest_readings,
    stage_status,
)
from spokeline.operators.lots import GROUP_COLUMN, Lots
from spokeline.operators.temporal import (
    Timeline,
    all_versions_timeline,
    priority_timeline,
)
from spokeline.runtime import materialize

_VERSION_COLUMNS = ("id", "station_id", "valid_from", "valid_to")


def build_station_timeline(
    history: DataFrame, columns: Sequence[str], communes: DataFrame | None = None
) -> Timeline:
    """Build a per-station timeline of `columns`, resolving overlaps to the latest loaded version.

    `columns` may name any history column, `x` and `y` in metres and, if `communes` is given,
    `commune_code` and `department_number`. These are computed per version, not per reading.
    """
    versions = with_projected_coordinates(history)
    if communes is not None:
        attributes = ["numdep"] if "department_number" in columns else []
        enriched = with_commune(versions, communes, *attributes)
        versions = materialize(
            enriched.select(*dict.fromkeys([*_VERSION_COLUMNS, *columns]))
        )
    return priority_timeline(versions, "station_id", columns)


def versioned_snapshots(
    status: DataFrame,
    timeline: Timeline,
    *columns: str,
    split_by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Return deduplicated snapshots with `columns`, joined to the timeline's columns.

    The timeline's columns are null where no version matches. A skewed hour is split across tasks
    by `split_by`, which must be all or part of the snapshot key.
    """
    hour_hash = F.xxhash64(floor_time("extracted_at", HOUR))
    readings = select_keyed_readings(status, *columns).withColumn(
        GROUP_COLUMN, hour_hash
    )
    snapshots = Lots.of(readings, split_by, latest_readings).rows()
    keys = status.select(*SNAPSHOT_KEY)
    return timeline.attach(
        snapshots.select(*SNAPSHOT_KEY, *columns), "extracted_at", skew_of=keys
    )


def status_with_capacity(status: DataFrame, history: DataFrame) -> DataFrame:
    """Join each reading to the `version_id` and `capacity` of every version valid at its time."""
    versions = history.withColumn("version_id", F.col("id"))
    timeline = all_versions_timeline(versions, "station_id", ["version_id", "capacity"])
    return timeline.attach(stage_status(status), "extracted_at")
