"""The data model, from staging to marts, as DataFrame transformations that write no tables."""

from spokeline.functions.calendar import MINUTE

# Walking distance to a station, in metres. Used by columns ending in `_500m`.
WALK_RADIUS = 500.0

# Minimum number of bikes for a station, or its surrounding area, to count as well stocked.
AMPLE_BIKES = 10

# The state between two readings is treated as unknown if they are further apart than this.
MAX_READING_GAP = 15 * MINUTE

BIKES = "num_bikes_available"
DOCKS = "num_docks_available"
COUNTER_COLUMNS = (BIKES, "mechanical_available", "ebikes_available", DOCKS)
STATUS_FLAG_COLUMNS = ("is_installed", "is_renting", "is_returning")

SNAPSHOT_KEY = ("station_id", "extracted_at")
VERSION_KEY = ("station_id", "valid_from")
