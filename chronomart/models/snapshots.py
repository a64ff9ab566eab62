"""SCD Type 2 snapshot configurations: the tracked sources and their change detection rules."""

from dataclasses import replace

from chronomart.operators.history import RUN_TIME, DeletePolicy, SnapshotConfig
from chronomart.sources.schemas import RECORDS


def _get_attribute_columns(feed: str) -> tuple[str, ...]:
    """Return a feed's record columns, excluding the leading id and the trailing load timestamp."""
    return tuple(RECORDS[feed])[1:-1]


# The customer source has no update timestamp, so detect changes by comparing the columns used in analysis.
CUSTOMERS = SnapshotConfig(
    key="customer_id",
    attributes=_get_attribute_columns("raw_customer"),
    starts_at="_loaded_at",
    compare=("email", "city", "postal_code", "loyalty_tier", "marketing_opt_in"),
    on_delete=DeletePolicy.INVALIDATE,
)

# The fleet system provides an update timestamp, and retires trucks by status instead of deleting them.
TRUCKS = SnapshotConfig(
    key="truck_id",
    attributes=_get_attribute_columns("raw_truck"),
    starts_at="updated_at",
)

# For consumers that need each deletion recorded as a separate version.
CUSTOMERS_WITH_TOMBSTONES = replace(CUSTOMERS, on_delete=DeletePolicy.TOMBSTONE)

# For audits: compare all attributes and start each version at the run that detected the change.
CUSTOMERS_ON_ALL_COLUMNS = replace(
    CUSTOMERS,
    compare=CUSTOMERS.attributes,
    starts_at=RUN_TIME,
    on_delete=DeletePolicy.IGNORE,
)

# Snapshots used by the star schema, mapped to their source feed and configuration.
WAREHOUSE_SNAPSHOTS = {
    "snapshot_customers": ("raw_customer", CUSTOMERS),
    "snapshot_trucks": ("raw_truck", TRUCKS),
}
