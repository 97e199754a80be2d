"""Models published as Spark SQL views over the staging tables."""

from pathlib import Path

VIEWS = (
    "current_station_geography",
    "historical_station_geography",
    "status_with_capacity",
)

_SUMMARY_SQL_TEMPLATE = (
    "double(round(try_divide(1.0 * sum({0}), count({0})), 1)) AS avg_{0}_available,\n"
    "    min({0}) AS min_{0}_available, max({0}) AS max_{0}_available"
)


def render_view_query(name: str, broadcast_versions: bool = False) -> str:
    """Render the SQL template for one of the `VIEWS`, substituting the shared fragments."""
    counters = ("bikes", "docks", "mechanical", "ebikes")
    summaries = {
        f"summary_of_{counter}": _SUMMARY_SQL_TEMPLATE.format(counter)
        for counter in counters
    }
    return _read_sql(name).format(
        containing_communes=_read_sql("containing_communes"),
        versions_hint="/*+ BROADCAST(v) */ " * broadcast_versions,
        **summaries,
    )


def _read_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8").strip()
