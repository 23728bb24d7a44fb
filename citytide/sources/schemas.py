"""Input table schemas. Timestamps are in the city's local time, and all columns are nullable."""

from __future__ import annotations

_METRIC_COLUMNS = {
    "bus_congestion_avg": "double",
    "subway_wait_avg_s": "double",
    "parking_occupancy_avg": "double",
}

_PREDICTION_COLUMNS = {
    "dag_run_id": "string",
    "event_at": "timestamp_ntz",
    "statn_nm": "string",
    "subway_id": "string",
    "train_line_nm": "string",
    "updn_line": "string",
    "barvl_dt_sec": "int",
    "arvl_msg2": "string",
    "terminal_statn_nm": "string",
    "is_last_train": "boolean",
}

COLUMNS: dict[str, dict[str, str]] = {
    "zone_hourly": {
        "admin_dong_code": "string",
        "hour_at": "timestamp_ntz",
        **_METRIC_COLUMNS,
    },
    "zone_dim": {"admin_dong_code": "string", "admin_dong": "string", "gu": "string"},
    "zone_boundaries": {
        "admin_dong_code": "string",
        "dong": "string",
        "sigungu": "string",
        "boundary_wkt": "string",
    },
    "subway_arrivals": _PREDICTION_COLUMNS,
    "train_predictions": {
        "prediction_id": "bigint",
        **_PREDICTION_COLUMNS,
        "train_id": "bigint",
    },
    "zone_hourly_revisions": {
        "revision_id": "bigint",
        "revised_at": "timestamp_ntz",
        "admin_dong_code": "string",
        "hour_at": "timestamp_ntz",
        **_METRIC_COLUMNS,
        "is_retracted": "boolean",
    },
    "subway_stations": {
        "station_id": "bigint",
        "statn_nm": "string",
        "lon": "double",
        "lat": "double",
    },
    "parking_lots": {
        "lot_id": "bigint",
        "lot_nm": "string",
        "lon": "double",
        "lat": "double",
    },
    "parking_readings": {
        "lot_id": "bigint",
        "event_at": "timestamp_ntz",
        "parked_cars": "int",
        "total_spaces": "int",
    },
    "bus_positions": {
        "vehicle_id": "bigint",
        "route_id": "bigint",
        "event_at": "timestamp_ntz",
        "lon": "double",
        "lat": "double",
        "congestion": "int",
    },
}

# Source tables for the three published documents.
EXPORT_INPUTS = ("zone_hourly", "zone_dim", "zone_boundaries", "subway_arrivals")


def get_schema_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )
