"""Column name groups shared across jobs."""

LOAD_DATE = "DataLoadDate"

FLIGHT_IDS = ("flight_id", "airline_id", "gate_id")
FLIGHT_TIMES = (
    "estimated_time_of_arrival",
    "estimated_time_of_departure",
    "touch_down_time",
    "take_off_time",
    "on_block_time",
    "off_block_time",
)
FLIGHT_COLUMNS = (*FLIGHT_IDS, *FLIGHT_TIMES)

# The values of type_of_event: ground power unit and pre-conditioned air.
EQUIPMENT_TYPES = ("GPU", "PCA")

# Device IDs are only unique within a feed, so the key combines feed and device ID.
DEVICE_KEY = ("type_of_event", "device_id")
SESSION_IDS = (*DEVICE_KEY, "airline_id", "gate_id")
SESSION_TIMES = ("event_start_time", "event_end_time")
SESSION_COLUMNS = (*SESSION_IDS, *SESSION_TIMES)

AIRPORT_COLUMNS = ("source", "destination")
ROUTE_DETAILS = (*AIRPORT_COLUMNS, "type_of_flight")

# Sessions and routes have no flight ID, so they join to flights on these keys.
EQUIPMENT_JOIN_KEY = ("airline_id", "gate_id")
ROUTE_JOIN_KEY = ("airline_id", "take_off_time")


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so it can safely contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
