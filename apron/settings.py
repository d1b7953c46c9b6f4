"""Business rules shared by every job: time zones and thresholds for normal operations."""

from dataclasses import dataclass
from typing import NamedTuple


class Limits(NamedTuple):
    """An inclusive range of minutes."""

    low: int
    high: int


@dataclass(frozen=True)
class Rules:
    """Settings for deriving local timestamps, measures and flags from raw data.

    Attributes:
        source_zone: Time zone of the source timestamps. The default is a fixed offset with no
            daylight saving time; use a region ID such as ``Europe/Berlin`` to apply DST.
        local_zone: Time zone used in silver, gold and the reports.
        usage: Duration range of a normal equipment session.
        turnaround: Duration range of a normal turnaround, from on-block to take-off.
        on_time_mins: Maximum delay in minutes for a flight to count as on time.
        late_positive: Make silver's two delay columns positive when late instead of when early.
        clean_keys: Normalize the case and padding of airline and gate IDs in silver so that they
            match as join keys in gold. Blank IDs are then treated as missing.
    """

    source_zone: str = "+01:00"
    local_zone: str = "+05:30"
    usage: Limits = Limits(5, 500)
    turnaround: Limits = Limits(10, 600)
    on_time_mins: int = 15
    late_positive: bool = False
    clean_keys: bool = False

    def __post_init__(self) -> None:
        for limits in (self.usage, self.turnaround):
            if not 0 < limits.low <= limits.high:
                raise ValueError(f"Limits must be positive and in order, got {limits}")


DEFAULT_RULES = Rules()
