"""Input schemas, input readers and the snapshot table store."""

from ledgerlens.sources.schemas import (
    COUNTRIES,
    HOLIDAY_CALENDAR,
    INDUSTRIES,
    PAYOUTS,
    SCENARIO_DRAWS,
)
from ledgerlens.sources.tables import InputTables, TableStore, read_input

__all__ = [
    "COUNTRIES",
    "HOLIDAY_CALENDAR",
    "INDUSTRIES",
    "PAYOUTS",
    "SCENARIO_DRAWS",
    "InputTables",
    "TableStore",
    "read_input",
]
