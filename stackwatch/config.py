"""Domain constants of the emission job, gathered in one frozen configuration.

Every operator takes an :class:`EmissionConfig` so a plant with other category
codes, markers or limits can run the same code; the defaults are the values the
hourly emission job has always used.
"""

from __future__ import annotations

from dataclasses import dataclass

# Catalog category codes of the four measured metrics, and the metric name each one reports.
METRIC_BY_CATEGORY: tuple[tuple[int, str], ...] = (
    (17, "so2"),
    (18, "nox"),
    (19, "tdc"),
    (113, "gasflow"),
)
POLLUTANTS: tuple[str, ...] = ("so2", "nox", "tdc")
FLOW_METRIC = "gasflow"

# Substrings that mark an inlet signal name ("inlet" in two spellings).
INLET_MARKERS: tuple[str, ...] = ("进口", "入口")

# The only device type whose gas-flow signals are used.
FLOW_DEVICE_TYPE = 1539730750575002

# Message queues (topics) of the three report levels.
TOPIC_BY_LEVEL: tuple[tuple[str, str], ...] = (
    ("device", "cems_cal_by_device"),
    ("branch", "cems_cal_by_subfactory"),
    ("factory", "cems_cal_by_factory"),
)

# Lookup routes and the report level each one serves.
LEVEL_BY_ROUTE: tuple[tuple[str, str], ...] = (
    ("bydevice", "device"),
    ("bysubfactory", "branch"),
    ("byfactory", "factory"),
)

# Success text of the lookup envelope ("success").
SUCCESS_MESSAGE = "成功"

# Default hourly concentration limits per pollutant, in the unit of the readings.
DEFAULT_LIMITS: tuple[tuple[str, float], ...] = (("so2", 35.0), ("nox", 50.0), ("tdc", 10.0))

# Raw reading cells.
VALUE_CELL = "f1:val"
FLAG_CELL = "f1:flag"
ROW_KEY_TIME_DIGITS = 10


@dataclass(frozen=True)
class EmissionConfig:
    """Parameters of the emission computation.

    ``window_seconds`` is the part of each hour that is averaged: 3599 leaves out
    the hour's last second, as the half-open key-range scan of the original job
    always did; 3600 takes the whole hour.
    """

    metric_by_category: tuple[tuple[int, str], ...] = METRIC_BY_CATEGORY
    inlet_markers: tuple[str, ...] = INLET_MARKERS
    flow_device_type: int = FLOW_DEVICE_TYPE
    flow_divisor: float = 1000.0
    decimals: int = 4
    window_seconds: int = 3599
    lateness_seconds: int = 300
    limits: tuple[tuple[str, float], ...] = DEFAULT_LIMITS
    broadcast_max_rows: int = 1_000_000

    @property
    def categories(self) -> list[int]:
        return [c for c, _ in self.metric_by_category]

    @property
    def scale(self) -> float:
        return float(10**self.decimals)


DEFAULT = EmissionConfig()
