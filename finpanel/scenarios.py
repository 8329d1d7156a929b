"""Growth scenarios, each defined by a horizon, a threshold and a size filter."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple


class Horizon(NamedTuple):
    """A horizon in quarters, and the panel column that holds the market-cap change over it."""

    quarters: int
    change: str

    @property
    def growth(self) -> str:
        """Name of the column that holds the change as a fraction of the earlier market cap."""
        return f"{self.change}_pct"


HORIZONS = {
    "quarter-ahead": Horizon(1, "mc_qtr_growth"),
    "year-ahead": Horizon(4, "mc_yr_growth"),
    "two-years-ahead": Horizon(8, "mc_2yr_growth"),
}
THRESHOLDS = {"30%": 0.3, "50%": 0.5}
SEQUENCE_LENGTHS = (4, 8, 12)

SCENARIO_SCHEMA = "horizon string, threshold string, small_only boolean"


class Scenario(NamedTuple):
    """A definition of strong growth. Use :func:`scenario_of` to validate external input."""

    horizon: str = "year-ahead"
    threshold: str = "50%"
    small_only: bool = True

    @property
    def slug(self) -> str:
        """A path-safe name for the scenario."""
        size = "small" if self.small_only else "all"
        return f"{self.horizon}_{self.threshold.rstrip('%')}_{size}"

    @property
    def literals(self) -> str:
        """The scenario as three aliased SQL literals."""
        return ", ".join(
            f"{value!r} AS {name}" for name, value in self._asdict().items()
        )


SCENARIO_COLUMNS = Scenario._fields
SCENARIOS = tuple(
    Scenario(*values) for values in product(HORIZONS, THRESHOLDS, (True, False))
)


def scenario_of(horizon: str, threshold: str, small_only: bool) -> Scenario:
    """Build a scenario, raising ``ValueError`` for an unknown horizon or threshold."""
    require_one_of("horizon", horizon, HORIZONS)
    require_one_of("threshold", threshold, THRESHOLDS)
    return Scenario(horizon, threshold, bool(small_only))


def require_one_of(param_name: str, value: object, choices) -> None:
    """Raise a ``ValueError`` listing the valid choices if ``value`` is not in ``choices``."""
    if value not in choices:
        raise ValueError(
            f"Unknown {param_name} {value!r}; choose one of {', '.join(map(str, choices))}"
        )
