"""Report settings shared by every loss report."""

from __future__ import annotations

from dataclasses import dataclass, field

# Lines of business; the id of a line is its 1-based position in this list.
LOB_NAMES: tuple[str, ...] = ("AGR", "AUTO", "COM", "IND", "SPER", "FRST", "GLH")

# Return periods (years) reported in every EP table, largest first.
RETURN_PERIODS: tuple[float, ...] = (10000, 5000, 1000, 500, 250, 200, 100, 50, 25, 10, 5, 2)

# EP table row types, in report order.
EP_TYPES: tuple[str, ...] = ("OEP", "AEP", "TCE-OEP", "TCE-AEP")


@dataclass(frozen=True)
class ReportSettings:
    """Simulation size and report options.

    ``speriod`` periods per sample times ``samples`` samples gives the number
    of simulated years ``N``. Periods without loss have no rows but still
    count in ``N``.
    """

    speriod: int = 50000
    samples: int = 5
    return_periods: tuple[float, ...] = RETURN_PERIODS
    lob_names: tuple[str, ...] = LOB_NAMES
    rate_decimals: int | None = 6
    currency: str = "USD"
    shuffle_partitions: int | None = None
    extra: dict = field(default_factory=dict)

    @property
    def periods(self) -> int:
        return self.speriod * self.samples
