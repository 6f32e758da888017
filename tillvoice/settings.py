"""Central configuration of the business rules that a run depends on."""

import os
from dataclasses import dataclass, field
from datetime import date, datetime
from zoneinfo import ZoneInfo

CHAIN_TIME_ZONE = "America/Sao_Paulo"
# A scheduler can set this environment variable to the logical run time for reproducible results.
RUN_TIME_ENV_VAR = "TILLVOICE_RUN_TIME"


def get_chain_local_time() -> datetime:
    """Return the chain's current local time as a naive datetime, truncated to seconds."""
    return datetime.now(ZoneInfo(CHAIN_TIME_ZONE)).replace(microsecond=0, tzinfo=None)


def default_run_time() -> datetime:
    """Return the time in `RUN_TIME_ENV_VAR` if set, otherwise the chain's current local time."""
    override = os.environ.get(RUN_TIME_ENV_VAR)
    return datetime.fromisoformat(override) if override else get_chain_local_time()


@dataclass(frozen=True)
class Settings:
    """Parameters of one run. Nothing else in the library reads the clock to compute a metric.

    Attributes:
        run_time: report timestamp, and the reference time for ages and the trailing spend window.
        report_start: first day covered by the report and the dashboard.
        report_end: last day covered, inclusive.
        cutover_date: answers from this day on use the order date; earlier ones use the answer date.
        cutoff_days: after the cutover, days from the start of the order month to accept an answer.
        trailing_months: length of the trailing spend window, which ends at the run date.
        journey_markers: substrings of a journey label that identify a store survey.
        placeholder_stores: store references that do not identify a real store.
        mapping_channel: the channel used to filter the reason mapping.
        walk_in_tax_id: the placeholder tax id entered at the point of sale for anonymous customers.
    """

    run_time: datetime = field(default_factory=default_run_time)
    report_start: date = date(2025, 1, 1)
    report_end: date = date(2026, 12, 31)
    cutover_date: date = date(2026, 6, 19)
    cutoff_days: int = 37
    trailing_months: int = 12
    journey_markers: tuple[str, ...] = ("physical", "transactional")
    placeholder_stores: tuple[str, ...] = (
        "delivery",
        "market_research",
        "last_purchase_store",
        "physical",
    )
    mapping_channel: str = "Physical Store"
    walk_in_tax_id: str = "99999999999"

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError(
                "run_time is read on the chain's wall clock, so it must have no zone"
            )
        if self.report_start > self.report_end:
            raise ValueError("report_start must not be after report_end")
        if not self.journey_markers:
            raise ValueError(
                "journey_markers must name at least one kind of store survey"
            )

    @property
    def run_date(self) -> date:
        return self.run_time.date()


# Sentinel default for every query: `query` replaces it with a new `Settings` on each call.
DEFAULT_SETTINGS = Settings()
