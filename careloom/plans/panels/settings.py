"""Panel transfer settings: patient selection criteria and target provider."""

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class TransferSettings:
    """Settings for a panel transfer.

    Attributes:
        run_time: Timestamp recorded on modified rows. Old rows end and new rows start on this date.
        old_provider_id: Provider to transfer patients from, or None for all providers.
        new_provider_id: Target provider, or None to use each patient's last-seen provider.
        location_id: If set, exclude patients last seen at another location.
        percent: Percentage of open assignments to sample. Sampling happens before the last-visit
            filters, so fewer may be transferred.
        stop_date: If set, exclude patients last seen on or before this date.
        keep_unassigned: Whether a patient who would be left without a provider keeps the old one.
        run_id: Distinguishes this run from an earlier one with the same settings on the same day.
    """

    run_time: datetime
    old_provider_id: str | None = None
    new_provider_id: str | None = None
    location_id: str | None = None
    percent: float = 100
    stop_date: date | None = None
    keep_unassigned: bool = False
    run_id: str | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"percent must be from 0 to 100, not {self.percent}")

    @property
    def run_name(self) -> str:
        """Idempotency key built from the run date and all other settings."""
        values = vars(self) | {
            "run_time": self.run_time.date(),
            "percent": float(self.percent),
        }
        return ",".join(f"{name}={value}" for name, value in values.items())
