"""Configuration for a screening measure run."""

from dataclasses import dataclass
from datetime import date, datetime

DEFAULT_REPORT_TYPE = "fqhc"
MINIMUM_AGE = 12


@dataclass(frozen=True)
class MeasureSettings:
    """Settings for a measure run.

    Attributes:
        period_start: First day of the measure period. Ages are calculated as of this date.
        run_time: Inclusive cutoff for screenings. Results are stored under its date.
        report_year: Report year of the cohort visits. Defaults to the year of ``period_start``.
        report_type: Report type of the cohort visits. Defaults to ``fqhc``.
        screen_floor: Earliest screening date that counts towards compliance. Defaults to
            ``period_start``. The period has no end date, so screenings count up to ``run_time``.
    """

    period_start: date
    run_time: datetime
    report_year: int | None = None
    report_type: str | None = None
    screen_floor: date | None = None

    @property
    def uds_year(self) -> str:
        """The report year in the string format used by the encounter and detail tables."""
        return str(self.report_year or self.period_start.year)

    @property
    def uds_type(self) -> str:
        """The report type, trimmed and lowercased to match the detail table."""
        return (self.report_type or DEFAULT_REPORT_TYPE).strip().lower()

    @property
    def first_screening_day(self) -> date:
        """The earliest eligible date for a patient's index screening."""
        return self.screen_floor or self.period_start
