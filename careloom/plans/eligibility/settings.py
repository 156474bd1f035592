"""Settings for the assistance programme's eligibility rules and the outreach report's scope."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class IncomeSchedule:
    """Annual household income limits by household size.

    Attributes:
        limits: Income limits ordered by household size, starting at one.
        per_extra_member: Per-member increment used to extrapolate the last limit to other sizes.
    """

    limits: tuple[int, ...]
    per_extra_member: int

    def __post_init__(self) -> None:
        if not self.limits:
            raise ValueError("an income schedule needs at least one limit")


# The 2016 federal poverty guidelines, in dollars, for households of one to eight.
POVERTY_GUIDELINES = IncomeSchedule(
    limits=(11880, 16020, 20160, 24300, 28440, 32580, 36730, 40890),
    per_extra_member=4160,
)


@dataclass(frozen=True)
class EligibilitySettings:
    """Settings for an outreach report.

    Attributes:
        first_day: Start of the appointment date range, inclusive.
        last_day: End of the appointment date range, inclusive.
        run_day: As-of date for evaluating age, income and diagnosis recency.
        schedule: Income limits by household size.
        diagnosis_months: Lookback window for qualifying diagnoses, in months.
        diagnosis_value_set: Value set of qualifying diagnosis codes.
        department: Department whose services can establish a qualifying diagnosis.
        minimum_age: Minimum eligible age.
        location_id: Location to report on, or None for all locations.
        excluded_subgroup: Location subgroup excluded from the programme.
        location_prefix: Text removed from location names in the report.
    """

    first_day: date
    last_day: date
    run_day: date
    schedule: IncomeSchedule = POVERTY_GUIDELINES
    diagnosis_months: int = 8
    diagnosis_value_set: str = "SAFETY_NET"
    department: str = "BH"
    minimum_age: int = 19
    location_id: str | None = None
    excluded_subgroup: str = "SCHOOL"
    location_prefix: str = "Clinic "

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the appointment range ends before it starts on {self.first_day}"
            )
