"""Lab billing rules and per-run settings."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from careloom.plans.masters import PRICE_LIBRARY


@dataclass(frozen=True)
class LabRules:
    """Rules for whether the clinic or the lab bills a test. Codes must be normalized (uppercase).

    Attributes:
        denied_test_codes: Test codes that are never posted as procedures.
        direct_billing_labs: Labs that bill all payers directly.
        medicare_billing_labs: Labs that bill Medicare directly and bill the clinic otherwise.
        medicare_class_prefix: The financial class prefix that identifies Medicare plans.
        waived_services: Services that the clinic bills to Medicare even for
            ``medicare_billing_labs``.
        waived_modifier: The modifier that marks any other service as waived.
        price_library: The price library in use.
    """

    denied_test_codes: tuple[str, ...] = ("NG999125",)
    direct_billing_labs: tuple[str, ...] = ("2290",)
    medicare_billing_labs: tuple[str, ...] = ("3270", "3271")
    medicare_class_prefix: str = "MEDICARE"
    waived_services: tuple[str, ...] = ("85610",)
    waived_modifier: str = "QW"
    price_library: str = PRICE_LIBRARY


@dataclass(frozen=True)
class LabSettings:
    """Settings for a billing run.

    Attributes:
        run_time: The timestamp written to new rows. The run uses prices effective on this date.
        day_offset: The service date to bill, as an offset from the run date: -1 is yesterday.
        location_id: The location to bill, or None for all locations.
        dry_run: Whether to write only the audit log.
        logging: Whether to write the audit log. Dry runs always write it.
        rules: The billing rules.
    """

    run_time: datetime
    day_offset: int = 0
    location_id: str | None = None
    dry_run: bool = False
    logging: bool = True
    rules: LabRules = LabRules()

    @property
    def service_date(self) -> date:
        """The service date of the tests to bill."""
        return self.run_time.date() + timedelta(days=self.day_offset)

    @property
    def run_name(self) -> str:
        """A key that uniquely identifies the run time and options, excluding ``rules``."""
        return ",".join(
            f"{name}={value}" for name, value in vars(self).items() if name != "rules"
        )
