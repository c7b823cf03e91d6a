"""Planning constants.

The values below are the business rules of the planner: the service hours and
stay rate of each planning profile, the spend per head that turns sales into
dishes and guests, the staffing ratios and the shift pattern. They are held in
frozen dataclasses so a caller can plan with other values without touching the
operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

MONTHLY = "monthly"
WEEKLY = "weekly"
CAFE = "cafe"
STANDARD = "standard"
WAITERS = "waiters"
COOKS = "cooks"
ROLES = (WAITERS, COOKS)


@dataclass(frozen=True)
class Profile:
    """Service window and stay rate of one planning profile on one horizon."""

    horizon: str
    profile: str
    open_from: int
    open_to: int
    stay_rate: Decimal
    shift_ids: tuple[str, ...]
    # Per-shift last hour overrides, for shifts stretched to the end of service.
    extended: tuple[tuple[str, int], ...] = ()


@dataclass(frozen=True)
class ShiftPattern:
    """Generated shifts: shift n starts at first_start + n and lasts
    long_hours when n < long_shifts, otherwise short_hours."""

    count: int = 9
    first_start: int = 7
    long_shifts: int = 4
    long_hours: int = 8
    short_hours: int = 7

    def shifts(self) -> list[tuple[str, int, int]]:
        """(shift_id, first_hour, last_hour) with both hours included."""
        out = []
        for n in range(self.count):
            length = self.long_hours if n < self.long_shifts else self.short_hours
            start = self.first_start + n
            out.append((f"h{n}", start, start + length - 1))
        return out


# Service hours (both ends included), stay rate and shifts of each profile.
DEFAULT_PROFILES = (
    Profile(MONTHLY, STANDARD, 7, 21, Decimal("0.84"),
            ("h0", "h1", "h2", "h3", "h4", "h5", "h6", "h7", "h8")),
    Profile(MONTHLY, CAFE, 9, 21, Decimal("0.74"),
            ("h2", "h3", "h4", "h5", "h6", "h7", "h8")),
    Profile(WEEKLY, STANDARD, 8, 20, Decimal("0.84"),
            ("h1", "h2", "h3", "h4", "h5", "h6", "h7")),
    Profile(WEEKLY, CAFE, 10, 18, Decimal("0.74"), ("h3", "h4"), extended=(("h3", 18),)),
)


@dataclass(frozen=True)
class PlanParams:
    """Every tunable number of the staffing model, with the planner's defaults."""

    # Tips that mark a check at a table as takeaway.
    takeaway_tips: tuple[Decimal, ...] = (Decimal("0"), Decimal("7.75"))
    # Spend per dish or guest: before noon_hour, and from it on.
    morning_spend: int = 85
    day_spend: int = 130
    noon_hour: int = 12
    # One waiter per this many people present, at least one waiter.
    guests_per_waiter: int = 15
    # Kitchen curve: cooks = round((dishes / cook_scale) ** (1 / cook_exponent)).
    cook_scale: float = 4.0
    cook_exponent: float = 1.7
    # Service percentile of hourly need, and the decimals kept before the ceiling.
    quantile: float = 0.95
    quantile_digits: int = 9
    # Relative accuracy of approximate percentiles (percentile_approx accuracy).
    approx_accuracy: int = 10000
    # Baseline year of the monthly and the weekly average waiter need.
    monthly_baseline_year: int = 2019
    weekly_baseline_year: int = 2020
    # Last hour of the monthly baseline window.
    monthly_baseline_to: int = 22
    # Default planned week.
    plan_year: int = 2020
    plan_week: int = 36
    growth: Decimal = Decimal("1")
    # Reports: weeks per month and the thousands scale of trend charts.
    weeks_per_month: float = 4.33
    sales_scale: float = 1000.0
    report_year: int = 2019
    cook_name_pattern: str = "Norte"
    profiles: tuple[Profile, ...] = DEFAULT_PROFILES
    pattern: ShiftPattern = field(default_factory=ShiftPattern)

    def profile(self, horizon: str, name: str) -> Profile:
        for p in self.profiles:
            if p.horizon == horizon and p.profile == name:
                return p
        raise KeyError((horizon, name))

    def shift_hours(self, horizon: str, name: str) -> list[tuple[str, int, int]]:
        """Shifts of a profile cut to its service hours: (shift_id, first, last)."""
        p = self.profile(horizon, name)
        gen = {sid: (a, b) for sid, a, b in self.pattern.shifts()}
        ext = dict(p.extended)
        out = []
        for sid in p.shift_ids:
            a, b = gen[sid]
            b = ext.get(sid, b)
            a, b = max(a, p.open_from), min(b, p.open_to)
            out.append((sid, a, b))
        return out


DEFAULT = PlanParams()
