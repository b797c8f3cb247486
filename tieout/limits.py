"""Thresholds for the three controls. A value equal to a limit does not exceed it."""

from dataclasses import dataclass
from decimal import Decimal


def _validate_ascending(limits: object, *field_names: str) -> None:
    values = [getattr(limits, name) for name in field_names]
    if values[0] <= 0 or values != sorted(values):
        details = ", ".join(
            f"{name}={value}" for name, value in zip(field_names, values)
        )
        raise ValueError(f"limits must be positive and must not fall: {details}")


@dataclass(frozen=True)
class PriceLimits:
    """Percentage thresholds for price differences between feeds and moves from the prior close."""

    medium_pct: Decimal = Decimal(1)
    high_pct: Decimal = Decimal(5)
    critical_pct: Decimal = Decimal(10)
    large_move_pct: Decimal = Decimal(5)
    critical_move_pct: Decimal = Decimal(10)

    def __post_init__(self) -> None:
        _validate_ascending(self, "medium_pct", "high_pct", "critical_pct")
        _validate_ascending(self, "large_move_pct", "critical_move_pct")


@dataclass(frozen=True)
class LedgerLimits:
    """Amount thresholds for break severity, and aging thresholds in days for escalation."""

    tolerance: Decimal = Decimal("0.01")
    critical_amount: Decimal = Decimal(10000)
    aging_days: int = 2
    aged_days: int = 5

    def __post_init__(self) -> None:
        _validate_ascending(self, "tolerance", "critical_amount")
        _validate_ascending(self, "aging_days", "aged_days")


@dataclass(frozen=True)
class BudgetLimits:
    """Percentage thresholds for classifying budget variances and flagging overruns."""

    notable_pct: Decimal = Decimal(5)
    overrun_pct: Decimal = Decimal(10)
    material_pct: Decimal = Decimal(15)

    def __post_init__(self) -> None:
        _validate_ascending(self, "notable_pct", "material_pct")
        _validate_ascending(self, "overrun_pct")


@dataclass(frozen=True)
class Limits:
    """Combined thresholds for the price, ledger and budget controls."""

    prices: PriceLimits = PriceLimits()
    ledger: LedgerLimits = LedgerLimits()
    budget: BudgetLimits = BudgetLimits()
