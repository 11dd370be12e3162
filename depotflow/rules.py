"""Configurable business rules for generating order forms."""

from collections.abc import Sequence
from dataclasses import dataclass

PRIORITIES = ("A", "B", "C", "D")


@dataclass(frozen=True)
class Rules:
    """Business parameters of a replenishment run.

    Attributes:
        central: Label of the warehouse that supplies all branches.
        share_digits: Decimal places in a warehouse's sales share. A chain with hundreds of
            stores needs more than two, or most shares round to 0.
        small_stock_limit: Central stock up to this many units is offered in full to every branch.
        starter_units: Initial order quantity for a single-unit product with no demand yet.
        dsi_limit: Maximum days sales of inventory (DSI) for a product to count as fast-moving.
        doh_limit: Days on hand (DOH) above which a product counts as aged stock.
        margin_limit: Margin percentage above which a product counts as high-margin.
        target_mix: Target share of a branch's units for priorities A to D.
        capacity_factor: A branch's maximum stock value as a multiple of its minimum.
        surplus_months: Stock beyond this many months of demand is surplus.
    """

    central: str = "4500 - Central Depot"
    share_digits: int = 2
    small_stock_limit: float = 12.0
    starter_units: float = 10.0
    dsi_limit: float = 90.0
    doh_limit: float = 180.0
    margin_limit: float = 54.47
    target_mix: Sequence[float] = (0.2, 0.5, 0.2, 0.1)
    capacity_factor: float = 1.30
    surplus_months: float = 3.0

    def __post_init__(self) -> None:
        if len(self.target_mix) != len(PRIORITIES) or min(self.target_mix) < 0:
            raise ValueError(
                "target_mix needs a share of at least 0 for each priority, A to D"
            )
        if abs(sum(self.target_mix) - 1) > 1e-9:
            raise ValueError("target_mix must add up to 1")
        if self.capacity_factor < 1:
            raise ValueError("capacity_factor must be at least 1")
        if not 0 <= self.share_digits <= 8:
            raise ValueError("share_digits must be between 0 and 8")
