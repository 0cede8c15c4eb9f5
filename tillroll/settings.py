"""Business rules for the sales pipeline. The defaults produce the standard beauty product report."""

from __future__ import annotations

from dataclasses import dataclass

from tillroll.functions.labels import RuleSet, at_least, at_most, below, missing, one_of

# English names of the beauty product categories.
BEAUTY_CATEGORIES = (
    "health_beauty",
    "perfumery",
    "fashion_cosmetics",
    "fashion_bags_accessories",
    "diapers_and_hygiene",
)

# Southern-hemisphere seasons, by calendar month.
SEASONS = RuleSet(
    (
        (one_of(12, 1, 2), "Summer"),
        (one_of(3, 4, 5), "Fall"),
        (one_of(6, 7, 8), "Winter"),
        (one_of(9, 10, 11), "Spring"),
    ),
    default=None,
)

# Vietnamese retail seasons, by calendar month. They are not calendar quarters.
RETAIL_SEASONS = RuleSet(
    (
        (one_of(12, 1, 2), "Q1-TetSeason"),
        (one_of(3, 4, 5), "Q2-SummerPrep"),
        (one_of(6, 7, 8), "Q3-MidYear"),
        (one_of(9, 10, 11), "Q4-YearEnd"),
    ),
    default=None,
)

# Buckets by unit price in dollars. Zero and negative prices have no segment.
PRICE_SEGMENTS = RuleSet(
    (
        (missing, None),
        (at_most(0), None),
        (at_most(50), "Budget"),
        (at_most(150), "Mid-range"),
        (at_most(500), "Premium"),
    ),
    default="Luxury",
)

# Buckets by days from purchase to delivery.
DELIVERY_SPEEDS = RuleSet(
    (
        (missing, "Unknown"),
        (at_most(7), "Fast"),
        (at_most(14), "Normal"),
        (at_most(21), "Slow"),
    ),
    default="Very Slow",
)

# Buckets by review score.
SATISFACTION_LEVELS = RuleSet(
    (
        (missing, "No Review"),
        (at_least(4.5), "Excellent"),
        (at_least(4), "Good"),
        (at_least(3), "Average"),
    ),
    default="Poor",
)

# Buckets by weight in grams.
PRODUCT_SIZES = RuleSet(
    ((missing, "Unknown"), (below(100), "Mini"), (below(500), "Regular")),
    default="Large",
)

# Buckets by number of installments. Zero installments count as short-term.
INSTALLMENT_TERMS = RuleSet(
    (
        (missing, "Cash/Single"),
        (one_of(1), "Cash/Single"),
        (at_most(3), "Short-term"),
        (at_most(6), "Medium-term"),
    ),
    default="Long-term",
)


class SettingsError(ValueError):
    """Raised when a setting has an invalid value."""


@dataclass(frozen=True)
class SalesSettings:
    """Filtering, cleaning and labeling settings for a pipeline run.

    Attributes:
        categories: English category names to keep, matched exactly. None keeps every product that
            has a category.
        status: The order status that counts as a sale.
        critical_columns: Rows with a missing value in any of these columns are dropped.
        price_quantiles: Prices outside these two quantiles are dropped as outliers.
        quantile_error: Relative rank error for approximate price quantiles, or None for exact ones.
        default_payment_type: Used when none of an order's payments has a payment type.
        exchange_rate: VND per dollar.
    """

    categories: tuple[str, ...] | None = BEAUTY_CATEGORIES
    status: str = "delivered"
    critical_columns: tuple[str, ...] = (
        "customer_id",
        "price",
        "order_purchase_timestamp",
    )
    price_quantiles: tuple[float, float] = (0.01, 0.99)
    quantile_error: float | None = None
    default_payment_type: str = "credit_card"
    exchange_rate: float = 23_000.0
    seasons: RuleSet = SEASONS
    retail_seasons: RuleSet = RETAIL_SEASONS
    price_segments: RuleSet = PRICE_SEGMENTS
    delivery_speeds: RuleSet = DELIVERY_SPEEDS
    satisfaction_levels: RuleSet = SATISFACTION_LEVELS
    product_sizes: RuleSet = PRODUCT_SIZES
    installment_terms: RuleSet = INSTALLMENT_TERMS

    def __post_init__(self) -> None:
        lower, upper = self.price_quantiles
        if not 0 <= lower <= upper <= 1:
            raise SettingsError(
                f"price_quantiles must rise within 0 to 1, got {lower}, {upper}"
            )
        if self.quantile_error is not None and not 0 < self.quantile_error < 1:
            raise SettingsError(
                f"quantile_error must lie within 0 to 1, got {self.quantile_error}"
            )


DEFAULT_SETTINGS = SalesSettings()
