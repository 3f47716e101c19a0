"""Thresholds, watchlists and weights for the monitoring rules, and model training settings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

# Jurisdictions whose payments trigger an alert. Values in the data must match exactly.
HIGH_RISK_COUNTRIES = (
    "North Korea",
    "Iran",
    "Afghanistan",
    "Syria",
    "Sudan",
    "Yemen",
    "Venezuela",
    "Iraq",
    "Myanmar",
    "Libya",
)

# Default crypto addresses to screen against when no watchlist table is supplied.
HIGH_RISK_ADDRESSES = (
    "1DkqkW9i9szEdSa7ZrM4q2eA6kWE2w2DSm",
    "1HB5XMLmzFVj8ALj6mfBsbifRoD4miY36v",
)

RETENTION_DAYS = 30
REPORTING_THRESHOLD = 1000
# Maximum input size per micro-batch. Determines which transfers the crypto rules evaluate together.
BATCH_MEGABYTES = 16_384


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        if getattr(settings, name) <= 0:
            raise ValueError(f"{name} must be positive, got {getattr(settings, name)}")


@dataclass(frozen=True)
class BankRules:
    """Rule configuration for flagging suspicious bank transactions.

    Attributes:
        high_risk_countries: countries that trigger High-Risk Country, matched exactly.
        round_multiple: amounts that are a multiple of this trigger Round Amount.
        round_counts_cents: if true, an amount with cents, such as 1000.75, is not round.
        rapid_gap_seconds: a shorter gap since the account's previous transaction triggers
            Rapid Succession.
        daily_limit: exceeding this many transactions per account per day triggers High Frequency.
        large_amount: the threshold above which an amount is large.
        alert_large_amounts: whether to enable Large Amount in addition to the five default rules.
        custom_rules: additional rules, mapping alert type to a row-level SQL predicate.
    """

    high_risk_countries: Sequence[str] = HIGH_RISK_COUNTRIES
    round_multiple: int = 1000
    round_counts_cents: bool = False
    rapid_gap_seconds: int = 60
    daily_limit: int = 10
    large_amount: Decimal | int = 10_000
    alert_large_amounts: bool = False
    custom_rules: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_positive(self, "round_multiple", "rapid_gap_seconds", "daily_limit")


@dataclass(frozen=True)
class CryptoRules:
    """Rule thresholds and risk score weights for crypto transfers.

    Attributes:
        large_value_usd: the threshold above which a transfer is large.
        rapid_gap_seconds: a shorter gap since the sender's previous transfer is flagged as rapid.
        cluster_size_limit: a connected component with more addresses than this is a cluster.
        large_weight: risk points for a large transfer.
        listed_weight: risk points for a watchlisted sender or receiver.
        cluster_weight: risk points for a transfer inside a cluster.
        max_score: the cap on the total risk score.
        high_risk_from: the minimum score for the High Risk tier.
    """

    large_value_usd: Decimal | int = 10_000
    rapid_gap_seconds: int = 600
    cluster_size_limit: int = 5
    large_weight: int = 30
    listed_weight: int = 50
    cluster_weight: int = 20
    max_score: int = 100
    high_risk_from: int = 70

    def __post_init__(self) -> None:
        _require_positive(self, "rapid_gap_seconds", "cluster_size_limit", "max_score")


@dataclass(frozen=True)
class SplitSettings:
    """Settings for splitting labelled data into a test set and training folds."""

    test_share: float = 0.2
    folds: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        _require_positive(self, "folds")
        if not 0 <= self.test_share < 1:
            raise ValueError(
                f"test_share must be at least 0 and below 1, got {self.test_share}"
            )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``features_per_split`` is an MLlib feature subset strategy."""

    trees: int = 100
    depth: int = 8
    min_leaf_rows: int = 1
    features_per_split: str = "sqrt"
    bins: int = 32

    def __post_init__(self) -> None:
        _require_positive(self, "trees", "depth", "min_leaf_rows", "bins")


@dataclass(frozen=True)
class Schedule:
    """Streaming trigger: run micro-batches at a fixed interval, or back to back until caught up."""

    interval_seconds: int = 300
    until_caught_up: bool = False

    def __post_init__(self) -> None:
        _require_positive(self, "interval_seconds")
