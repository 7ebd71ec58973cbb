"""Parameters of the retention analyses, declared once and passed explicitly."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RetentionParams:
    """All tunable numbers of the analyses.

    churn_days      horizon after a snapshot in which a purchase means "stayed"
    active_days     a customer is active when the last purchase is at most this old
    lookback_days   length of the feature window before a snapshot
    recent_days     length of the "recent behaviour" sub-window of the features
    step_days       distance between consecutive training snapshots
    n_train_snapshots  number of stacked training snapshots for the final model
    top_k           size of the contact list
    home_country    country flagged by the ``is_uk`` feature
    seed            seed of every random choice (split, forests, k-means)
    """

    churn_days: int = 90
    active_days: int = 180
    lookback_days: int = 270
    recent_days: int = 90
    step_days: int = 91
    n_train_snapshots: int = 4
    top_k: int = 500
    home_country: str = "United Kingdom"
    seed: int = 42
    # churn-definition study
    grid_horizons: tuple[int, ...] = (30, 60, 90, 120, 180)
    grid_snapshots: int = 16
    grid_min_horizon: int = 60
    return_horizons: tuple[int, ...] = (30, 60, 90, 120, 180, 270)
    gap_probs: tuple[float, ...] = (0.5, 0.75, 0.8, 0.9, 0.95)
    gap_cap: int = 400
    gap_bins: int = 60
    # cohorts
    max_cohort_months: int = 12
    # RFM and clustering
    rfm_quarters: int = 7
    kmeans_k: int = 4
    kmeans_ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)
    kmeans_restarts: int = 10
    # models
    test_share: float = 0.3
    rf_trees: int = 300
    rf_depth: int = 8
    rf_min_leaf: int = 10
    rf_bins: int = 128  # split candidates per feature
    lr_inverse_strength: float = 1.0
    lr_max_iter: int = 2000
    psi_bins: int = 10
    capture_ks: tuple[int, ...] = tuple(range(50, 1501, 50))
    sensitivity_horizons: tuple[int, ...] = (60, 90, 120)
    # illustrative ROI of the contact list
    cost_per_customer: float = 10.0
    save_rate: float = 0.15
    gross_margin: float = 0.30
    # late feed rows
    late_after_days: int = 3

    def with_horizon(self, horizon: int) -> "RetentionParams":
        """The same parameters with another churn horizon."""
        return replace(self, churn_days=horizon)


DEFAULT = RetentionParams()

# Features of the churn models, in model order.
FEATURES: tuple[str, ...] = (
    "recency", "frequency", "monetary", "aov", "n_products", "tenure",
    "avg_gap", "recency_ratio", "freq_90", "monetary_90", "freq_share_90", "is_uk",
)

# The six rule-based RFM segments in report order.
SEGMENTS: tuple[str, ...] = (
    "Champions", "Loyal", "Potential Loyalist", "Need Attention", "At Risk", "Hibernating",
)
