"""Run parameters.

Every constant of the job lives here, so that no operator reads the clock or
hard-codes a business value. ``RunConfig`` describes one run (its date and
scope); ``RuleSet`` picks the rule variant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Commercial segment of a shop, keyed by the potential code of the visit plan.
SEGMENT_BY_POTENTIAL = {
    "S1": "BLINDAR",
    "S2": "DESARROLLAR",
    "S4": "MANTENER",
    "S5": "OPTIMIZAR",
}

# Most categories suggested to a shop of each segment; any other segment gets 5.
CAP_BY_SEGMENT = {
    "BLINDAR": 1,
    "MANTENER": 2,
    "DESARROLLAR": 3,
    "OPTIMIZAR": 4,
}

# Brand spellings folded to one name.
BRAND_ALIASES = {"AQUANOVA": "AQUA NOVA"}

# Minimum days since the last visit for each cadence code; F1 is always due.
CADENCE_MIN_DAYS = {"F1": None, "F2": 13, "F3": 20, "F4": 27}

# Routes of the pilot, the default route list when scoping sales.
PILOT_ROUTES = (1001, 1002, 1003, 1004)


@dataclass(frozen=True)
class RunConfig:
    """One run of the daily job: the run date ``D`` and the scope.

    Orders are dated ``D + 1``. ``routes`` of ``None`` means every route.
    """

    run_date: dt.date
    # Batch of the sales feed to read; ``None`` reads the run date's own batch. A
    # backfill of an earlier date reads a later snapshot, limited to sales known then.
    snapshot_date: dt.date | None = None
    country: str = "MX"
    company: int = 30
    channel: int = 2
    routes: tuple[int, ...] | None = None
    default_segment: str = "OPTIMIZAR"
    segment_by_potential: dict = field(default_factory=lambda: dict(SEGMENT_BY_POTENTIAL))
    cap_by_segment: dict = field(default_factory=lambda: dict(CAP_BY_SEGMENT))
    default_cap: int = 5
    brand_aliases: dict = field(default_factory=lambda: dict(BRAND_ALIASES))
    cadence_min_days: dict = field(default_factory=lambda: dict(CADENCE_MIN_DAYS))
    missing_visit_days: int = 7
    min_skus_per_group: int = 10
    pooled_group: str = "pooled"
    trend_days: int = 30
    stock_days: int = 12
    min_cover_days: int = 3
    repurchase_days: int = 14
    history_publications: int = 14
    new_client_days: int = 365
    top_categories: int = 5
    default_weight: int = 5
    min_file_bytes: int = 1024
    als_rank: int = 10
    als_iterations: int = 5
    als_reg: float = 0.1
    als_alpha: float = 1.0
    seed: int = 42
    kmeans_k: int = 5
    # Customers of one group that a task of the model solves together.
    model_slice_customers: int = 1_000
    # Customers of one route per slice of the popularity pairing (customer x route SKU).
    popularity_slice_customers: int = 20_000

    @property
    def order_date(self) -> dt.date:
        return self.run_date + dt.timedelta(days=1)

    @property
    def batch_date(self) -> dt.date:
        return self.snapshot_date or self.run_date

    @property
    def period(self) -> str:
        """The run's month as ``yyyyMM``, the period key of the stock-out facts."""
        return self.run_date.strftime("%Y%m")

    def days_before(self, n: int) -> dt.date:
        return self.run_date - dt.timedelta(days=n)


@dataclass(frozen=True)
class RuleSet:
    """Which rules the daily job applies, and how.

    The default is the production rule set. ``deploy`` and ``three_step`` are the
    rule sets of the two other ways the job has been run.
    """

    ranking: str = "als"  # "als", "als_raw" or "popularity"
    route_recent_days: int = 14
    use_stock_rule: bool = True
    stock_demand: str = "daily"  # "daily" or "line"
    use_allowlist: bool = True
    use_denylist: bool = False
    segment_source: str = "potential"  # "potential", "file" or "demoted"
    # Write the category weights and the ranked candidates, and continue from these tables.
    write_steps: bool = False

    @classmethod
    def production(cls, ranking: str = "als") -> "RuleSet":
        return cls(ranking=ranking)

    @classmethod
    def deploy(cls, ranking: str = "popularity") -> "RuleSet":
        return cls(ranking=ranking, route_recent_days=30, use_stock_rule=False, segment_source="file")

    @classmethod
    def three_step(cls, ranking: str = "popularity") -> "RuleSet":
        return cls(ranking=ranking, stock_demand="line", use_allowlist=False, write_steps=True)

    @classmethod
    def raw_frequency(cls) -> "RuleSet":
        return cls(ranking="als_raw", segment_source="demoted")
