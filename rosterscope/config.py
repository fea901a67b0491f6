"""Scoring parameters and role rules.

A ``ScoringConfig`` is frozen and turned into literals when a plan is built, so the
whole scoring chain stays inside Spark expressions.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

# Scope columns: one value of these identifies one league's season.
SCOPE = ("league_id", "season")

# Role codes used by the sheets: keeper, defender, midfielder, forward.
ROLES = ("Por", "Dif", "Cen", "Att")

# Bonus coefficients per role, applied to the season counts in this order:
# goals, assists, pens_saved, pens_taken, yellows, reds.  ``None`` means the role has
# no term for that count (a keeper's penalties taken never count).  Any other role
# code, and a missing role, uses the forward's coefficients.
BONUS_COUNTS = ("goals", "assists", "pens_saved", "pens_taken", "yellows", "reds")
BONUS_COEFFICIENTS = {
    "Por": (10.0, 3.0, 8.0, None, -1.0, -6.0),
    "Dif": (5.0, 3.0, 1.0, 0.5, -1.5, -4.0),
    "Cen": (4.0, 3.0, 3.0, 2.0, -1.5, -3.0),
    "Att": (2.5, 2.5, 4.0, 2.0, -2.0, -3.0),
}
FALLBACK_BONUS_ROLE = "Att"

# Role scales of the classic mode, and the scale of any other role code.
DEFAULT_SCALES = {"Por": 600, "Dif": 700, "Cen": 800, "Att": 900}
OTHER_ROLE_SCALE = 750

# Matches in a season; appearances at or above it give full continuity.
SEASON_MATCHES = 25

# Percentile mode: floor and span of the score, and the score of a lone player.
PERCENTILE_FLOOR = 250.0
PERCENTILE_SPAN = 750.0
SINGLETON_SCORE = 625.0

# Trade fairness: default threshold in percent, and the most slots per side.
DEFAULT_MAX_GAP_PCT = 10.0
MAX_SLOTS_PER_SIDE = 7

# Comparability of role score ranges: deviation below this share of the mean.
COMPARABILITY_TOLERANCE = 0.2

# Report sizes.
LEADERBOARD_SIZE = 100
UNDERVALUED_SIZE = 20

# Weight-sum warning tolerance.
WEIGHT_SUM_TOLERANCE = 1e-9

MODES = ("classic", "percentile")


@dataclass(frozen=True)
class ScoringConfig:
    """Weights, scales and mode for one scoring run.

    The five weights apply, in this order, to the percentile ranks of market value,
    rating, quotation and appearances, and to the role-normalised bonus.  They are
    never rescaled, even when they do not sum to 1.
    """

    mode: str = "classic"
    w_value: float = 0.30
    w_avg: float = 0.25
    w_quote: float = 0.20
    w_apps: float = 0.15
    w_bonus: float = 0.10
    scales: dict = field(default_factory=lambda: dict(DEFAULT_SCALES))
    other_scale: int = OTHER_ROLE_SCALE
    max_gap_pct: float = DEFAULT_MAX_GAP_PCT

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")

    @property
    def weights(self) -> tuple:
        return (self.w_value, self.w_avg, self.w_quote, self.w_apps, self.w_bonus)

    @property
    def weight_sum(self) -> float:
        return self.w_value + self.w_avg + self.w_quote + self.w_apps + self.w_bonus

    def check_weights(self) -> bool:
        """Warn when the weights do not sum to 1; return True if they do."""
        ok = abs(self.weight_sum - 1.0) <= WEIGHT_SUM_TOLERANCE
        if not ok:
            warnings.warn(
                f"scoring weights sum to {self.weight_sum:.2f}, not 1.0; they are used as given",
                stacklevel=2,
            )
        return ok

    def __hash__(self):
        return hash((self.mode, self.weights, tuple(sorted(self.scales.items())),
                     self.other_scale, self.max_gap_pct))


DEFAULT_CONFIG = ScoringConfig()
PERCENTILE_CONFIG = ScoringConfig(mode="percentile")
