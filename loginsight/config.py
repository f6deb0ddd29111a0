"""Settings shared by the batch and streaming jobs.

Defaults are the values the deployed job uses: 15-minute buckets, a 10-second
watermark, 30 days of training history, a warm-up of two points, a 100-tree
forest seeded with 42 and the forecast cutoff of 2024-12-01 00:00 UTC.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Identity-provider prefixes that mark test identities (case-sensitive).
EXCLUDED_PREFIXES = ("UII_", "TENV")

# Forecasts train only on buckets strictly after this instant (UTC).
FORECAST_CUTOFF = "2024-12-01 00:00:00"


@dataclass(frozen=True)
class ForecastConfig:
    """Walk-forward forecast settings; every field has the deployed value."""

    step_seconds: int = 15 * 60
    retention_seconds: int = 30 * 24 * 3600
    min_history: int = 2
    n_trees: int = 100
    seed: int = 42
    model: str = "forest"
    # Steps of a series that one group of a backfill walks: five days of 15 minutes.
    block_steps: int = 480
    features: tuple[str, ...] = field(default=("epoch_s", "hour", "weekday", "is_weekend"))
    scale: bool = True
    clamp: bool = True

    @property
    def step(self) -> str:
        return f"{self.step_seconds} seconds"

    @property
    def max_points(self) -> int:
        return self.retention_seconds // self.step_seconds

    def with_(self, **kw) -> "ForecastConfig":
        return replace(self, **kw)


DEFAULTS = ForecastConfig()

# The development notebook's variant: 5-minute observed buckets, no hour
# feature, no scaling and no clamping.
SPARSE_NOTEBOOK = ForecastConfig(
    step_seconds=5 * 60,
    features=("epoch_s", "weekday", "is_weekend"),
    scale=False,
    clamp=False,
)

WATERMARK_DELAY = "10 seconds"
