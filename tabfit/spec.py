"""The model specification: which columns feed the fit and how rows are split.

Every operator takes column names and thresholds from a ``ModelSpec``; ``CATALOGUE``
is the preset for the meteorite catalogue (log mass on year and place).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelSpec:
    features: tuple[str, ...] = ("year", "reclat", "reclong")
    target: str = "mass"
    label: str = "log_mass"
    year_col: str = "year"
    # Rows are kept only when the year is strictly above this value.
    min_year_exclusive: int = 1900
    # Columns whose text, joined by ':', identifies a row for the split.
    key: tuple[str, ...] = ("upload_id", "line_no")
    seed: int = 42
    # Split: md5 bucket in [0, buckets); buckets at or above train_buckets are test rows.
    buckets: int = 10000
    train_buckets: int = 8000
    clip_floor: float = 0.0

    @property
    def model_columns(self) -> tuple[str, ...]:
        """Columns that must be present (non-null, not NaN) for a row to be clean."""
        return (*self.features, self.target)


CATALOGUE = ModelSpec()
