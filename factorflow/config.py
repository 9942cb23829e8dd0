"""Model and training parameters."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ModelConfig:
    """Parameters of the factor model and its SGD trainer.

    ``step_size`` is used doubled in the update, as in
    ``u' = u - 2 * step_size * (e * v + user_reg * u)``.
    ``num_blocks`` (B) fixes the stratification of the rating matrix; the
    trained result is defined as sequential SGD in the order
    (stratum, user_id, item_id), so it depends on B but never on the
    partitioning or the cluster size. ``ranges`` cuts each block further
    into ranges of user and item ids that train in waves, without a change of
    the result; None chooses their number by the size of the data.
    """

    rank: int = 8
    step_size: float = 0.01
    user_reg: float = 1e-4
    item_reg: float = 1e-4
    seed: int = 42
    num_blocks: int = 4
    ranges: int | None = None
    min_abs_rating: float = 1.0
    min_rating: float = 1.0
    max_rating: float = 5.0

    @property
    def learn_rate(self) -> float:
        """The factor applied to each gradient: twice the step size."""
        return 2.0 * self.step_size

    def with_(self, **changes) -> "ModelConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ModelConfig()
