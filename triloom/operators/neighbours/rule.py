"""Options and input/output contract for nearest-neighbour searches.

Every search takes *queries* with a unique ``query_id``, a ``k`` of at least 1 and ``features``, and
*points* with a unique ``point_id`` and ``features``. Features are non-empty arrays of finite doubles, and
only vectors of equal length are compared. The result has one row per query and neighbour: the columns of
both inputs except ``features`` and ``fold``, plus ``distance`` and the 1-based rank ``place``.

The distance is the squared Euclidean distance, summed in index order. No square root is taken.
"""

from dataclasses import dataclass
from typing import Literal

# Input columns that are omitted from the result, as are all columns that start with an underscore.
_INPUT_ONLY_COLUMNS = ("features", "fold")


@dataclass(frozen=True)
class Rule:
    """Options for a nearest-neighbour search.

    Attributes:
        ties: ``collapse`` returns each query's k smallest *distinct* distances, each represented by the
            highest ``point_id`` at that distance. ``rows`` returns the first k points ordered by distance
            and then ``point_id``.
        exclude: ``self`` excludes the point with the same id as the query. ``fold`` excludes all points
            with the same ``fold`` value as the query.
        scale: Positive divisors of the squared differences, one per feature.
        reach: Values below 1 make the search approximate by pruning regions beyond this fraction of a
            query's current k-th distance. Every query still gets k neighbours, with exact distances.
    """

    ties: Literal["collapse", "rows"] = "collapse"
    exclude: Literal["self", "fold"] | None = None
    scale: tuple[float, ...] | None = None
    reach: float = 1.0

    def __post_init__(self):
        if self.ties not in ("collapse", "rows") or self.exclude not in (
            None,
            "self",
            "fold",
        ):
            raise ValueError(f"Unknown kind of search: {self}")
        if not 0 < self.reach <= 1 or not all(
            divisor > 0 for divisor in self.scale or ()
        ):
            raise ValueError(f"reach must lie in (0, 1] and scale be positive: {self}")


def passthrough_columns(columns: list[str]) -> list[str]:
    """Return the query or point columns that are included in the search result."""
    return [
        name
        for name in columns
        if name not in _INPUT_ONLY_COLUMNS and not name.startswith("_")
    ]
