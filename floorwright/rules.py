"""Business rules for deriving floors from price percentiles."""

from dataclasses import dataclass

IMPRESSIONS_PER_CPM = 1000.0

DEFAULT_PLATFORM = "android"
DEFAULT_AD_TYPE = "reward"


@dataclass(frozen=True)
class FloorRules:
    """Rules for price capping and ad unit eligibility.

    Attributes:
        cap: The highest CPM that is used unchanged.
        cap_setback: A CPM above the cap becomes ``cap - cap_setback``. This is not a clamp: 450 stays, 600 becomes 400.
        name_token: Only units whose name contains this token (case-insensitive) are managed.
        excluded_suffix: The name suffix of an app's catch-all unit, which never gets a floor.
    """

    cap: float = 500.0
    cap_setback: float = 100.0
    name_token: str = "pilot"
    excluded_suffix: str = "_1"


DEFAULT_RULES = FloorRules()
