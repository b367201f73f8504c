"""Business rules for evacuation plans."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_RISE = 10
MAX_STEPS = 1000


@dataclass(frozen=True)
class PlanRules:
    """Settings for place selection, maximum travel distance and evacuee allocation."""

    # Values of the place tag to evacuate. Published plans were generated with the misspelt
    # "halmet", so it remains the default and real hamlets are excluded.
    place_kinds: tuple[str, ...] = ("city", "town", "village", "halmet")
    # Maximum distance to a refuge, in grid steps.
    max_steps: int = MAX_STEPS
    # Fraction of people evacuated by sea when a harbour is no further away than the city.
    harbour_share: float = 0.25
    harbour_destination: str = "Waterworld"
    # Whether an unnamed city in the neighbourhood triggers the wider fallback search.
    unnamed_city_widens_search: bool = True
    # Whether harbour_share also applies to places with no harbour in their neighbourhood.
    missing_harbour_is_near: bool = True
    # Whether to merge places with the same name and drop unnamed places.
    merge_namesakes: bool = True

    def __post_init__(self) -> None:
        if not self.place_kinds:
            raise ValueError("place_kinds must name at least one kind of place")
        if self.max_steps < 1:
            raise ValueError(f"max_steps must be positive, not {self.max_steps}")
        if not 0 <= self.harbour_share <= 1:
            raise ValueError(
                f"harbour_share must lie between 0 and 1, not {self.harbour_share}"
            )


STANDARD_RULES = PlanRules()
INTENDED_RULES = PlanRules(
    place_kinds=("city", "town", "village", "hamlet"),
    unnamed_city_widens_search=False,
    missing_harbour_is_near=False,
    merge_namesakes=False,
)
