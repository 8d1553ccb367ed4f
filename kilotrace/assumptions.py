"""Lookup tables and constants used in all emission calculations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Emission category of each mode code used in the diary.
MODE_CATEGORIES = {
    "BIKE": "Zero emission",
    "BUS": "Coach",
    "ELECT_BIKE": "Zero emission",
    "ELECT_SCOOTER": "Zero emission",
    "LIGHT_COMM_VEHICLE": "Car",
    "ON_DEMAND": "Minibus",
    "PLANE": "Plane contrail",
    "PRIV_CAR_DRIVER": "Car",
    "PRIV_CAR_PASSENGER": "Car",
    "SUBWAY": "Train",
    "TAXI": "Car",
    "TRAIN": "Train",
    "TRAIN_EXPRESS": "Train",
    "TRAMWAY": "Coach",
    "TWO_WHEELER": "Motorcycle",
    "WALKING": "Zero emission",
}

# Grams of CO2 per kilometre for each category.
EMISSION_FACTORS = {
    "Car": 194.0,
    "Coach": 127.0,
    "Minibus": 715.0,
    "Motorcycle": 118.0,
    "Plane contrail": 285.0,
    "Train": 61.0,
    "Zero emission": 0.0,
}


@dataclass(frozen=True)
class Assumptions:
    """Study parameters: the mode-to-category mapping, emission factors and diary length in days."""

    mode_categories: Mapping[str, str] = field(default_factory=MODE_CATEGORIES.copy)
    emission_factors: Mapping[str, float] = field(default_factory=EMISSION_FACTORS.copy)
    diary_days: int = 7

    @property
    def categories(self) -> list[str]:
        return sorted(set(self.mode_categories.values()))
