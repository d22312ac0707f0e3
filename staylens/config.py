"""Market parameters that the analyses share."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class MarketConfig:
    """Fixed facts about one scrape of one market.

    ``snapshot_date`` is the day the scrape was taken; every "days since"
    figure counts to it, never to the wall clock, so reruns are repeatable.
    The bounding box is the plausible extent of the city; the centre is the
    reference point for distances.
    """

    snapshot_date: _dt.date = _dt.date(2025, 9, 21)
    lat_min: float = 55.80
    lat_max: float = 56.05
    lon_min: float = -3.35
    lon_max: float = -2.95
    centre_lat: float = 55.9486
    centre_lon: float = -3.1999
    earth_radius_km: float = 6371.0
    near_duplicate_threshold: float = 0.9
    top_neighbourhoods: int = 15
    min_group_size: int = 20

    @property
    def snapshot_iso(self) -> str:
        return self.snapshot_date.isoformat()


DEFAULT_CONFIG = MarketConfig()
