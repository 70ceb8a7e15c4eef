"""JSON field mappings and folder layouts for each receiver's feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.casts import to_date


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for a JSON Lines position feed. A new receiver only needs a new instance.

    ``keys`` maps position columns to the JSON keys of an observation. If ``list_key`` is set, each
    document holds an array of observations under that key; otherwise it is a single observation.
    If there is no ``air_ground`` key, that state is derived from the barometric altitude.
    ``date_slices`` are the (start, length) substrings of a file path that concatenate to its folder
    date as ``yyyy/MM/dd``, and ``year_folder`` is the format string for the path's year segment.
    """

    name: str
    keys: Mapping[str, str]
    time_key: str
    date_slices: tuple[tuple[int, int], ...]
    year_folder: str
    list_key: str | None = None

    def folder_date(self) -> Column:
        """Parse the folder date from ``filename``, returning null if it is missing or invalid."""
        return to_date(self._date_text(), separator="/")

    def leads_to(self, day: date) -> Column:
        """Check whether the date in ``filename`` (a file or folder path) is a prefix of ``day``."""
        return F.lit(day.isoformat().replace("-", "/")).startswith(self._date_text())

    def _date_text(self) -> Column:
        return F.concat(
            *(F.substring("filename", *date_slice) for date_slice in self.date_slices)
        )


# One observation per line, in <feed folder>/year=2021/month=12/day=07/.
FLAT = Feed(
    name="flat",
    keys={
        "aircraft_gs": "gs",
        "aircraft_nav_heading": "heading",
        "aircraft_alt_baro": "baro_alt",
        "aircraft_squawk": "squawk",
        "aircraft_alt_geom": "gps_alt",
        "aircraft_lon": "lon",
        "aircraft_flight": "ident",
        "aircraft_hex": "hexid",
        "aircraft_lat": "lat",
        "air_ground": "air_ground",
    },
    time_key="clock",
    date_slices=((16, 5), (27, 3), (34, 2)),
    year_folder="/year={}/",
)

# One snapshot of all aircraft in range per line, in <feed folder>/2021/03/17/.
NESTED = Feed(
    name="nested",
    keys={
        "aircraft_gs": "gs",
        "aircraft_nav_heading": "true_heading",
        "aircraft_alt_baro": "alt_baro",
        "aircraft_squawk": "squawk",
        "aircraft_alt_geom": "alt_geom",
        "aircraft_lon": "lon",
        "aircraft_flight": "flight",
        "aircraft_hex": "hex",
        "aircraft_lat": "lat",
    },
    time_key="now",
    date_slices=((11, 10),),
    year_folder="/{}/",
    list_key="aircraft",
)

FEEDS = (FLAT, NESTED)
