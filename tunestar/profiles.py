"""Load styles ("profiles"): presets of how the star schema is built.

The same operators build every style; a profile only records the choices that differ.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    """The choices that set one star-schema style apart."""

    name: str
    fact: str  # "lake" (left match, numbered from 1), "first_match", "inner" or "hashed"
    songs: str  # "distinct" or "first"
    artists: str  # "distinct" or "last"
    users: str  # "plays", "all_events" or "upsert"
    time: str  # "distinct", "per_play" or "from_fact"
    weekday: str  # weekday numbering, see tunestar.functions.time.WEEKDAY_CONVENTIONS
    seconds_only: bool  # start times truncated to whole seconds


LAKE = Profile("lake", "lake", "distinct", "distinct", "plays", "distinct", "sunday1", False)
RELATIONAL = Profile("relational", "first_match", "first", "last", "upsert", "per_play", "monday0", False)
WAREHOUSE = Profile("warehouse", "inner", "distinct", "distinct", "all_events", "from_fact", "sunday0", True)
PIPELINE = Profile("pipeline", "hashed", "distinct", "distinct", "plays", "from_fact", "sunday0", True)

PROFILES = {p.name: p for p in (LAKE, RELATIONAL, WAREHOUSE, PIPELINE)}
