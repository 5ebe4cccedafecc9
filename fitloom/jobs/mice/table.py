"""Source table definition for the laboratory mice dataset."""

from fitloom.sources.tables import Table

MICE = Table(
    "mice",
    "mouse_id bigint, colony_id bigint, weight double, size double, tail double, obese int, "
    "dose double, effectiveness double",
)
