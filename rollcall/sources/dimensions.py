"""Default faction and server dimension rows.

Deployments normally land their own ``faction_names`` and ``world_names``
tables; these are the rows the tracker is seeded with when none are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources import schemas

# Seed factions: (id, name, tag).
FACTIONS = [
    (1, "Vanu Sovereignty", "VS"),
    (2, "New Conglomerate", "NC"),
    (3, "Terran Republic", "TR"),
]

# Seed servers: (id, name).
WORLDS = [
    (1, "Connery"),
    (10, "Miller"),
    (13, "Cobalt"),
    (17, "Emerald"),
    (25, "Briggs"),
]


def seed_dimensions(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """(faction_names, world_names) DataFrames of the seed rows."""
    return (spark.createDataFrame(FACTIONS, schemas.FACTION_NAMES),
            spark.createDataFrame(WORLDS, schemas.WORLD_NAMES))
