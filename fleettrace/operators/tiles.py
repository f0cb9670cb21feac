"""Live map documents, one per web map tile.

A browser loads the tiles it shows, so a document holds the cabs of one
neighbourhood, however large the fleet. Where even a neighbourhood is crowded,
``cluster_documents`` gives counts at low zoom levels and lists cabs only in
tiles that hold few.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZOOM = 12
# Web maps end at this latitude, where the projected world is square.
MAX_LATITUDE = 85.05
# Most cabs that a clustered document lists, and the zoom at which tiles are not split further.
LISTED_CABS, MAX_ZOOM = 10, 24


def tile_columns(lat: Column, lng: Column, zoom: int = ZOOM) -> dict[str, Column]:
    """``tile_x`` and ``tile_y`` of a point, counted from the north-west corner of the Mercator map."""
    tiles = 2 ** zoom
    x = F.floor(F.lit(float(tiles)) * (lng + 180) / 360)
    a = F.radians(F.greatest(F.least(lat, F.lit(MAX_LATITUDE)), F.lit(-MAX_LATITUDE)))
    y = F.floor(F.lit(tiles / 2) * (1 - F.ln(F.tan(a) + 1 / F.cos(a)) / F.lit(math.pi)))
    return {"tile_x": F.pmod(x, F.lit(tiles)).cast("int"), "tile_y": y.cast("int")}


def tile_documents(positions: DataFrame, zoom: int = ZOOM) -> DataFrame:
    """One row per tile that holds a cab: ``tile_x``, ``tile_y`` and its ``cabs`` in the order of their names."""
    cab = F.struct(F.col("cab_id").alias("name"), "lat", "lng", "occ")
    tiles = tile_columns(F.col("lat"), F.col("lng"), zoom)
    return (positions.groupBy(*[c.alias(n) for n, c in tiles.items()])
            .agg(F.sort_array(F.collect_list(cab)).alias("cabs")))


def cluster_documents(positions: DataFrame, listed: int = LISTED_CABS, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """A quadtree of map documents: a tile with more than ``listed`` cabs is split into its four tiles of the next zoom.

    One row per tile reached that way and not empty: ``zoom, tile_x, tile_y,
    cab_count, free_cabs`` and ``cabs``, which is null for a tile that was split.
    Only the deepest tiles can list more cabs, when these share a point. A tile
    never holds more cabs than the one around it, so all levels are counted in
    one aggregation, and whether a tile is reached depends on its parent alone.
    """
    deepest, key = tile_columns(F.col("lat"), F.col("lng"), max_zoom), ["zoom", "tile_x", "tile_y"]
    zoomed = (positions.select(F.struct(F.col("cab_id").alias("name"), "lat", "lng", "occ").alias("cab"), *[c.alias(n) for n, c in deepest.items()])
              .select("cab", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"), "tile_x", "tile_y")
              .select("cab", "zoom", *[F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(c) for c in ("tile_x", "tile_y")]))
    tiles = zoomed.groupBy(*key).agg(F.count("*").alias("cab_count"), F.count_if(F.col("cab.occ") == 0).alias("free_cabs"))
    crowded = F.col("cab_count") > listed
    inside = tiles.where(crowded).select((F.col("zoom") + 1).alias("zoom"), F.col("tile_x").alias("parent_x"), F.col("tile_y").alias("parent_y"))
    parents = {"parent_x": F.shiftright("tile_x", 1), "parent_y": F.shiftright("tile_y", 1)}
    reached = (tiles.where("zoom > 0").withColumns(parents).join(inside, ["zoom", "parent_x", "parent_y"], "left_semi")
               .select(*tiles.columns).unionByName(tiles.where("zoom = 0")))
    leaves = reached.where(~crowded | (F.col("zoom") == max_zoom)).select(*key)
    lists = zoomed.join(leaves, key, "left_semi").groupBy(*key).agg(F.sort_array(F.collect_list("cab")).alias("cabs"))
    return reached.join(lists, key, "left").select(*key, "cab_count", "free_cabs", "cabs")
