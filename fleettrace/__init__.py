"""Fleet trace analytics on Spark.

From per-vehicle GPS pings (position, occupancy, epoch seconds) the library
derives step distances, pickups and dropoffs, trips and idle spells, fleet
activity rollups, weekday and hour-of-day reports, and keeps each vehicle's
latest position current from a message stream. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions.
"""

__version__ = "0.1.0"
