"""roamlake: geo-analytics marts for a social network's event lake, built on Spark.

Events carry the coordinates of outgoing messages; towns carry their centres and
time zones.  The library assigns events to towns, follows users from town to
town, counts activity per town and week, and recommends friends who share a
channel, have never talked and are within a kilometre of each other.  Every
operator is a function from DataFrames to a DataFrame made of built-in Spark
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
