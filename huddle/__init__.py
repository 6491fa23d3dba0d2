"""huddle: pre-snap player features and ball-carrier prediction on Spark.

The library turns player tracking (one row per tracked object per frame) plus
play, player and participation tables into one feature row per offensive skill
player per play, labels each row with whether the player got the ball, and
trains and evaluates a class-weighted random forest on them.

Every operator is a function from DataFrames to a DataFrame (or a stock MLlib
stage), so Catalyst plans, prunes and pushes down across operator boundaries.
"""

from huddle.settings import FeatureSpec, ForestSettings

__all__ = ["FeatureSpec", "ForestSettings"]
