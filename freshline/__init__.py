"""Contact-data freshness and quality analytics on Spark.

The package turns phone-number exports of many client portfolios into cleaned
numbers, one surviving row per property, age and wrong-number figures, book-wide
roll-ups, refresh recommendations and account rankings. Every step is a
DataFrame transformation, so one job serves all clients at any scale.
"""

from freshline.config import FreshnessConfig

__all__ = ["FreshnessConfig"]
