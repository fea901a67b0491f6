"""Player valuation and trade evaluation for fantasy-football leagues, on Spark.

The package turns uploaded price lists and statistics sheets into scored player
tables and judges whole tables of trade offers against them.  Every operator is a
``DataFrame -> DataFrame`` function that works on many leagues and seasons at once:
a *scope* (by default ``league_id, season``) is part of every join key, grouping and
window partition.

Layout:

* ``config``      -- scoring parameters and role rules.
* ``sources``     -- table readers, schema checks and the workbook parser.
* ``functions``   -- small column expressions (rounding, NaN handling, blanks).
* ``operators``   -- ranking, sheet preparation, scoring, reports and trades.
* ``plans``       -- end-to-end jobs that read tables from a folder.
* ``streaming``   -- Structured Streaming jobs for offers, statuses and workbooks.
"""

from rosterscope.config import DEFAULT_CONFIG, ScoringConfig

__all__ = ["DEFAULT_CONFIG", "ScoringConfig"]
