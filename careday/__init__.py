"""careday: admission-day feature tables on Spark.

Hospital admissions and their event tables (labs, bedside observations,
medications, codes, transfers, orders) are reduced to at most one row per
admission per calendar day and attached to a day spine, giving one
analysis-ready panel keyed by (subject_id, hadm_id, day_index).

Layout:
  sources/    reading raw tables with explicit schemas and file order, CSV, stores
  functions/  column-level cleaning, ordering and naming expressions
  operators/  generic DataFrame -> DataFrame operators (spine, rollups, intervals,
              code lookups, pivots, set operations, data-quality checks)
  plans/      the clinical feature tables and the jobs that read a data folder
  streaming/  incremental and streaming variants of the daily features
"""

from careday.keys import AK, DK

__all__ = ["AK", "DK"]
