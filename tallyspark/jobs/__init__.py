"""Named jobs: each takes ``(spark, folder)``, reads the tables in that folder and
returns the job's result as a lazy DataFrame.

The parameters a job uses (dates, categories, thresholds, seeds) are the
module-level constants beside it, so a scheduled run is reproducible.
"""
