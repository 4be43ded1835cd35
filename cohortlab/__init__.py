"""Cohort analytics for immune-cell counts from clinical studies, on Spark.

The library loads landed sample files into a normalised model of projects,
subjects and samples, turns raw cell counts into relative frequencies, selects
cohorts by clinical attributes and compares treatment responders with
non-responders: summary statistics, box-plot statistics, median trends and
subject counts, plus paging and CSV export. Every operator is a DataFrame
transformation built from Spark's own functions.
"""

from cohortlab.schema import POPULATIONS

__all__ = ["POPULATIONS"]
