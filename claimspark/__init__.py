"""claimspark: hospital and health-insurance claims analytics on Spark.

Composable DataFrame jobs for 30-day readmission cohorts, bed occupancy,
day-surgery rankings, comorbidity scores and study populations, written with
built-in Spark operators so that they scale to national, multi-year data.
"""

__version__ = "0.1.0"
