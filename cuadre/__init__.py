"""cuadre: plan-versus-actual reconciliation of exam logistics on Spark.

Spreadsheet exports of attendance and counted materials are routed by file
name, reduced to the latest upload per slot, cleaned, summed per site and
venue by text pattern, and left-joined onto a plan to give shortfalls,
coverage ratios and OK/ERR checks, for any number of upload sets in one job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
