"""Registry of the reference SQL statements kept beside the jobs.

Each ``<NAME>_SQL`` constant in a jobs module is DuckDB SQL over the raw
tables (registered as views under their table names) that states what the
job ``<name>`` returns.  Tests run both and compare.
"""

from __future__ import annotations

from emberlens.plans import calendar_jobs, county_jobs, crop_jobs, place_jobs, pollution_jobs, season_jobs

_MODULES = (calendar_jobs, pollution_jobs, season_jobs, crop_jobs, county_jobs,
            place_jobs)
# Shared building blocks imported into the jobs modules, not statements of a job.
_SHARED = {"CLEAN_FIRES_SQL", "CLEAN_REPORTS_SQL"}


def reference_queries() -> dict[str, str]:
    """Map of job name to its reference SQL."""
    out = {}
    for module in _MODULES:
        for attr, value in vars(module).items():
            if (attr.endswith("_SQL") and not attr.startswith("_") and attr not in _SHARED
                    and isinstance(value, str)):
                out[attr[:-4].lower()] = value
    return out
