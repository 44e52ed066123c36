"""emberlens: Spark-native analytics for satellite fire detections.

The package turns raw MODIS-style fire detections, straw-burning reports,
county boundaries and crop-maturity rasters into calendar roll-ups, a
pollution index with peak detection and regression, FRP intensity bands,
crop-burning classification, two-sample statistics and per-county spatial
statistics.  Every operator is a pure ``DataFrame -> DataFrame`` function
built from Spark's public DataFrame API, so Catalyst plans, prunes and
pushes filters down and the work runs distributed.

Layout
------
``sources``    readers, cleaning and quarantine for the four raw tables
``functions``  column expressions: dates, calendar keys, seasons, bands, geometry
``operators``  the analytical operators, grouped by subject
``plans``      end-to-end jobs of ``(spark, data_dir)`` and the report jobs
``streaming``  continuously maintained tables over arriving detections
"""

__version__ = "0.1.0"
