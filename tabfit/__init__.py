"""tabfit: log-mass regression and catalogue jobs for meteorite uploads, on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions and jobs that run on
the caller's ``SparkSession``:

* ``sources``   -- table schemas, CSV parsing of uploaded files, binary file scans, result stores
* ``functions`` -- column expressions: cleaning rules, the repeatable split, Fernet tokens, geometry
* ``operators`` -- distributed building blocks: least squares from moments, catalogue merge, sketches
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the ingest, merge and scoring jobs
"""

from tabfit.spec import CATALOGUE, ModelSpec

__all__ = ["CATALOGUE", "ModelSpec"]
