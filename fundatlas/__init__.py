"""Prepare and audit funding portfolios with PySpark.

``functions``  column expressions
``operators``  DataFrame transformations
``sources``    I/O for workbooks, shapefiles, CSV and persisted tables
``models``     matching and scoring models trained on the data
``plans``      batch jobs over a directory of input tables
``streaming``  jobs that incrementally update a persisted table as input arrives
"""

__version__ = "0.1.0"
