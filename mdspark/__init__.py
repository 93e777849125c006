"""mdspark: molecular-dynamics trajectory analysis as Spark DataFrame plans.

Trajectories are tables with one row per (run, frame, atom).  Every analysis
is a function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and runs as one lazy plan over all frames: the frame
number is a key of the plan, never a loop on the driver.

Sub-packages:

* ``sources``   -- parsing of raw uploads (AMBER topology text, NetCDF
  coordinate files, exported atom records) into typed tables.
* ``operators`` -- selections, per-atom and per-frame aggregates, geometry,
  best-fit RMSD, periodic imaging and hydrogen-bond detection.
* ``functions`` -- Column-expression helpers (vector algebra, box folding,
  text formats) shared by the operators.
* ``sinks``     -- PDB, CSV and text writers.
* ``plans``     -- end-to-end jobs that read a folder of tables and return a
  result DataFrame.
* ``streaming`` -- incremental versions of ingestion and monitoring jobs.
"""

import sys

from pyspark import cloudpickle

# Executors need not have this package installed: its functions travel by
# value inside task closures.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
