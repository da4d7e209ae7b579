"""sociolab: Spark jobs for networked cooperation games and a recruitment panel.

The package turns raw game event logs and survey exports into analysis tables,
network metrics, response funnels, invitation lists, payment ledgers and model
fits.  Every job is a DataFrame-in, DataFrame-out plan that processes all
sessions at once, so the same code runs on a laptop and on a large cluster.

Layout:

* ``sources``   -- reading the input tables and the game log, writing outputs.
* ``functions`` -- column expressions (parsing, labelling, scoring helpers).
* ``operators`` -- reusable relational building blocks (event pivots, ranks,
  prefix sums, quantiles, regression passes).
* ``plans``     -- the analysis jobs, one module per subject area.
* ``streaming`` -- incremental versions of log ingestion and monitoring.
"""

__version__ = "0.1.0"
