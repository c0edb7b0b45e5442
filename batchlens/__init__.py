"""batchlens: batch analytics jobs on Spark DataFrames.

The package turns raw delimited text logs, prose, purchase history and
versioned cell puts into counts, rankings, recommendations and current-state
tables.  Everything is expressed with Spark's own DataFrame operators so that
Catalyst prunes columns, pushes filters into the Parquet scan, aggregates
partially before every shuffle and lets adaptive execution pick join
strategies at run time.

Layout
------
sources/    reading tables and text, writing delimited text and staged copies
functions/  column expressions shared by the jobs (field splitting, strict
            number parsing, text segmentation)
operators/  generic DataFrame operators (first-per-key, top-k, positions,
            nearest match, approximate summaries, connected components)
plans/      the jobs themselves, one module per domain
streaming/  incremental versions of the counting jobs
"""

__version__ = "0.1.0"
