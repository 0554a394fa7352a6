"""tallyflow: word counts and game-score analytics on Spark DataFrames.

The package is organised by role:

* ``functions``  - column expressions (tokenising, log-line parsing, time helpers, formatting)
* ``operators``  - DataFrame -> DataFrame steps built from those expressions
* ``sources``    - reading and writing text files, tables and catalog tables
* ``plans``      - end-to-end batch jobs and ready-made queries over a table folder
* ``streaming``  - the same logic on Structured Streaming, with state and lateness

Every operator is a plain function of DataFrames, so it composes with ``df.transform`` and
works on batch and streaming input alike, unless its docstring says otherwise.
"""

__version__ = "0.1.0"
