"""Ready-made queries over one folder of tables.

Each takes a session and a folder with one ``<table>.parquet`` per table of ``onefold.model``, and
returns a DataFrame. The folder is never changed: queries that write start from a copy, which goes
to ``output_dir`` or, without one, to the shared scratch folder.
"""

from __future__ import annotations

from datetime import date

# The day on which the queries judge dates unless told otherwise, so that their results are repeatable.
AS_OF = date(2026, 7, 18)
