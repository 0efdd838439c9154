"""Ready-made reports: each reads the tables of a data folder and returns the
report as a DataFrame.  `<REPORT>_SQL` constants beside them state many
reports in plain SQL over the same tables, as an independent statement of
what they compute; the tests run both and compare."""
