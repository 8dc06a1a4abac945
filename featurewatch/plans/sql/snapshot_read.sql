-- Version 26 with its own columns: every column of the table except the version and
-- hh_dwelling, which version 21 dropped.
SELECT * EXCLUDE (version, hh_dwelling) FROM feature_snapshots WHERE version = 26
