"""Key column names shared by every table."""

# Admission key and day key.
AK = ["subject_id", "hadm_id"]
DK = AK + ["day_index"]

# Position of a row in its source files: struct<file: string, row: long>.
SRC = "src_order"
