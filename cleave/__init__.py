"""cleave: dataset preparation on Spark.

Import relational tables and uploaded CSV files into typed Parquet datasets,
check their specs and schemas, preview and page through them, and split them in
two by position, seeded draw, stratum, SQL rule or sort order.

Every operator is a plain ``DataFrame -> DataFrame`` function planned by
Catalyst.  Only small values (row counts, per-partition run tables, file
offsets) ever reach the driver.
"""

from cleave.functions.hashing import row_fingerprint, seeded_hash
from cleave.operators.ranking import input_position, rank_within, row_index, seeded_shuffle, stratum_rank
from cleave.operators.splits import (
    percent_layered,
    percent_layered_random,
    percent_random,
    percent_split,
    rule_split,
    sort_split,
)

__all__ = [
    "input_position",
    "percent_layered",
    "percent_layered_random",
    "percent_random",
    "percent_split",
    "rank_within",
    "row_fingerprint",
    "row_index",
    "rule_split",
    "seeded_hash",
    "seeded_shuffle",
    "sort_split",
    "stratum_rank",
]
