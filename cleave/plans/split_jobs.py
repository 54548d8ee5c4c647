"""Split jobs: label once, write both sides, read them back.

``write_sides`` writes side A and side B of a labelled frame as two Parquet
datasets without the side column, each replacing its destination.  The frame
is filtered twice, since most labels are a pass over the input.  Labels for which
the whole rows are sorted or joined are computed once instead, and kept on the
executors' disks, compressed, until both sides are written.

``split_job`` runs a whole split from its parameters: read, apply one method,
write both sides.
"""

from __future__ import annotations

import itertools
import json
import posixpath
import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.operators import splits
from cleave.operators.ranking import drop_input_columns
from cleave.sources.parquet import parquet_scan, parquet_sink

METHODS = (
    "percent_split",
    "percent_random",
    "percent_layered",
    "percent_layered_random",
    "rule_split",
    "sort_split",
)


@dataclass(frozen=True)
class SideCounts:
    a: int
    b: int


def write_sides(
    labelled: DataFrame,
    path_a: str,
    path_b: str,
    side_col: str = "side",
    single_file: bool = False,
    shuffled: bool = False,
) -> None:
    """Write the two sides of ``labelled`` to ``path_a`` and ``path_b``, replacing both.

    ``shuffled`` says that whole rows are sorted or joined for the labels, so that
    this is done once for both sides.
    """
    if len({path_a, path_b}) != 2:
        raise ValueError("the two output paths must differ")
    if shuffled:
        labelled = labelled.persist(StorageLevel.DISK_ONLY)
    try:
        for side, path in (("a", path_a), ("b", path_b)):
            part = labelled.where(F.col(side_col) == F.lit(side)).drop(side_col)
            parquet_sink(part, path, single_file=single_file)
    finally:
        if shuffled:
            labelled.unpersist()


def read_sides(spark: SparkSession, path_a: str, path_b: str, side_col: str = "side") -> DataFrame:
    """Both written sides as one frame with the side label restored."""
    a = spark.read.parquet(path_a).withColumn(side_col, F.lit("a"))
    b = spark.read.parquet(path_b).withColumn(side_col, F.lit("b"))
    return a.unionByName(b)


def apply_method(df: DataFrame, method: str, params: dict) -> DataFrame:
    """Label ``df`` by one split method and its parameters."""
    p = dict(params)
    positional = p.get("order_by", splits.INPUT_ORDER) == splits.INPUT_ORDER
    by_place = method == "percent_random" and p.get("key") is None
    if not (by_place or method in ("percent_split", "percent_layered") and positional):
        df = drop_input_columns(df)
    if method == "percent_split":
        return splits.percent_split(df, p["percent"], p.get("order_by", splits.INPUT_ORDER))
    if method == "percent_random":
        key = p.get("key")
        return splits.percent_random(df, p["percent"], int(p["seed"]), _col(key))
    if method == "percent_layered":
        return splits.percent_layered(df, p["percent"], p["field"], p.get("order_by", splits.INPUT_ORDER))
    if method == "percent_layered_random":
        return splits.percent_layered_random(df, p["percent"], p["field"], int(p["seed"]), _col(p.get("key")), in_order=True)
    if method == "rule_split":
        return splits.rule_split(
            df, p["rule_sql"], bool(p.get("distinct_rest", False)), view=p.get("view"), judged_by=p.get("judged_by", ())
        )
    if method == "sort_split":
        return splits.sort_split(df, p["percent"], p["field"], int(p.get("order", 1)), p.get("tie_break"))
    raise ValueError(f"unknown split method {method!r}; expected one of {', '.join(METHODS)}")


def _col(key) -> Column | None:
    if key is None or isinstance(key, Column):
        return key
    return F.coalesce(F.col(key).cast("string"), F.lit(""))


def overlapping(paths: list[str]) -> bool:
    """Whether two paths are the same folder, however spelled, or one lies in another."""
    plain = [posixpath.normpath(re.sub("^file:/+|^/+", "/", p)) + "/" for p in paths]
    return any(a.startswith(b) for a, b in itertools.permutations(plain, 2))


def split_job(
    spark: SparkSession,
    method: str,
    input_path: str,
    output_path_a: str,
    output_path_b: str,
    single_file: bool = False,
    **params,
) -> SideCounts:
    """Run one split end to end and return the row count of each side."""
    paths = [input_path, output_path_a, output_path_b]
    if any(not isinstance(x, str) or not x for x in paths) or overlapping(paths):
        raise ValueError("input_path, output_path_a and output_path_b must be three separate folders")
    df = parquet_scan(spark, input_path, with_position=True)
    labelled = apply_method(df, method, params)
    shuffled = method in ("percent_layered_random", "sort_split") or params.get("view") is not None
    write_sides(labelled, output_path_a, output_path_b, single_file=single_file, shuffled=shuffled)
    a = spark.read.parquet(output_path_a).count()
    b = spark.read.parquet(output_path_b).count()
    return SideCounts(a, b)


def parse_split_spec(config: str) -> tuple[str, dict]:
    """The one method and its parameters of a stored split spec ``{method: {parameters}}``.

    Raises ``ValueError`` for anything but one known method with a parameter object.
    """
    try:
        spec = json.loads(config.strip())
    except (ValueError, AttributeError) as bad:
        raise ValueError("the spec is not valid JSON") from bad
    if not isinstance(spec, dict) or len(spec) != 1:
        raise ValueError("a split spec holds exactly one method")
    (method, params), = spec.items()
    if method not in METHODS or not isinstance(params, dict):
        raise ValueError(f"unknown split method {method!r}")
    return method, params


def split_job_from_spec(spark: SparkSession, config: str, single_file: bool = False) -> SideCounts:
    """Run one stored split spec: read its input, apply its method, write both outputs."""
    method, p = parse_split_spec(config)
    params = {k: p[k] for k in ("percent", "seed", "rule_sql", "field") if p.get(k) is not None}
    if method == "sort_split":
        params["order"] = p.get("order")
    if method == "percent_random" and "field" in params:
        params.pop("field")
    return split_job(
        spark,
        method,
        p.get("input_path"),
        p.get("output_path_a"),
        p.get("output_path_b"),
        single_file=single_file,
        **params,
    )
