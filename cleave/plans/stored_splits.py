"""Run all stored split specs together, instead of one job after another.

Every valid spec is joined to the rows of its dataset, and one plan labels the
rows of all of them.  Methods with exact quotas share one ranking within (spec,
stratum), in which a large dataset is spread over many tasks; the others judge
each row by itself.  The sides are written as ``request_id=<id>/side=<a or b>``
below one folder: each of these is a Parquet dataset of its own, and the folder
as a whole is replaced by every run.
"""

from __future__ import annotations

import contextlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.config import job_dir
from cleave.functions import specs as S
from cleave.functions.hashing import HASH_BITS, column, row_fingerprint_col, seeded_hash_by
from cleave.operators.ranking import rank_within
from cleave.plans.specs import only_member, validate_split_specs
from cleave.sources.parquet import parquet_sink, read_table

# Methods whose side A is a number of rows that is known beforehand.
RANKED = ("percent_split", "percent_layered", "percent_layered_random", "sort_split")
KEYS = ["request_id", "side"]


@contextlib.contextmanager
def unknown_if_malformed(spark: SparkSession) -> Iterator[None]:
    """Rules that are planned inside compare text with numbers as unknown, not as an error, where it is none."""
    strict = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", strict)


def split_jobs(requests: DataFrame) -> DataFrame:
    """The valid requests with the parameters of their one method."""
    body = only_member(S.parse(F.col("config")))
    text = {k: S.as_text(S.member(body, k)).alias(k) for k in ("input_path", "output_path_a", "output_path_b", "rule_sql", "field")}
    number = {"percent": "decimal(19,18)", "seed": "bigint", "order": "int"}
    numbers = [F.try_variant_get(S.member(body, k), "$", kind).alias(k) for k, kind in number.items()]
    valid = validate_split_specs(requests).where("valid").select("request_id", "method")
    return requests.select("request_id", *text.values(), *numbers).join(valid, "request_id")


def _by_name(names: list[str], value) -> Column:
    """``value(name)`` for the name in the job's ``field``, null for other names."""
    chosen = F.lit(None)
    for name in names:
        chosen = F.when(F.col("_job.field") == name, value(name)).otherwise(chosen)
    return chosen


def labelled_rows(jobs: DataFrame, inputs: DataFrame, path: str = "path", row_id: str = "row_id") -> DataFrame:
    """The rows of every job's dataset, with ``request_id`` and ``side``.

    ``inputs`` holds the rows of all datasets; ``path`` says which one a row
    belongs to, and ``row_id`` sets the order of input.  Raises ``ValueError`` if a
    job names a field that the datasets lack, or a rule that does not fit them.
    """
    data = [c for c in inputs.columns if c != path]
    fields = [r[0] for r in jobs.where("field IS NOT NULL AND method IN ('percent_layered', 'percent_layered_random', 'sort_split')").select("field").distinct().collect()]
    if set(fields) - set(inputs.columns):
        raise ValueError(f"fields that no dataset has: {sorted(set(fields) - set(inputs.columns))}")
    rules = [r[0] for r in jobs.where("method = 'rule_split'").select("rule_sql").distinct().collect()]
    for rule in rules:
        try:
            inputs.limit(0).where(rule)
        except AnalysisException as wrong:
            raise ValueError(f"a rule does not fit the datasets: {rule}") from wrong

    # Every row carries its job through the ranking, so paths stay behind.
    job = F.struct(*[c for c in jobs.columns if not c.endswith(("_path", "_path_a", "_path_b"))]).alias("_job")
    rows = inputs.withColumn("_print", row_fingerprint_col(inputs, data)).join(
        jobs.select(F.col("input_path").alias(path), job), path
    )
    # Each distinct rule is one expression, however many jobs share it.
    holds = F.lit(False)
    for rule in rules:
        holds = F.when(F.col("_job.rule_sql") == rule, F.coalesce(F.expr(rule), F.lit(False))).otherwise(holds)
    method, percent = F.col("_job.method"), F.col("_job.percent")
    draw = seeded_hash_by(F.col("_job.seed"), F.col("_print"))
    by_row = seeded_hash_by(F.col("_job.seed"), column(row_id).cast("string")) < F.floor(percent * F.lit(1 << HASH_BITS).cast("decimal(18,0)"))

    def side(is_a: Column) -> Column:
        return F.when(is_a, "a").otherwise("b").alias("side")

    out = [F.col("_job.request_id").alias("request_id"), *[column(c) for c in data]]
    with unknown_if_malformed(inputs.sparkSession):
        judged = rows.where(~method.isin(*RANKED)).select(*out, side(F.when(method == "rule_split", holds).otherwise(by_row)))

    layered = method.isin("percent_layered", "percent_layered_random")
    stratum = F.when(layered, _by_name(fields, lambda n: column(n).cast("string")))
    # A column of its own, or Spark would hash both rows again in each comparison of the sort.
    drawn = rows.where(method.isin(*RANKED)).withColumn("_draw", F.when(method == "percent_layered_random", draw))

    def sorts(name: str) -> list[Column]:
        value = F.when((method == "sort_split") & (F.col("_job.field") == name), column(name))
        return [
            F.when(F.col("_job.order") == 1, value).asc_nulls_first(),
            F.when(F.col("_job.order") == 0, value).desc_nulls_last(),
        ]

    ties = F.when(method.isin("percent_layered_random", "sort_split"), F.col("_print"))
    order = [F.col("_draw").asc(), *[s for name in fields for s in sorts(name)], ties.asc(), column(row_id).asc()]
    ranked, _ = rank_within(drawn, order, [F.col("_job.request_id"), stratum], rank_col="_rank", size_col="_size")
    quota = F.floor(F.col("_size").cast("decimal(19,0)") * percent)
    # The layered split by position takes the last rows of a stratum, the others the first.
    is_a = F.when(method == "percent_layered", F.col("_rank") > F.col("_size") - quota).otherwise(F.col("_rank") <= quota)
    return ranked.select(*out, side(is_a)).unionByName(judged)


def _side_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write rows that are sorted by ``KEYS``, one file for each side; yield the number of rows of each piece."""
    task = TaskContext.get()
    name, attempt = f"part-{task.partitionId():05d}.parquet", task.taskAttemptId()
    side, writer, unfinished = None, None, ""

    def finish() -> None:
        # Readers skip names with a dot in front, and a repeated task replaces the file of the first.
        if writer is not None:
            writer.close()
            os.replace(unfinished, f"{side}/{name}")

    for batch in batches:
        if not batch.num_rows:
            continue
        data = batch.select([c for c in batch.schema.names if c not in KEYS])
        runs = pc.run_end_encode(pc.binary_join_element_wise(batch["request_id"].cast("string"), batch["side"].cast("string"), "/side="))
        start = 0
        for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            path = f"{folder}/request_id={key}"
            if path != side:
                finish()
                os.makedirs(path, exist_ok=True)
                side, unfinished = path, f"{path}/.{name}.{attempt}"
                writer = pq.ParquetWriter(unfinished, data.schema, store_schema=False)
            writer.write_batch(data.slice(start, end - start))
            start = end
        yield pa.RecordBatch.from_pydict({"num_row": pa.array([batch.num_rows], pa.int64())})
    finish()


def write_job_sides(labelled: DataFrame, dest: str) -> None:
    """Write each side of each job as a Parquet dataset below ``dest``, which is replaced whole.

    Most sides are small, so that opening files takes longer than filling them.
    Without its native library, Hadoop starts a process for every file and folder
    that it makes on a mounted disk; there, tasks write the files themselves.  A
    run that is stopped leaves the sides it has finished, until the next replaces them.
    """
    # Rows of a job are gathered into few files, but a large side keeps several tasks.
    gathered = labelled.hint("rebalance", *KEYS)
    if not dest.startswith("file:"):
        parquet_sink(gathered, dest, partition_by=KEYS)
        return
    # This empties the folder; the mark of a complete dataset follows at the end.
    none = labelled.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
    none.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(*KEYS).parquet(dest)
    folder = re.sub("^file:/+", "/", dest)
    written = gathered.sortWithinPartitions(*KEYS).mapInArrow(lambda batches: _side_files(batches, folder), "num_row long")
    written.write.format("noop").mode("overwrite").save()
    Path(folder, "_SUCCESS").touch()


def run_stored_splits(requests: DataFrame, inputs: DataFrame, dest: str) -> DataFrame:
    """Run all valid jobs and write their sides below ``dest``; return the rows written."""
    labelled = labelled_rows(split_jobs(requests), inputs)
    write_job_sides(labelled, dest)
    return requests.sparkSession.read.schema(labelled.schema).parquet(dest)


def side_summary(requests: DataFrame, written: DataFrame, dest: str) -> DataFrame:
    """Per job and side: ``output_path`` of the spec, ``num_row`` and ``data_size`` in bytes as written.

    A side without rows has a line, and no files.  Jobs without rows have none.
    """
    spark = requests.sparkSession
    rows = written.groupBy(*KEYS).agg(F.count("*").alias("num_row"))
    files = spark.read.format("binaryFile").load(dest).groupBy(F.col("request_id").cast("bigint").alias("request_id"), "side")
    stored = rows.join(files.agg(F.sum("length").alias("data_size")), KEYS)
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"output_path_{s}").alias("output_path")) for s in "ab"]))
    ran = split_jobs(requests).join(rows.select("request_id").distinct(), "request_id", "left_semi").select("request_id", sides)
    counts = [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("num_row", "data_size")]
    return ran.join(stored, KEYS, "left").select(*KEYS, "output_path", *counts)


def stored_split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Run every stored split spec over its dataset; return all rows with their job and side."""
    return run_stored_splits(read_table(spark, root, "split_requests"), read_table(spark, root, "split_inputs"), job_dir(spark, "stored_splits", root))


def stored_split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run every stored split spec; return rows and bytes of both sides, for the records of the new datasets."""
    requests, dest = read_table(spark, root, "split_requests"), job_dir(spark, "split_summary", root)
    written = run_stored_splits(requests, read_table(spark, root, "split_inputs"), dest)
    return side_summary(requests, written, dest)
