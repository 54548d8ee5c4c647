"""Jobs over the dataset registry and the uploaded-file registry.

Schema checks aggregate the declared fields per dataset in two steps (first
per ``(dataset, name)``, then per dataset, unknown type names gathered on the
way), so no group grows beyond one dataset's field list.  The list, search and page views filter first and then
take a bounded page.  Retention jobs are plain filters over the file records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.config import job_dir
from cleave.functions.convert import trimmed
from cleave.functions.typemap import CANONICAL_TYPES
from cleave.operators.preview import paginate
from cleave.sources.parquet import parquet_sink, read_table

# Retention settings of the uploaded-file registry: purge abandoned uploads,
# and uploads not loaded within two days.
RETENTION_AS_OF = dt.datetime(2024, 7, 1)
RETENTION_DAYS = 2
EVENTS_AS_OF = dt.datetime(2024, 1, 20)


def schema_checks(datasets: DataFrame, fields: DataFrame) -> DataFrame:
    """Per dataset: field count, unknown type names and repeated field names, and validity."""
    known = F.lower(trimmed(F.col("type_l"))).isin(*CANONICAL_TYPES)
    per_name = fields.groupBy("data_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(F.when(~known, F.col("type_l"))).alias("bad")
    )
    per_dataset = per_name.groupBy("data_id").agg(
        F.sum("n").alias("n_fields"),
        F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("name")))).alias("duplicate_names"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("bad")))).alias("bad_types"),
    )
    out = (
        datasets.select("data_id")
        .join(per_dataset, "data_id", "left")
        .select(
            "data_id",
            F.coalesce(F.col("n_fields"), F.lit(0)).cast("bigint").alias("n_fields"),
            F.coalesce(F.col("bad_types"), F.array().cast("array<string>")).alias("bad_types"),
            F.coalesce(F.col("duplicate_names"), F.array().cast("array<string>")).alias("duplicate_names"),
        )
    )
    return out.withColumn(
        "valid", (F.col("n_fields") > 0) & (F.size("bad_types") == 0) & (F.size("duplicate_names") == 0)
    )


def registry_dataset_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every registered dataset's declared schema checked."""
    return schema_checks(read_table(spark, root, "datasets"), read_table(spark, root, "dataset_fields"))


def registry_paginate(spark: SparkSession, root: str) -> DataFrame:
    """A far page of the registry (newest first, 50 per page); past the end gives the last page."""
    df = read_table(spark, root, "datasets").select("data_id", "name", "create_time")
    return paginate(df, [F.col("create_time").desc(), F.col("data_id").desc()], page_num=999999, page_size=50)


# DuckDB statements that state what the queries above return.

DATASET_SCHEMA_VALIDATION_SQL = """
WITH f AS (SELECT f.* FROM dataset_fields f JOIN datasets d USING (data_id)),
n AS (SELECT data_id, name, count(*) c FROM f GROUP BY ALL),
agg AS (SELECT data_id, sum(c)::BIGINT n_fields,
               coalesce(list(name ORDER BY name) FILTER (WHERE c > 1), []) duplicate_names
        FROM n GROUP BY data_id),
bad AS (SELECT data_id, list(DISTINCT type_l ORDER BY type_l) bad_types FROM f
        WHERE lower(trim(type_l, E' \\t\\n\\r\\x0B\\f')) NOT IN ('int', 'bigint', 'double', 'string', 'date', 'timestamp')
        GROUP BY data_id)
SELECT d.data_id, coalesce(n_fields, 0)::BIGINT n_fields, coalesce(bad_types, []) bad_types,
       coalesce(duplicate_names, []) duplicate_names,
       coalesce(n_fields, 0) > 0 AND len(coalesce(bad_types, [])) = 0 AND len(coalesce(duplicate_names, [])) = 0 valid
FROM datasets d LEFT JOIN agg USING (data_id) LEFT JOIN bad USING (data_id)
"""

KEYWORD_FILTER_SQL = """
SELECT data_id, user_id, name FROM datasets WHERE user_id = 1 AND contains(lower(name), lower('LOAN'))
"""

DATASET_LIST_PAGE_SQL = """
WITH m AS (SELECT * FROM datasets WHERE user_id = 1 AND contains(lower(name), 'loan')),
p AS (SELECT greatest(1, ceil((SELECT count(*) FROM m) / 20))::INTEGER total_pages),
q AS (SELECT total_pages, least(greatest(3, 1), total_pages)::INTEGER page_num FROM p)
SELECT m.* EXCLUDE (rn), total_pages, 20 page_size, page_num
FROM (SELECT *, row_number() OVER (ORDER BY data_id) - 1 rn FROM m) m, q
WHERE rn >= (page_num - 1) * 20 AND rn < page_num * 20
"""

PAGINATE_SQL = """
WITH p AS (SELECT greatest(1, ceil((SELECT count(*) FROM datasets) / 50))::INTEGER total_pages),
q AS (SELECT total_pages, least(greatest(999999, 1), total_pages)::INTEGER page_num FROM p)
SELECT data_id, name, create_time, total_pages, 50 page_size, page_num
FROM (SELECT *, row_number() OVER (ORDER BY create_time DESC, data_id DESC) - 1 rn FROM datasets) d, q
WHERE rn >= (page_num - 1) * 50 AND rn < page_num * 50
"""

EXPIRED_UPLOAD_CLEANUP_SQL = """
SELECT * FROM local_files
WHERE status = 'ABANDONED' OR (status = 'UPLOADED' AND upload_time <= TIMESTAMP '2024-06-29 00:00:00')
"""

RETENTION_FILTER_SQL = """
SELECT * FROM local_files
WHERE NOT coalesce(status = 'ABANDONED' OR (status = 'UPLOADED' AND upload_time <= TIMESTAMP '2024-06-29 00:00:00'), false)
"""

EVENTS_RETENTION_FILTER_SQL = """
SELECT * FROM events
WHERE NOT coalesce(event_type = 'error' OR (event_type = 'view' AND ts <= TIMESTAMP '2024-01-18 00:00:00'), false)
"""
