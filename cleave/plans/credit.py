"""Ready-made jobs over the credit-application table.

The credit table arrives from a source database with raw types; these jobs
import it, report what does not convert, fingerprint, rank and preview it,
and split it by every method.  Split jobs write side A and side B as two
Parquet datasets under the session's shared folder and return both sides
read back with their label, so the returned rows are what was written.

Each function takes a session and a folder of ``<name>.parquet`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.config import job_dir
from cleave.functions.convert import failure_counts
from cleave.functions.hashing import row_fingerprint_col
from cleave.operators import splits
from cleave.operators.categories import harmonize
from cleave.operators.filters import rule_filter
from cleave.operators.history import with_history
from cleave.operators.preview import table_preview
from cleave.operators.ranking import rank_within, seeded_shuffle
from cleave.operators.profile import column_profile, side_balance
from cleave.operators.stats import dataset_stats
from cleave.plans.catalog import source_preview
from cleave.plans.imports import CREDIT_SCHEMA, ImportRefused, import_and_register, import_job, imported
from cleave.plans.normalize import normalize_types, reported_schema
from cleave.plans.split_jobs import read_sides, split_job, write_sides
from cleave.sources.parquet import parquet_sink, read_table, table_path

TABLE = "loan_applications"
PERCENT = 0.35
SEED = 10

# Rule of the rule splits: housing exactly 'own' and a duration over two years.
SPLIT_RULE = "Housing = 'own' AND DurationInMonth > 24"
# Rule that queries the table itself: applications of anyone who ever defaulted.  The
# grouping combines a common id within tasks; Spark would drop a DISTINCT here.
PAST_DEFAULTERS_RULE = "id IN (SELECT id FROM applications GROUP BY id HAVING count_if(Target = '1') > 0)"
# An application that ended in default.
DEFAULTED = "Target = '1'"
# Declared columns that hold categories.
CATEGORIES = [name for name, type_name in CREDIT_SCHEMA if type_name == "string" and name != "id"]
# Rule of the rule filter: new-car loans of at least 5000.
FILTER_RULE = r"lower(regexp_replace(Purpose, '^\\s+|\\s+$', '')) = 'car_new' AND CreditAmount >= 5000.00"


def _credit(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    return read_table(spark, root, TABLE, with_position)


def _written(spark: SparkSession, root: str, name: str, labelled: DataFrame, shuffled: bool = False) -> DataFrame:
    """Write both sides of a labelled frame and return them read back."""
    base = job_dir(spark, name, root)
    write_sides(labelled, f"{base}/a", f"{base}/b", shuffled=shuffled)
    return read_sides(spark, f"{base}/a", f"{base}/b")


# Import


def import_loan_applications(spark: SparkSession, root: str) -> DataFrame:
    """Import the credit table with its declared schema; return the written dataset."""
    dest = job_dir(spark, "import", root) + "/data"
    import_job(_credit(spark, root), CREDIT_SCHEMA, dest)
    return spark.read.parquet(dest)


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per declared column, how many present raw values the import turns into null."""
    return failure_counts(_credit(spark, root), CREDIT_SCHEMA)


def import_cast_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict import: refuse, writing nothing, if any declared value fails to convert.

    Returns one row: whether the dataset was written, the rows written, and
    the columns whose values refused the import.
    """
    dest = job_dir(spark, "strict", root) + "/data"
    schema = "written boolean, num_row bigint, refused_columns array<string>"
    try:
        result = import_job(_credit(spark, root), CREDIT_SCHEMA, dest, strict=True)
    except ImportRefused as refused:
        return spark.createDataFrame([(False, None, sorted(refused.failures))], schema)
    return spark.createDataFrame([(True, result.num_row, [])], schema)


def import_and_register_credit(spark: SparkSession, root: str) -> DataFrame:
    """Import the credit table, then record its row and column counts as ready."""
    base = job_dir(spark, "register", root)
    return import_and_register(spark, _credit(spark, root), CREDIT_SCHEMA, f"{base}/data", f"{base}/registry", 1)


# Row-level operators


def credit_row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Each row with the hex MD5 of its values joined by '_' (nulls as 'None')."""
    df = _credit(spark, root)
    return df.withColumn("row_fingerprint", row_fingerprint_col(df))


def credit_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Exact gap-free position by CreditAmount (nulls first), then fingerprint."""
    df = _credit(spark, root)
    out, _ = rank_within(
        df, [F.col("CreditAmount").asc_nulls_first(), row_fingerprint_col(df).asc()], rank_col="row_index", base=0
    )
    return out


def credit_stratum_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank within the exact Purpose stratum by CreditAmount descending (nulls last), then fingerprint."""
    df = _credit(spark, root)
    out, _ = rank_within(
        df,
        [F.col("CreditAmount").desc_nulls_last(), row_fingerprint_col(df).asc()],
        [F.col("Purpose")],
        rank_col="stratum_rank",
        size_col="stratum_size",
    )
    return out


def credit_seeded_shuffle(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable random order by the seeded hash of the fingerprint, seed 10."""
    return seeded_shuffle(_credit(spark, root), SEED, name="position")


def credit_dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and stored bytes of the credit dataset."""
    return dataset_stats(spark, table_path(root, TABLE))


def credit_table_preview(spark: SparkSession, root: str) -> DataFrame:
    """Column-by-column preview of the first 100 rows in input order, with types."""
    return table_preview(_credit(spark, root, with_position=True), 100)


def credit_table_preview_unrouted(spark: SparkSession, root: str) -> DataFrame:
    """The preview without types, writing a null as the text 'null'."""
    return table_preview(_credit(spark, root, with_position=True), 100, with_types=False, null_text="null")


def credit_rule_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose trimmed, lower-cased Purpose is 'car_new' with CreditAmount >= 5000."""
    return rule_filter(_credit(spark, root), FILTER_RULE)


# Splits


def credit_percent_split(spark: SparkSession, root: str) -> DataFrame:
    """The first 35% of rows in input order to A, the rest to B; both sides written."""
    labelled = splits.percent_split(_credit(spark, root, with_position=True), PERCENT, splits.INPUT_ORDER)
    return _written(spark, root, "percent_split", labelled)


def credit_percent_random_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Each applicant id goes to A by its seeded hash (null id as empty text); both sides written."""
    df = _credit(spark, root)
    labelled = splits.percent_random(df, PERCENT, SEED, key=F.coalesce(F.col("id"), F.lit("")))
    return _written(spark, root, "percent_random_keyed", labelled)


def credit_percent_random_unkeyed(spark: SparkSession, root: str) -> DataFrame:
    """Each row goes to A with probability 0.35 under seed 10; both sides written."""
    labelled = splits.percent_random(_credit(spark, root, with_position=True), PERCENT, SEED)
    return _written(spark, root, "percent_random_unkeyed", labelled)


def credit_percent_layered(spark: SparkSession, root: str) -> DataFrame:
    """Per exact Target value, the last 35% of rows in input order to A; both sides written."""
    df = _credit(spark, root, with_position=True)
    labelled = splits.percent_layered(df, PERCENT, "Target", splits.INPUT_ORDER)
    return _written(spark, root, "percent_layered", labelled)


def credit_percent_layered_random(spark: SparkSession, root: str) -> DataFrame:
    """Per exact Purpose value, exactly 35% of rows to A by seeded fingerprint hash.

    Each side is written in its rank order.
    """
    labelled = splits.percent_layered_random(_credit(spark, root), PERCENT, "Purpose", SEED, in_order=True)
    return _written(spark, root, "percent_layered_random", labelled, shuffled=True)


def credit_rule_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows where the rule holds to A; false or NULL to B; both sides written."""
    labelled = splits.rule_split(_credit(spark, root), SPLIT_RULE)
    return _written(spark, root, "rule_split", labelled)


def credit_rule_split_distinct_rest(spark: SparkSession, root: str) -> DataFrame:
    """The rule split with side B reduced to distinct rows; both sides written."""
    labelled = splits.rule_split(_credit(spark, root), SPLIT_RULE, distinct_rest=True)
    return _written(spark, root, "rule_split_distinct_rest", labelled)


def credit_rule_split_past_defaulters(spark: SparkSession, root: str) -> DataFrame:
    """All applications of anyone who ever defaulted to A, so that no such applicant is on both sides; both sides written."""
    labelled = splits.rule_split(_credit(spark, root), PAST_DEFAULTERS_RULE, view="applications", judged_by=["id"])
    return _written(spark, root, "rule_split_past_defaulters", labelled, shuffled=True)


def credit_sort_split_asc(spark: SparkSession, root: str) -> DataFrame:
    """The smallest 35% by CreditAmount (nulls first, fingerprint ties) to A, written in split order."""
    labelled = splits.sort_split(_credit(spark, root), PERCENT, "CreditAmount", order=1)
    return _written(spark, root, "sort_split_asc", labelled, shuffled=True)


def credit_sort_split_desc(spark: SparkSession, root: str) -> DataFrame:
    """The largest 35% by CreditAmount (nulls last, fingerprint ties) to A, written in split order."""
    labelled = splits.sort_split(_credit(spark, root), PERCENT, "CreditAmount", order=0)
    return _written(spark, root, "sort_split_desc", labelled, shuffled=True)


def credit_sort_split_hot_ties(spark: SparkSession, root: str) -> DataFrame:
    """Sort split on applicant id, where a placeholder id covers about a tenth of rows."""
    return splits.sort_split(_credit(spark, root), PERCENT, "id", order=1)


def credit_layered_split_hot_stratum(spark: SparkSession, root: str) -> DataFrame:
    """Stratified random split by applicant id, with one stratum holding about a tenth of rows."""
    return splits.percent_layered_random(_credit(spark, root), PERCENT, "id", SEED)


def split_method_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run every split method as a whole job over the stored table: ``method``, and the rows written to each side."""
    methods = {
        "percent_split": {"percent": PERCENT},
        "percent_random": {"percent": PERCENT, "seed": SEED},
        "percent_layered": {"percent": PERCENT, "field": "Target"},
        "percent_layered_random": {"percent": PERCENT, "field": "Target", "seed": SEED},
        "rule_split": {"rule_sql": SPLIT_RULE},
        "sort_split": {"percent": PERCENT, "field": "CreditAmount", "order": 1},
    }
    counts = []
    for method, params in methods.items():
        out = job_dir(spark, method, root)
        sides = split_job(spark, method, table_path(root, TABLE), f"{out}/a", f"{out}/b", **params)
        counts.append((method, sides.a, sides.b))
    return spark.createDataFrame(counts, "method string, n_a bigint, n_b bigint")


# Import, then split


def _imported_test_and_train(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The imported table with an exact 20% of each Target value on side A, picked by the raw row's fingerprint.

    With that key the draw does not depend on how values were converted.  The import
    is written for job ``name`` first: the split reads its input several times, and
    would convert and fingerprint every row each time.
    """
    raw = _credit(spark, root)
    key = "__raw_fingerprint"
    dest = job_dir(spark, name, root) + "/imported"
    import_job(raw.withColumn(key, row_fingerprint_col(raw)), CREDIT_SCHEMA + ((key, "string"),), dest)
    return splits.percent_layered_random(spark.read.parquet(dest), 0.2, "Target", SEED, key=F.col(key)).drop(key)


def import_then_layered_split(spark: SparkSession, root: str) -> DataFrame:
    """Import, then write a 20% test (A) and an 80% train dataset (B), stratified by Target with exact quotas."""
    name = "import_then_layered_split"
    return _written(spark, root, name, _imported_test_and_train(spark, root, name))


def imported_dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per declared column of the imported table: nulls, distinct values and rows of the commonest value."""
    return column_profile(imported(_credit(spark, root), CREDIT_SCHEMA))


def split_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each category value occurs in the test and in the train dataset."""
    return side_balance(_imported_test_and_train(spark, root, "split_balance_report"), CATEGORIES)


def applicant_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each imported application with its applicant's earlier applications and defaults, to predict defaults from."""
    names = ("previous_applications", "previous_defaults", "days_since_previous")
    return with_history(imported(_credit(spark, root), CREDIT_SCHEMA), "id", "year1", F.expr(DEFAULTED), names)


def applicant_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Import, then hold out 20% of the past defaulters and 20% of all other applicants with all their applications.

    Nobody is in both datasets, so a model can't be tested on people it has seen; both sides written.
    """
    conv = imported(_credit(spark, root), CREDIT_SCHEMA)
    labelled = splits.percent_grouped(conv, 0.2, "id", F.count_if(F.expr(DEFAULTED)) > 0, SEED)
    return _written(spark, root, "applicant_holdout_split", labelled, shuffled=True)


def harmonize_credit_categories(spark: SparkSession, root: str) -> DataFrame:
    """The credit table with one spelling per category, written as a dataset to split by strata."""
    base = job_dir(spark, "harmonize_categories", root)
    parquet_sink(harmonize(_credit(spark, root), CATEGORIES, f"{base}/respellings"), f"{base}/data")
    return spark.read.parquet(f"{base}/data")


def normalize_credit_types(spark: SparkSession, root: str) -> DataFrame:
    """The credit table in the canonical types that its source columns map to; columns without one stay as they are."""
    return normalize_types(_credit(spark, root), reported_schema(read_table(spark, root, "loan_source_columns")), unsupported="keep")


def database_table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The columns that the source database reports for the credit table, with the first 100 rows' values."""
    shown = table_preview(_credit(spark, root, with_position=True), 100)
    return source_preview(read_table(spark, root, "loan_source_columns"), shown)


def import_then_sort_split(spark: SparkSession, root: str) -> DataFrame:
    """Import, then hold out the largest 10% by converted CreditAmount (raw fingerprint ties)."""
    raw = _credit(spark, root)
    key = "__raw_fingerprint"
    conv = imported(raw.withColumn(key, row_fingerprint_col(raw)), CREDIT_SCHEMA + ((key, "string"),))
    labelled = splits.sort_split(conv, 0.1, "CreditAmount", order=0, tie_break=[key]).drop(key)
    return _written(spark, root, "import_then_sort_split", labelled, shuffled=True)



# DuckDB statements that state what the queries above return, over views named
# after the tables.  Tests run them next to the Spark queries.

_CREDIT_COLUMNS = [name for name, _ in CREDIT_SCHEMA]
_NUMERIC_COLUMNS = {"DurationInMonth", "CreditAmount", "PresentResidenceSince", "NumberOfCreditsInBank", "NumberOfPeopleMaintenance"}

# The row fingerprint: MD5 of the 23 values joined by '_', with 'None' for null.
CREDIT_FINGERPRINT_SQL = "md5(concat_ws('_', {}))".format(
    ", ".join(
        f"coalesce({c}::varchar, 'None')" if c in _NUMERIC_COLUMNS else f"coalesce({c}, 'None')" for c in _CREDIT_COLUMNS
    )
)

# The 52-bit seeded hash of the fingerprint under seed 10.
CREDIT_SEEDED_HASH_SQL = f"('0x' || substr(md5('10_' || {CREDIT_FINGERPRINT_SQL}), 1, 13))::bigint"

ROW_FINGERPRINT_SQL = f"SELECT *, {CREDIT_FINGERPRINT_SQL} AS row_fingerprint FROM loan_applications"

ROW_INDEX_SQL = f"""
SELECT * EXCLUDE (fp), row_number() OVER (ORDER BY CreditAmount ASC NULLS FIRST, fp) - 1 AS row_index
FROM (SELECT *, {CREDIT_FINGERPRINT_SQL} AS fp FROM loan_applications)
"""

STRATUM_RANK_SQL = f"""
SELECT * EXCLUDE (fp),
       row_number() OVER (PARTITION BY Purpose ORDER BY CreditAmount DESC NULLS LAST, fp) AS stratum_rank,
       count(*) OVER (PARTITION BY Purpose) AS stratum_size
FROM (SELECT *, {CREDIT_FINGERPRINT_SQL} AS fp FROM loan_applications)
"""

SEEDED_SHUFFLE_SQL = f"""
SELECT * EXCLUDE (fp, h), row_number() OVER (ORDER BY h, fp) - 1 AS position
FROM (SELECT *, {CREDIT_FINGERPRINT_SQL} AS fp, {CREDIT_SEEDED_HASH_SQL} AS h FROM loan_applications)
"""

RULE_FILTER_SQL = """
SELECT * FROM loan_applications
WHERE lower(trim(Purpose)) = 'car_new' AND CreditAmount >= 5000.00
"""

RULE_SPLIT_SQL = """
SELECT *, CASE WHEN Housing = 'own' AND DurationInMonth > 24 THEN 'a' ELSE 'b' END AS side
FROM loan_applications
"""

RULE_SPLIT_PAST_DEFAULTERS_SQL = """
SELECT *, CASE WHEN id IN (SELECT id FROM loan_applications WHERE Target = '1' AND id IS NOT NULL) THEN 'a' ELSE 'b' END AS side
FROM loan_applications
"""

RULE_SPLIT_DISTINCT_REST_SQL = """
SELECT *, 'a' AS side FROM loan_applications WHERE Housing = 'own' AND DurationInMonth > 24
UNION ALL
SELECT *, 'b' AS side FROM (
  SELECT * FROM loan_applications
  EXCEPT
  SELECT * FROM loan_applications WHERE Housing = 'own' AND DurationInMonth > 24
)
"""

PERCENT_RANDOM_KEYED_SQL = """
SELECT *, CASE WHEN ('0x' || substr(md5('10_' || coalesce(id, '')), 1, 13))::bigint
                    < floor(0.35 * 4503599627370496) THEN 'a' ELSE 'b' END AS side
FROM loan_applications
"""

PERCENT_LAYERED_RANDOM_SQL = f"""
SELECT * EXCLUDE (fp, h),
       CASE WHEN row_number() OVER (PARTITION BY Purpose ORDER BY h, fp)
                 <= floor(count(*) OVER (PARTITION BY Purpose) * 0.35) THEN 'a' ELSE 'b' END AS side
FROM (SELECT *, {CREDIT_FINGERPRINT_SQL} AS fp, {CREDIT_SEEDED_HASH_SQL} AS h FROM loan_applications)
"""

LAYERED_SPLIT_HOT_STRATUM_SQL = PERCENT_LAYERED_RANDOM_SQL.replace("PARTITION BY Purpose", "PARTITION BY id")


def _sort_split_sql(field: str, direction: str, percent: str) -> str:
    return f"""
SELECT * EXCLUDE (fp),
       CASE WHEN row_number() OVER (ORDER BY {field} {direction}, fp)
                 <= floor(count(*) OVER () * {percent}) THEN 'a' ELSE 'b' END AS side
FROM (SELECT *, {CREDIT_FINGERPRINT_SQL} AS fp FROM loan_applications)
"""


SORT_SPLIT_ASC_SQL = _sort_split_sql("CreditAmount", "ASC NULLS FIRST", "0.35")
SORT_SPLIT_DESC_SQL = _sort_split_sql("CreditAmount", "DESC NULLS LAST", "0.35")
SORT_SPLIT_HOT_TIES_SQL = _sort_split_sql("id", "ASC NULLS FIRST", "0.35")

CAST_FAILURE_REPORT_SQL = """
SELECT column_name, declared_type, failed_values FROM (VALUES
  ('id', 'string', 0), ('Target', 'string', 0), ('AccountStatus', 'string', 0),
  ('DurationInMonth', 'bigint', 0), ('CreditHistory', 'string', 0), ('Purpose', 'string', 0),
  ('CreditAmount', 'double', 0), ('SavingsAccount', 'string', 0), ('Employment', 'string', 0),
  ('InstallmentRate', 'double', (SELECT count(*) FROM loan_applications WHERE InstallmentRate IS NOT NULL
      AND NOT regexp_full_match(trim(InstallmentRate, E' \\t\\n\\r\\x0B\\f'), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))),
  ('PersonalStatus', 'string', 0), ('OtherDebtors', 'string', 0), ('PresentResidenceSince', 'double', 0),
  ('Property', 'string', 0),
  ('Age', 'int', (SELECT count(*) FROM loan_applications WHERE Age IS NOT NULL AND (
      NOT regexp_full_match(trim(Age, E' \\t\\n\\r\\x0B\\f'), '[+-]?[0-9]+(\\.[0-9]+)?')
      OR TRY_CAST(regexp_extract(trim(Age, E' \\t\\n\\r\\x0B\\f'), '^[+-]?[0-9]+') AS INTEGER) IS NULL))),
  ('OtherInstallmentPlans', 'string', 0), ('Housing', 'string', 0), ('NumberOfCreditsInBank', 'double', 0),
  ('Job', 'string', 0), ('NumberOfPeopleMaintenance', 'double', 0), ('Telephone', 'string', 0),
  ('ForeignWorker', 'string', 0),
  ('year1', 'date', (SELECT count(*) FROM loan_applications WHERE year1 IS NOT NULL AND NOT coalesce(
      (regexp_full_match(year1, '[0-9]{4}') AND year1 <> '0000')
      OR (regexp_full_match(year1, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?')
          AND TRY_STRPTIME(substr(year1, 1, 10), '%Y-%m-%d') IS NOT NULL AND substr(year1, 1, 4) <> '0000'), false)))
) AS t(column_name, declared_type, failed_values)
"""

# White space trimmed before numbers are read from text.
_WS = "E' \\t\\n\\r\\x0B\\f'"

# The credit table converted to its declared schema by the import rules.
CREDIT_IMPORT_SQL = f"""
SELECT id, Target, AccountStatus, DurationInMonth, CreditHistory, Purpose,
       CAST(CreditAmount AS DOUBLE) AS CreditAmount, SavingsAccount, Employment,
       CASE WHEN regexp_full_match(trim(InstallmentRate, {_WS}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim(InstallmentRate, {_WS}) AS DOUBLE) END AS InstallmentRate,
       PersonalStatus, OtherDebtors, CAST(PresentResidenceSince AS DOUBLE) AS PresentResidenceSince, Property,
       CASE WHEN regexp_full_match(trim(Age, {_WS}), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(trim(Age, {_WS}), '^[+-]?[0-9]+') AS INTEGER) END AS Age,
       OtherInstallmentPlans, Housing, CAST(NumberOfCreditsInBank AS DOUBLE) AS NumberOfCreditsInBank, Job,
       CAST(NumberOfPeopleMaintenance AS DOUBLE) AS NumberOfPeopleMaintenance, Telephone, ForeignWorker,
       CASE WHEN substr(year1, 1, 4) = '0000' THEN NULL
            WHEN regexp_full_match(year1, '[0-9]{{4}}') THEN TRY_CAST(year1 || '-01-01' AS DATE)
            WHEN regexp_full_match(year1, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?')
            THEN TRY_CAST(substr(year1, 1, 10) AS DATE) END AS year1
FROM loan_applications
"""

IMPORT_LOAN_APPLICATIONS_SQL = CREDIT_IMPORT_SQL

_RAW_KEYED = f"""
SELECT *, {CREDIT_FINGERPRINT_SQL} AS raw_fp, {CREDIT_SEEDED_HASH_SQL} AS raw_h FROM loan_applications
"""

IMPORT_THEN_LAYERED_SPLIT_SQL = f"""
SELECT * EXCLUDE (raw_fp, raw_h),
       CASE WHEN row_number() OVER (PARTITION BY Target ORDER BY raw_h, raw_fp)
                 <= floor(count(*) OVER (PARTITION BY Target) * 0.2) THEN 'a' ELSE 'b' END AS side
FROM ({CREDIT_IMPORT_SQL.replace("FROM loan_applications", ", raw_fp, raw_h FROM (" + _RAW_KEYED + ")")})
"""

IMPORT_THEN_SORT_SPLIT_SQL = f"""
SELECT * EXCLUDE (raw_fp, raw_h),
       CASE WHEN row_number() OVER (ORDER BY CreditAmount DESC NULLS LAST, raw_fp)
                 <= floor(count(*) OVER () * 0.1) THEN 'a' ELSE 'b' END AS side
FROM ({CREDIT_IMPORT_SQL.replace("FROM loan_applications", ", raw_fp, raw_h FROM (" + _RAW_KEYED + ")")})
"""

IMPORT_AND_REGISTER_SQL = """
SELECT count(*)::BIGINT AS num_row, 23::INTEGER AS num_column FROM loan_applications
"""

APPLICANT_HISTORY_FEATURES_SQL = f"""
SELECT *,
       CASE WHEN id IS NOT NULL AND year1 IS NOT NULL THEN count(*) OVER earlier END AS previous_applications,
       CASE WHEN id IS NOT NULL AND year1 IS NOT NULL THEN count(*) FILTER (Target = '1') OVER earlier END AS previous_defaults,
       CASE WHEN id IS NOT NULL THEN date_diff('day', max(year1) OVER earlier, year1) END AS days_since_previous
FROM ({CREDIT_IMPORT_SQL})
WINDOW earlier AS (PARTITION BY id ORDER BY year1 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

APPLICANT_HOLDOUT_SPLIT_SQL = f"""
WITH applicants AS (
  SELECT id, coalesce(bool_or(Target = '1'), false) AS defaulted, ('0x' || substr(md5('10_' || id), 1, 13))::bigint AS h
  FROM loan_applications WHERE id IS NOT NULL GROUP BY id
), held_out AS (
  SELECT id FROM applicants
  QUALIFY row_number() OVER (PARTITION BY defaulted ORDER BY h, id) <= floor(count(*) OVER (PARTITION BY defaulted) * 0.2)
)
SELECT *, CASE WHEN id IN (SELECT id FROM held_out) THEN 'a' ELSE 'b' END AS side FROM ({CREDIT_IMPORT_SQL})
"""

HARMONIZE_CATEGORIES_SQL = """
SELECT * EXCLUDE ({used}) REPLACE ({spellings}) FROM (SELECT *, {counts} FROM loan_applications)
""".format(
    used=", ".join(f"n_{c}" for c in CATEGORIES),
    counts=", ".join(f"count(*) OVER (PARTITION BY {c}) AS n_{c}" for c in CATEGORIES),
    spellings=", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN first_value({c}) OVER "
        f"(PARTITION BY lower(trim({c}, E' \\t\\r\\n')) ORDER BY n_{c} DESC, {c}) END AS {c}"
        for c in CATEGORIES
    ),
)
