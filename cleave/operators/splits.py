"""The ways to split a dataset in two.

Every method returns the input rows, each exactly once, plus a side column
holding ``'a'`` or ``'b'``; writing the two sides is the job of
:func:`cleave.plans.split_jobs.write_sides`.  Quotas are ``floor(n * p)``,
computed exactly from the decimal text of ``p`` (``0.29`` of 100 rows is 29).

=====================  ==========================================================
method                 side A
=====================  ==========================================================
percent_split          the first ``floor(N * p)`` rows in a given (or input) order
percent_random         each row with probability ``p``; by a seeded key hash when
                       a key is given, else by ``rand(seed)``
percent_layered        the last ``floor(n * p)`` rows of each stratum in order
percent_layered_random exactly ``floor(n * p)`` rows of each stratum, by seed
percent_grouped        all rows of exactly ``floor(n * p)`` groups of each stratum, by seed
rule_split             rows where a SQL predicate is true (false or NULL go to B)
sort_split             the first ``floor(N * p)`` rows by a field, ascending
                       (NULLs first) or descending (NULLs last)
=====================  ==========================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_FLOOR, Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleave.config import fresh_name, fresh_names, shared_dir
from cleave.functions.hashing import HASH_BITS, column, hash_threshold, row_fingerprint_col, seeded_hash, to_decimal
from cleave.operators.filters import select_by_rule
from cleave.operators.ranking import (
    BROADCAST_ROWS,
    INPUT_FILE,
    INPUT_ROW,
    drop_input_columns,
    input_position,
    rank_within,
)

# Pass as ``order_by`` to use the order of a Parquet scan: file path, then row in file.
INPUT_ORDER = "input"

# Ranges in which the rows of a stratum are counted to find where its quota ends.
RANGES = 1 << 16

# Sampled rows from which a sort split guesses where its cut lies, and the share of them kept on either side of the guess.
SAMPLED = 10_000
MARGIN = 0.02

# Rows from which on ranking them takes a second task, and so on up to as many as Spark shuffles to.
RANKED_ROWS = 100_000

# Rows among which one task looks for copies at most, and the share of all rows from which on a range of hashes is taken to hold copies.
DISTINCT_ROWS = 500_000
COPIED_SHARE = 1_000


def check_percent(percent) -> Decimal:
    if isinstance(percent, bool):
        raise ValueError("percent must be a number in [0, 1]")
    p = to_decimal(percent)
    if not p.is_finite() or p < 0 or p > 1:
        raise ValueError(f"percent must be in [0, 1], got {percent!r}")
    return p


def quota(n: int, percent) -> int:
    """``floor(n * p)`` in exact decimal arithmetic."""
    return int((Decimal(n) * check_percent(percent)).to_integral_value(rounding=ROUND_FLOOR))


def quota_col(size: Column, percent) -> Column:
    """``floor(size * p)`` as an exact decimal expression."""
    p = check_percent(percent)
    return F.floor(size.cast("decimal(20,0)") * F.lit(p))


def _side(cond: Column, side_col: str) -> Column:
    return F.when(cond, F.lit("a")).otherwise(F.lit("b")).alias(side_col)


def _orders(order_by: Sequence[Column | str]) -> list[Column]:
    return [column(o).asc() if isinstance(o, str) else o for o in order_by]


def _check_side_col(df: DataFrame, side_col: str) -> None:
    if side_col in df.columns:
        raise ValueError(f"input already has a column named {side_col!r}; pick another side_col")


def percent_split(
    df: DataFrame,
    percent,
    order_by: str | Sequence[Column | str] = INPUT_ORDER,
    side_col: str = "side",
) -> DataFrame:
    """Side A is the first ``floor(N * p)`` rows in ``order_by``; B is the rest.

    With ``order_by=INPUT_ORDER`` the frame must come from
    :func:`cleave.sources.parquet.parquet_scan` with ``with_position=True``; the
    position then costs one metadata-only count and no shuffle.
    """
    _check_side_col(df, side_col)
    check_percent(percent)
    if isinstance(order_by, str) and order_by == INPUT_ORDER:
        pos = fresh_name(df, "pos")
        placed, n = input_position(df, pos)
        k = quota(n, percent)
        cols = [column(c) for c in df.columns if c not in (INPUT_FILE, INPUT_ROW)]
        return placed.select(*cols, _side(F.col(pos) < F.lit(k), side_col))
    pos = fresh_name(df, "pos")
    ranked, n = rank_within(df, _orders(order_by), rank_col=pos, base=0)
    k = quota(n, percent)
    return ranked.select(*[column(c) for c in df.columns], _side(F.col(pos) < F.lit(k), side_col))


def percent_random(
    df: DataFrame,
    percent,
    seed: int,
    key: Column | None = None,
    side_col: str = "side",
) -> DataFrame:
    """Each row goes to A with probability ``p`` under ``seed``.

    With a text ``key`` the draw is the seeded MD5 hash, so rows with equal keys
    share a side and the result does not depend on partitioning, order or
    batching (it also works on a streaming frame).  Without a key the draw is the
    hash of the row's place in its file, if ``df`` carries its input position, so
    that every pass over the files agrees; else it is ``rand(seed)``, which may
    change with partitioning.
    """
    _check_side_col(df, side_col)
    check_percent(percent)
    if key is None and INPUT_FILE in df.columns:
        key = F.concat_ws("#", F.col(INPUT_FILE), F.col(INPUT_ROW).cast("string"))
    if key is not None:
        cond = seeded_hash(seed, key) < F.lit(hash_threshold(percent))
    else:
        cond = F.rand(int(seed)) < F.lit(float(check_percent(percent)))
    return df.select(*[column(c) for c in df.columns], _side(cond, side_col))


def percent_layered(
    df: DataFrame,
    percent,
    field: str | Sequence[str],
    order_by: str | Sequence[Column | str] = INPUT_ORDER,
    side_col: str = "side",
) -> DataFrame:
    """In each stratum of ``n`` rows, A is the last ``floor(n * p)`` rows in ``order_by``.

    ``order_by`` lists ascending sort keys (or ``INPUT_ORDER``); the rows that
    sort last win.  NULL is a stratum of its own, and a stratum with
    ``n * p < 1`` goes wholly to B.
    """
    _check_side_col(df, side_col)
    fields = [field] if isinstance(field, str) else list(field)
    if isinstance(order_by, str) and order_by == INPUT_ORDER:
        pos = fresh_name(df, "pos")
        placed, n = input_position(df, pos)
        base_cols = [c for c in df.columns if c not in (INPUT_FILE, INPUT_ROW)]
        from_end = drop_input_columns(placed).withColumn(pos, F.lit(n - 1) - F.col(pos))
        return _lowest(from_end, percent, fields, pos, n, [], base_cols, side_col)
    reverse = [_reverse(o) for o in order_by]
    return _layered(df, percent, fields, reverse, list(df.columns), side_col)


def percent_layered_random(
    df: DataFrame,
    percent,
    field: str | Sequence[str],
    seed: int,
    key: Column | None = None,
    side_col: str = "side",
    in_order: bool = False,
) -> DataFrame:
    """Exactly ``floor(n * p)`` rows of each stratum go to A, picked by ``seed``.

    Rows are ranked within their stratum by the seeded hash of ``key`` (the row
    fingerprint by default), then by the key; the first quota go to A.  With
    ``in_order`` the frame comes in the order of strata and ranks.
    """
    _check_side_col(df, side_col)
    fields = [field] if isinstance(field, str) else list(field)
    k = key if key is not None else row_fingerprint_col(drop_input_columns(df))
    key_name, draw = fresh_names(df, "key", "draw")
    drawn = df.withColumn(key_name, k).withColumn(draw, seeded_hash(seed, F.col(key_name)))
    base_cols = [c for c in df.columns if c not in (INPUT_FILE, INPUT_ROW)]
    if in_order:
        labelled = _lowest(drawn, percent, fields, draw, 1 << HASH_BITS, [key_name], [*base_cols, draw, key_name], side_col)
        order = [*[column(f).asc_nulls_first() for f in fields], F.col(draw).asc(), F.col(key_name).asc()]
        return _in_order(labelled, order).drop(draw, key_name)
    return _lowest(drawn, percent, fields, draw, 1 << HASH_BITS, [key_name], base_cols, side_col)


def percent_grouped(
    df: DataFrame,
    percent,
    group: str,
    stratum: Column,
    seed: int,
    side_col: str = "side",
) -> DataFrame:
    """Whole groups go to A, exactly ``floor(n * p)`` of each stratum's ``n`` groups, picked by ``seed``.

    ``stratum`` is an aggregate over a group's rows.  Groups are ranked within
    their stratum by the seeded hash of their value as text, then by that text, so
    neither repeated rows nor their order matter.  Rows without a group go to B.
    """
    _check_side_col(df, side_col)
    name, layer = fresh_names(df, "group", "stratum")
    groups = df.where(column(group).isNotNull()).groupBy(column(group).alias(name)).agg(stratum.alias(layer))
    labelled = percent_layered_random(groups, percent, layer, seed, key=F.col(name).cast("string"), side_col=side_col)
    # Written down, because Spark splits the hot side of a join only if neither side comes out of another join.
    shared_dir(df.sparkSession)
    held_out = labelled.where(F.col(side_col) == "a").select(name).checkpoint()
    joined = df.join(held_out, column(group) == F.col(name), "left")
    return joined.select(*[column(c) for c in df.columns], _side(F.col(name).isNotNull(), side_col))


def _layered(df, percent, fields, order, base_cols, side_col):
    check_percent(percent)
    rank, size = fresh_name(df, "rank"), fresh_name(df, "size")
    ranked, _ = rank_within(
        df, order, [column(f) for f in fields], rank_col=rank, size_col=size
    )
    cond = F.col(rank) <= quota_col(F.col(size), percent)
    return ranked.select(*[column(c) for c in base_cols], _side(cond, side_col))


def _lowest(df, percent, fields, number, end, ties, base_cols, side_col):
    """A holds each stratum's quota of rows with the lowest ``number``, from 0 to below ``end``, then by ``ties``.

    Rows are counted by stratum and range of numbers, which settles the side of
    whole ranges.  Only rows of the range inside which a stratum's quota ends are
    ranked one by one, so the table itself is neither sorted nor stored.  It is read
    more than once instead, and must be the same each time.  Rows without a number
    come first.
    """
    check_percent(percent)
    layers = [fresh_name(df, f"layer{i}") for i in range(len(fields))]
    start, held, before, wanted, last, missing = fresh_names(df, "start", "held", "before", "wanted", "last", "missing")
    width = max(1, -(-end // RANGES))
    ranged = df.withColumn(start, F.coalesce(F.col(number) - F.col(number) % F.lit(width), F.lit(-1)))
    counts = ranged.groupBy(*[column(f).alias(layer) for f, layer in zip(fields, layers)], F.col(start).alias(last)).agg(F.count("*").alias(held))
    stratum = Window.partitionBy(*layers)
    so_far = F.sum(held).over(stratum.orderBy(last).rowsBetween(Window.unboundedPreceding, 0))
    cuts = (
        counts.select("*", (so_far - F.col(held)).alias(before), quota_col(F.sum(held).over(stratum), percent).cast("bigint").alias(wanted))
        .where((F.col(before) < F.col(wanted)) & (F.col(wanted) <= F.col(before) + F.col(held)))
        .select(*layers, last, held, (F.col(wanted) - F.col(before)).alias(missing))
    )
    # Written down, because Spark splits the hot side of a join only if neither side is still to be grouped.
    shared_dir(df.sparkSession)
    cuts = cuts.checkpoint()
    divided = F.col(missing) < F.col(held)
    n_cuts, n_divided = cuts.agg(F.count("*"), F.count_if(divided)).first()
    same = [column(f).eqNullSafe(F.col(layer)) for f, layer in zip(fields, layers)]
    joined = ranged.join(F.broadcast(cuts) if n_cuts <= BROADCAST_ROWS else cuts, same, "left")
    cols = [column(c) for c in base_cols]
    # Strata without a quota have no last range: all their rows go to B.
    side = _side(F.col(start) <= F.col(last), side_col)
    if not n_divided:
        return joined.select(*cols, side)
    open_rows = F.coalesce((F.col(start) == F.col(last)) & divided, F.lit(False))
    settled = joined.where(~open_rows).select(*cols, side)
    rank = fresh_name(joined, "rank")
    ranked = _ranked_once(joined.where(open_rows), [F.col(c).asc() for c in (number, *ties)], layers, rank)
    return settled.unionByName(ranked.select(*cols, _side(F.col(rank) <= F.col(missing), side_col)))


def _ranked_once(rows, order, layers, rank):
    """``rows`` with their rank, computed once although sorting reads them twice.

    Few rows come in few partitions.  A sort of them together with the others would
    take many nearly empty partitions for skew, and read the fuller ones once more.
    """
    rows = rows.persist(StorageLevel.DISK_ONLY)
    tasks = min(1 + rows.count() // RANKED_ROWS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranked, _ = rank_within(rows, order, layers, rank_col=rank, ranges=tasks)
    rows.unpersist()
    return ranked


def _in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted; equal rows, however many, may spread over several tasks."""
    salt = fresh_name(df, "salt")
    return df.withColumn(salt, F.monotonically_increasing_id()).sort(*order, F.col(salt).asc()).drop(salt)


def _reverse(o: Column | str) -> Column:
    if isinstance(o, str):
        return column(o).desc_nulls_last()
    raise TypeError("percent_layered takes column names as order_by; the last rows win")


def _judged(df: DataFrame, rule_sql: str | Column, flag: str, view: str | None, judged_by: Sequence[str]) -> DataFrame:
    """``df`` with a column ``flag`` that is true where the rule is."""
    if view is None:
        rule = F.expr(rule_sql) if isinstance(rule_sql, str) else rule_sql
        return df.withColumn(flag, F.coalesce(rule, F.lit(False)))
    if not judged_by:
        return select_by_rule(df, df, view, flag, rule_sql, where=False)
    # Distinct rows are combined within tasks first, so a value that a large share of
    # all rows hold is judged once.  They are written down, or Spark would move the
    # rule in front of the grouping; so are the verdicts, because Spark splits the hot
    # side of a join only if neither side comes out of another join.
    shared_dir(df.sparkSession)
    distinct = df.select(*[column(c) for c in judged_by]).distinct().checkpoint()
    true = select_by_rule(distinct, df, view, flag, rule_sql, where=True).checkpoint()
    names = fresh_names(df, *[f"judged{i}" for i in range(len(judged_by))])
    true = true.toDF(*names).withColumn(flag, F.lit(True))
    same = [df[f"`{c.replace('`', '``')}`"].eqNullSafe(true[n]) for c, n in zip(judged_by, names)]
    return df.join(true, same, "left").drop(*names).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def rule_split(
    df: DataFrame,
    rule_sql: str | Column,
    distinct_rest: bool = False,
    side_col: str = "side",
    view: str | None = None,
    judged_by: Sequence[str] = (),
) -> DataFrame:
    """A holds rows where the rule is true; B holds rows where it is false or NULL.

    ``rule_sql`` is any Spark SQL predicate over the columns.  With
    ``distinct_rest=True`` side B keeps each distinct remaining row once
    (the set-difference form); side A always keeps repeats.

    With ``view``, the rule is SQL text that may query the whole input under that
    name, as in ``id IN (SELECT id FROM loans GROUP BY id HAVING max(amount) > 9000)``.  If
    such a rule looks at few columns of the row itself, name them in ``judged_by``:
    each distinct combination is then judged once.
    """
    _check_side_col(df, side_col)
    flag = fresh_name(df, "holds")
    flagged = _judged(df, rule_sql, flag, view, judged_by)
    if not distinct_rest:
        return flagged.select(*[column(c) for c in df.columns], _side(F.col(flag), side_col))
    side_a = flagged.where(F.col(flag)).drop(flag)
    side_b = _distinct(flagged.where(~F.col(flag)).drop(flag))
    return side_a.withColumn(side_col, F.lit("a")).unionByName(side_b.withColumn(side_col, F.lit("b")))


def _distinct(df: DataFrame) -> DataFrame:
    """Each distinct row once, while no task holds more than its share of them.

    ``distinct`` gathers the distinct rows of each input task before it deals them, and
    a task over a large, well compressed file holds very many.  Here rows are dealt
    first.  Only those whose hash lies in a range with very many rows, which are copies
    of a few, are combined within their tasks, so that they don't all meet in one.
    """
    if df.isStreaming:
        return df.distinct()
    held = fresh_name(df, "held")
    cols = [column(c) for c in df.columns]
    place = F.pmod(F.xxhash64(*cols), F.lit(RANGES))
    counts = df.groupBy(place.alias(fresh_name(df, "place"))).agg(F.count("*").alias(held)).persist()
    n = counts.agg(F.sum(held)).first()[0] or 0
    copied = [r[0] for r in counts.where(F.col(held) > max(DISTINCT_ROWS // COPIED_SHARE, n // COPIED_SHARE)).collect()]
    counts.unpersist()
    tasks = -(-n // DISTINCT_ROWS)
    enough = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.where(~place.isin(copied)).repartition(*([] if enough else [tasks]), *cols).distinct()
    return dealt.unionByName(df.where(place.isin(copied)).distinct()) if copied else dealt


def sort_split(
    df: DataFrame,
    percent,
    field: str | Column | Sequence[str | Column],
    order: int = 1,
    tie_break: Sequence[Column | str] | None = None,
    side_col: str = "side",
) -> DataFrame:
    """A is the first ``floor(N * p)`` rows by ``field``; B is the rest.

    ``order=1`` sorts ascending with NULLs first, ``order=0`` descending with
    NULLs last.  ``tie_break`` (ascending; the row fingerprint by default)
    decides membership among rows tied on the field at the cut.
    """
    _check_side_col(df, side_col)
    if order not in (0, 1):
        raise ValueError("order must be 1 (ascending) or 0 (descending)")
    fields = field if isinstance(field, (list, tuple)) else [field]
    keys = [column(f) if isinstance(f, str) else f for f in fields]
    primary = [k.asc_nulls_first() if order == 1 else k.desc_nulls_last() for k in keys]
    base_cols = [c for c in df.columns if c not in (INPUT_FILE, INPUT_ROW)]
    work = df
    if tie_break is None:
        tb = fresh_name(df, "tie")
        work = df.withColumn(tb, row_fingerprint_col(drop_input_columns(df)))
        ties = [F.col(tb).asc()]
    else:
        ties = _orders(tie_break)
    labelled = _first(work, percent, keys, order == 1, primary + ties, side_col)
    return _in_order(labelled, primary + ties).select(*[column(c) for c in [*base_cols, side_col]])


def _first(df, percent, keys, ascending, order, side_col):
    """A holds the first ``floor(N * p)`` rows in ``order``, which begins with ``keys``.

    A sample tells between which two values the cut should lie.  Rows outside them are
    counted and settled by their value; only those between are ranked one by one.
    Should the cut lie elsewhere, all rows are ranked.
    """
    value, low, high, rank = fresh_names(df, "value", "low", "high", "rank")
    # Structs compare like sorted rows: null comes first.
    valued = df.withColumn(value, F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]))
    shared_dir(df.sparkSession)
    n = df.count()
    wanted = quota(n, percent)
    sample = valued.select(value).sample(min(1.0, SAMPLED / max(n, 1)), seed=0)
    place = float(check_percent(percent)) if ascending else 1 - float(check_percent(percent))
    sampled = sample.agg(F.sort_array(F.collect_list(value)).alias(value))
    bounds = sampled.select(
        *[F.get(value, F.floor(F.size(value) * F.lit(place + d)).cast("int")).alias(b) for d, b in ((-MARGIN, low), (MARGIN, high))]
    ).checkpoint()
    joined = valued.crossJoin(F.broadcast(bounds))
    # A bound beyond the sample is null and settles nothing.
    below, above = F.coalesce(F.col(value) < F.col(low), F.lit(False)), F.coalesce(F.col(value) > F.col(high), F.lit(False))
    before, after = (below, above) if ascending else (above, below)
    n_before, n_after = joined.agg(F.count_if(before), F.count_if(after)).first()
    cols = [column(c) for c in df.columns]
    if not n_before <= wanted <= n - n_after:
        ranked, _ = rank_within(df, order, rank_col=rank)
        return ranked.select(*cols, _side(F.col(rank) <= F.lit(wanted), side_col))
    settled = joined.where(before | after).select(*cols, _side(before, side_col))
    ranked = _ranked_once(joined.where(~(before | after)).select(*cols), order, [], rank)
    return settled.unionByName(ranked.select(*cols, _side(F.col(rank) <= F.lit(wanted - n_before), side_col)))
