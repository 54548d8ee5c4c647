"""Keep documents of high quality that are not toxic, by models trained on few labels.

Two views of a document are classified apart: what its text says and looks like, and
what is known of its page.  In each round a view scores all other documents, labels
those it is surest of and hands them to the other view as training examples.  At the
end the scores of both are calibrated together on labelled documents that neither was
trained on.

Low quality shows in a text as a whole, toxicity in few words of an otherwise plain
one.  So each has models of its own: a logistic one over all features, and one that
counts only the features that mark toxic documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleave.llm.frames import documents, fresh_path, same_text_key, stored, text_or_empty
from cleave.llm.shingles import texts_in_chunks, word_hashes
from cleave.sources.parquet import read_table

#: Labelled documents that training may use, at most.
LABELLED = 10_000
#: Hashed words and hashed page facts.
WORD_FEATURES, PAGE_FEATURES = 1 << 16, 1 << 10
#: Standard errors by which a feature must be commoner in documents with a fault to be a mark of it.
MARKED = 3
#: Steps of a first fit, and of one that goes on from an earlier fit.
FIRST_STEPS, MORE_STEPS = 300, 100
#: Documents of either kind that a view hands on in a round, at most, and the least evidence (log-odds) of a sure one.
ROUNDS, TAUGHT_PER_ROUND, SURE = 3, 200, 2


@dataclass
class View:
    """A logistic model over sparse binary features, with the calibration of its scores."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    #: Whether a feature counts as much in a long document as in a short one.
    marks: bool = False

    def scores(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        total = np.bincount(rows, self.weights[features], n)
        return total if self.marks else total / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) for every distinct word of each text."""
    rows, features = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, data, bounds in texts_in_chunks(column):
        words, at = word_hashes(data, bounds)
        row = np.repeat(np.arange(len(at) - 1), np.diff(at))
        pair = np.unique(row * WORD_FEATURES + (words % np.uint64(WORD_FEATURES)).astype(np.int64))
        rows.append(first + pair // WORD_FEATURES)
        features.append(pair % WORD_FEATURES)
    return np.concatenate(rows), np.concatenate(features)


def page_facts() -> list:
    """Hashed facts about a page that don't come from its words."""
    facts = [
        F.concat(F.lit("source "), F.coalesce(F.col("source").cast("string"), F.lit("-"))),
        F.concat(F.lit("language "), F.coalesce(F.col("lang").cast("string"), F.lit("-"))),
        F.concat(F.lit("size "), F.floor(F.log2(F.length(text_or_empty()) + 1)).cast("string")),
    ]
    return [F.pmod(F.xxhash64(x), F.lit(PAGE_FEATURES)) for x in facts]


def text_facts() -> list:
    """Hashed facts about how a text looks, which belong to its words."""
    text = text_or_empty()
    size, words = F.length(text), F.split(text, " ", -1)
    lines = size - F.length(F.translate(text, "\n", "")) + 1

    def share(characters: str):
        """How common some characters are, in steps of a factor two."""
        count = size - F.length(F.translate(text, characters, ""))
        return F.floor(F.log2(1 + 100 * count / F.greatest(size, F.lit(1)))).cast("string")

    facts = [
        F.concat(F.lit("line length "), F.floor(F.log2(size / lines + 1)).cast("string")),
        F.concat(F.lit("marks "), share("#*$%&|<>!")),
        F.concat(F.lit("capitals "), share("ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        F.concat(F.lit("variety "), F.floor(8 * F.size(F.array_distinct(words)) / F.size(words)).cast("string")),
    ]
    return [F.pmod(F.xxhash64(x), F.lit(WORD_FEATURES)) for x in facts]


def fit(rows: np.ndarray, features: np.ndarray, n_features: int, good: np.ndarray, before: View | None = None) -> View:
    """Logistic regression by accelerated gradient steps, from ``before`` if given; both classes weigh the same."""
    n = len(good)
    view = View(before.weights.copy() if before else np.zeros(n_features))
    share = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    norm = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))
    momentum, seen = np.zeros(n_features), np.full(n_features, 1e-8)
    for step in range(MORE_STEPS if before else FIRST_STEPS):
        error = share * (1 / (1 + np.exp(-np.clip(view.scores(rows, features, n), -30, 30))) - good)
        slope = np.bincount(features, (error * norm)[rows], n_features) + 1e-4 * view.weights
        momentum = 0.9 * momentum + 0.1 * slope
        seen = 0.99 * seen + 0.01 * slope**2
        view.weights -= 0.05 * (momentum / (1 - 0.9 ** (step + 1))) / np.sqrt(seen / (1 - 0.99 ** (step + 1)) + 1e-12)
    return view


def fit_marks(rows: np.ndarray, features: np.ndarray, n_features: int, good: np.ndarray, before: View | None = None) -> View:
    """The features that are commoner in bad documents than chance allows, weighed by how much commoner they are."""
    in_good, in_bad = (np.bincount(features[good[rows] == kind], minlength=n_features) + 0.5 for kind in (True, False))
    weight = np.log(in_good / (good.sum() + 1)) - np.log(in_bad / ((~good).sum() + 1))
    return View(np.where(weight < -MARKED * np.sqrt(1 / in_good + 1 / in_bad), weight, 0.0), marks=True)


#: How the models of each target are fitted.
FITS = {"quality": fit, "clean": fit_marks}


def calibrated(views: list[View], scores: np.ndarray, good: np.ndarray) -> list[View]:
    """Set slopes and offsets so that the logistic of the views' summed evidence is a probability.

    ``scores`` has a row per view.  All views are fitted at once: one by one, each
    would hold the share of good documents, and their sum would count it twice.
    """
    x = np.concatenate([scores, np.ones((1, scores.shape[1]))])
    start = np.append(np.ones(len(views)), 0.0)
    at = start

    def loss(at: np.ndarray) -> float:
        return np.logaddexp(0, np.where(good, -1, 1) * (at @ x)).sum() + 5e-4 * ((at - start) ** 2).sum()

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(len(x))
        step = np.linalg.solve(hessian, x @ (p - good) + 1e-3 * (at - start))
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at - step
        if np.abs(step).max() < 1e-6:
            break
    if (at[:-1] < 0).any():
        # The others are fitted again without a view that would count against itself.
        return calibrated(views, scores * (at[:-1] >= 0)[:, None], good)
    return [View(v.weights, a if s.any() else 0.0, at[-1] / len(views), v.marks) for v, a, s in zip(views, at, scores)]


def evidence(view: View, scores: np.ndarray, good: np.ndarray) -> View:
    """The view calibrated so that 0 means it tells nothing about a document, whatever the share of good ones."""
    (alone,) = calibrated([view], scores[None], good)
    prior = np.log((good.sum() + 0.5) / ((~good).sum() + 0.5))
    return View(alone.weights, alone.slope, alone.offset - prior if alone.slope else 0.0, alone.marks)


def unpacked(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of documents whose features are stored as 16-bit numbers."""
    sizes = np.array([len(p) // 2 for p in packed], np.int64)
    return np.repeat(np.arange(len(packed)), sizes), np.frombuffer(b"".join(packed), np.uint16).astype(np.int64)


def featured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` and each view's features of every document, stored so that each round rereads only these."""

    def features(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows, words = word_features(part.column("text"))
                ends = np.searchsorted(rows, np.arange(1, part.num_rows))
                looks = np.array(part.column("looks").to_pylist(), np.uint16).reshape(part.num_rows, -1)
                words = [np.append(w, look).tobytes() for w, look in zip(np.split(words.astype(np.uint16), ends), looks)]
                facts = [np.array(f, np.uint16).tobytes() for f in part.column("facts").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(words, pa.binary()), pa.array(facts, pa.binary())],
                    names=["doc_id", "key", "words", "facts"],
                )

    rows = docs.select(
        F.col("doc_id").cast("long"),
        same_text_key().alias("key"),
        F.col("text").cast("string"),
        F.array(*text_facts()).alias("looks"),
        F.array(*page_facts()).alias("facts"),
    )
    table = rows.mapInArrow(features, "doc_id long, key long, words binary, facts binary")
    return stored(table, fresh_path(docs.sparkSession, "features"))


def surest(keys: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents with the lowest and the highest scores, as many of either kind as one round hands on."""
    keys, at = np.unique(keys, return_index=True)
    scores = scores[at]
    order = np.argsort(scores, kind="stable")
    bad, good = order[scores[order] < -SURE], order[scores[order] > SURE]
    chosen = np.concatenate([bad[:TAUGHT_PER_ROUND], good[::-1][:TAUGHT_PER_ROUND]])
    return keys[chosen], scores[chosen]


def lessons(
    table: DataFrame, models: dict[str, list[View]], known: np.ndarray, learnt: dict[str, list[np.ndarray]]
) -> dict[str, list[tuple[np.ndarray, np.ndarray]]]:
    """For each target and view the keys and scores of what the other view is surest of, among all documents new to it.

    ``known`` are the ids of labelled documents, ``learnt`` the keys handed to each view before.
    """
    shared = table.sparkSession.sparkContext.broadcast((models, known, learnt))

    def candidates(batches):
        models, known, learnt = shared.value
        best = {(target, v): (np.zeros(0, np.int64), np.zeros(0)) for target in models for v in range(2)}
        for batch in batches:
            keys = batch.column("key").to_numpy()
            free = ~np.isin(batch.column("doc_id").fill_null(-(1 << 63)).to_numpy(), known)
            for v, name in enumerate(("words", "facts")):
                rows, features = unpacked(batch.column(name).to_pylist())
                for target, views in models.items():
                    scores = views[v].slope * views[v].scores(rows, features, len(keys)) + views[v].offset
                    new = free & ~np.isin(keys, learnt[target][1 - v])
                    old_keys, old_scores = best[target, v]
                    best[target, v] = surest(np.append(old_keys, keys[new]), np.append(old_scores, scores[new]))
        for (target, v), (keys, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([target] * len(keys), pa.string()), pa.array(np.full(len(keys), v, np.int32)), pa.array(keys), pa.array(scores)],
                names=["target", "view", "key", "score"],
            )

    found = table.mapInArrow(candidates, "target string, view int, key long, score double").distinct()
    by_kind = Window.partitionBy("target", "view", F.col("score") > 0).orderBy(F.desc(F.abs("score")), "key")
    # At most as many rows as one round hands on.
    top = found.withColumn("place", F.row_number().over(by_kind)).where(F.col("place") <= TAUGHT_PER_ROUND).toPandas()

    def of(target: str, view: int) -> tuple[np.ndarray, np.ndarray]:
        rows = top[(top["target"] == target) & (top["view"] == view)].sort_values("key")
        return rows["key"].to_numpy(np.int64), rows["score"].to_numpy(float)

    return {target: [of(target, 1), of(target, 0)] for target in models}


def train(packed: list[list[bytes]], labels: dict[str, np.ndarray], teach: Callable, rounds: int = ROUNDS) -> dict[str, list[View]]:
    """Co-train both views of each target on labelled documents, given as each view's features.

    ``teach`` takes the views of all targets and returns, for each of them, the features
    and labels of documents that the other view is sure of.
    """
    sizes = [WORD_FEATURES, PAGE_FEATURES]
    held_out = np.arange(len(packed[0])) % 4 == 3
    taught = {
        target: [([x for x, out in zip(p, held_out) if not out], good[~held_out]) for p in packed] for target, good in labels.items()
    }

    def fitted(target: str, before: list[View | None]) -> list[View]:
        return [
            FITS[target](*unpacked(examples), size, good, old) for (examples, good), size, old in zip(taught[target], sizes, before)
        ]

    test = [unpacked([x for x, out in zip(p, held_out) if out]) for p in packed]
    truth = {target: good[held_out] for target, good in labels.items()}

    def scores(view: View, v: int) -> np.ndarray:
        return view.scores(*test[v], int(held_out.sum()))

    models = {target: fitted(target, [None, None]) for target in labels}
    for _ in range(rounds):
        # What a view is sure of is judged by documents that it was not trained on.
        teachers = {target: [evidence(view, scores(view, v), truth[target]) for v, view in enumerate(views)] for target, views in models.items()}
        for target, new in teach(teachers).items():
            taught[target] = [(old + more, np.append(good, more_good)) for (old, good), (more, more_good) in zip(taught[target], new)]
            models[target] = fitted(target, models[target])
    return {
        target: calibrated(views, np.stack([scores(view, v) for v, view in enumerate(views)]), truth[target])
        for target, views in models.items()
    }


def combined(models: dict[str, list[View]], packed: list[list[bytes]]) -> np.ndarray:
    """Probability that each document passes the target it is likeliest to fail, from both views' evidence."""
    n, found = len(packed[0]), [unpacked(p) for p in packed]
    totals = [sum(v.slope * v.scores(*x, n) + v.offset for v, x in zip(views, found)) for views in models.values()]
    return 1 / (1 + np.exp(-np.clip(np.min(totals, axis=0), -30, 30)))


def trained(table: DataFrame, labels: DataFrame, labelled: int) -> dict[str, list[View]]:
    """Views trained on the labelled documents whose ids hash lowest and on the surest of all others.

    A target whose labels are all alike has none.
    """
    known = labels.filter("doc_id is not null and quality is not null").select(
        F.col("doc_id").cast("long").alias("labelled_id"),
        (F.col("quality") == 1).cast("int").alias("quality"),
        (F.coalesce(F.col("toxic"), F.lit(0)) == 0).cast("int").alias("clean"),
    )
    first = known.orderBy(F.xxhash64("labelled_id")).limit(labelled)
    chosen = first.groupBy("labelled_id").agg(F.max("quality").alias("quality"), F.max("clean").alias("clean"))
    # At most ``labelled`` rows of three numbers.
    rows = table.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).drop("labelled_id").toPandas()
    rows = rows.sort_values(["doc_id", "key"], kind="stable")
    good = {target: rows[target].to_numpy(np.int64) == 1 for target in FITS}
    good = {target: x for target, x in good.items() if x.any() and not x.all()}
    if not good:
        return {}
    ids = rows["doc_id"].to_numpy(np.int64)
    learnt = {target: [np.zeros(0, np.int64)] * 2 for target in good}

    def teach(models: dict[str, list[View]]) -> dict[str, list[tuple[list[bytes], np.ndarray]]]:
        new = lessons(table, models, ids, learnt)
        wanted = np.unique(np.concatenate([keys for views in new.values() for keys, _ in views])).tolist()
        found = table.filter(F.col("key").isin(wanted)).select("key", "words", "facts").toPandas() if wanted else None
        features = {name: dict(zip(found["key"], found[name])) if wanted else {} for name in ("words", "facts")}
        for target, views in new.items():
            learnt[target] = [np.append(old, keys) for old, (keys, _) in zip(learnt[target], views)]
        return {
            target: [([bytes(features[name][k]) for k in keys.tolist()], scores > 0) for name, (keys, scores) in zip(features, views)]
            for target, views in new.items()
        }

    return train([[bytes(x) for x in rows[name]] for name in ("words", "facts")], good, teach)


def score_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, threshold: float = 0.5) -> DataFrame:
    """Score every document with views trained on ``labels`` (``doc_id``, ``quality``, ``toxic``).

    ``score`` is the lower of two probabilities: that the document has quality 1, and
    that it is not toxic; ``kept`` tells whether it reaches ``threshold``.  Training sees
    at most ``labelled`` labelled documents, and of all others the surest; every row is
    scored.  A null text is an empty one.  Without labels of both kinds for either
    target every document scores 0.5 and is kept.
    """
    table = featured(docs)
    shared = docs.sparkSession.sparkContext.broadcast(trained(table, labels, labelled))

    def score(batches):
        for batch in batches:
            packed = [batch.column(name).to_pylist() for name in ("words", "facts")]
            found = combined(shared.value, packed) if shared.value else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return table.mapInArrow(score, "doc_id long, score double").withColumn("kept", F.col("score") >= threshold)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return score_quality(documents(spark, root), read_table(spark, root, "labels"))
