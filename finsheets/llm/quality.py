"""A quality classifier made of few, readable rules over text statistics.

Shallow trees grown on labelled documents propose conjunctions such as
"many doubled marks and few distinct words"; a lasso logistic regression keeps
the few that matter, and their weights are compiled into one Spark column
expression, so scoring a corpus needs nothing but its texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.llm.tables import WORD, read, whole_text
from finsheets.store import stage

#: The classifier is fitted on at most this many labelled documents, drawn by a hash of their ids.
TRAINING_ROWS = 20_000
TREES, TREE_DEPTH = 16, 3
LASSO = 0.0005
ACCEPT_SCORE = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
SEED = 7

STATISTICS = ("words", "word_length", "upper_case", "digits", "marks", "doubled_marks", "lone_marks", "repeated_words",
              "repeats")
Rule = tuple[tuple[str, str, float], ...]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used and wherever Spark moves it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def statistics(text: Column) -> Column:
    """A struct of what the rules can ask about a text; an empty one has 0 everywhere."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    counts = F.struct(
        F.length(text).cast("double").alias("chars"), count(WORD).alias("words"), count(r"\p{Lu}").alias("upper_case"),
        count(r"[0-9]").alias("digits"), count(r"[^\p{L}\p{N}\s]").alias("marks"),
        count(r"([^\p{L}\p{N}\s])\1").alias("doubled_marks"),
        count(r"(?<!\S)[^\p{L}\p{N}\s]++(?!\S)").alias("lone_marks"),
        count(r"(?<!\S)(\S++)\s(?=\1(?!\S))").alias("repeated_words"))

    def shares(c: Column) -> Column:
        words, chars = F.greatest(c.words, F.lit(1.0)), F.greatest(c.chars, F.lit(1.0))
        return F.struct(c.words.alias("words"), (c.chars / words).alias("word_length"),
                        *[(c[name] / chars).alias(name) for name in STATISTICS[2:4]],
                        *[(c[name] / words).alias(name) for name in STATISTICS[4:8]], c.repeated_words.alias("repeats"))
    return _once(counts, shares)


def held_out(id_col: str) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def tree_rules(tree: str, names: list[str]) -> set[Rule]:
    """Each path from the root of a tree, as Spark prints it, to one of its nodes."""
    path, rules = [], set()
    for indent, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", tree, re.M):
        path = path[:len(indent) - 2] if len(indent) > 2 else []
        path.append((names[int(feature)], sign, float(threshold)))
        rules.add(tuple(path))
    return rules


def holds(rule: Rule, known: Column) -> Column:
    return reduce(and_, [known[name] <= value if sign == "<=" else known[name] > value
                         for name, sign, value in rule]).cast("double")


def fit_rules(labelled: DataFrame, label: str = "label") -> tuple[float, dict[Rule, float]]:
    """The intercept and the weight of every rule that the lasso keeps.

    ``labelled`` holds the ``known`` statistics and a ``label`` of 0 or 1.  With only one kind of
    label, or none, there are no rules and the score is that label (1 without any).
    """
    low, high = labelled.agg(F.min(label), F.max(label)).first()
    if low == high:
        return (-20.0 if high == 0 else 20.0), {}
    names = list(STATISTICS)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(labelled.select(label, "known.*"))
    forest = RandomForestClassifier(labelCol=label, numTrees=TREES, maxDepth=TREE_DEPTH, seed=SEED,
                                    featureSubsetStrategy="0.5").fit(data)
    rules = sorted(set().union(*[tree_rules(tree.toDebugString, names) for tree in forest.trees]))
    if not rules:
        return 20.0, {}
    held = labelled.select(label, *[holds(rule, F.col("known")).alias(f"rule_{i}") for i, rule in enumerate(rules)])
    data = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=LASSO, maxIter=100).fit(data)
    return float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}


def score(text: Column, intercept: float, weights: dict[Rule, float]) -> Column:
    """The probability that a text is good, as one expression; null counts as empty."""
    total = lambda known: reduce(add, [holds(rule, known) * w for rule, w in weights.items()], F.lit(intercept))
    return _once(statistics(whole_text(text)), lambda known: F.lit(1.0) / (F.lit(1.0) + F.exp(-total(known))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> tuple[float, dict[Rule, float]]:
    """Fits the rules on at most ``TRAINING_ROWS`` labelled documents outside the held-out fold."""
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
              .groupBy(F.col(id_col).alias("__id")).agg(F.min(label_col).cast("double").alias("__label"))
              .orderBy(F.xxhash64(F.lit(SEED), "__id"), "__id").limit(TRAINING_ROWS))
    learned = docs.join(F.broadcast(chosen), docs[id_col] == F.col("__id"))
    known = statistics(whole_text(text_col)).alias("known")
    return fit_rules(stage(docs.sparkSession, learned.select(F.col("__label").alias("label"), known), "labelled"))


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             accept: float = ACCEPT_SCORE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; null texts count as empty."""
    model = train(docs, labels, id_col, text_col)
    scored = docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col), *model).alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= accept).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             accept: float = ACCEPT_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score at least ``accept``."""
    return docs.where(score(F.col(text_col), *train(docs, labels, id_col, text_col)) >= accept)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document of ``documents``, learned from ``labels``."""
    return classify(read(spark, folder, "documents"), read(spark, folder, "labels"))
