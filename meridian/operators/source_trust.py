"""How far each label source can be trusted, judged by its agreement with the others.

Hosts are first reduced to the pattern in which their sources agree. The patterns are few, so
the rounds that weigh the sources run over their counts and never read the hosts again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.labels import VOTERS
from meridian.session import ensure_checkpoint_dir

FULL_WEIGHT = 1000
MAX_ROUNDS = 20
NO_LABELS = ("", "uncategorized", "others")
COLUMN_SOURCES = ("cats_base", "cats_gpt", "alpha_1", "alpha_2")


def source_labels(merged: DataFrame, voters: Sequence[str] = VOTERS) -> DataFrame:
    """(host, given): each host's labels as an array of (source, label), ``source`` being its number.

    Labels are trimmed and lower-cased; texts that stand for no label are left out.
    """
    given = [F.col(c) for c in COLUMN_SOURCES] + [F.try_element_at("votes", F.lit(v)) for v in voters]
    labels = F.array(*[
        F.struct(F.lit(i).alias("source"), F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")).alias("label"))
        for i, c in enumerate(given)
    ])
    return merged.select("host", F.filter(labels, lambda x: x["label"].isNotNull() & ~x["label"].isin(*NO_LABELS)).alias("given"))


def _heaviest(given: Column, weights: Column) -> Column:
    """The label with the greatest total weight among ``given``, ties to the smallest label."""
    names = F.array_sort(F.array_distinct(F.transform(given, lambda x: x["label"])))

    def total(label: Column) -> Column:
        same = F.filter(given, lambda x: x["label"] == label)
        return F.aggregate(same, F.lit(0), lambda sofar, x: sofar + F.get(weights, x["source"]))

    totals = F.transform(names, total)
    return F.get(names, F.array_position(totals, F.array_max(totals)).cast("int") - 1)


def _weights(values: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])


def source_reliability(labelled: DataFrame, sources: Sequence[str] = (*COLUMN_SOURCES, *VOTERS)) -> DataFrame:
    """(source, labels, agreed, weight) of every source, from the hosts that two or more sources label.

    All sources start with the full weight. In each round a source agrees on a host if it gives
    the label that weighs most among the host's other sources; its new weight is the share of
    its labels on which it agrees, in thousandths. Rounds end when no weight changes.
    """
    spark = labelled.sparkSession
    ensure_checkpoint_dir(spark)
    names = F.array_sort(F.array_distinct(F.transform("given", lambda x: x["label"])))
    # A label's rank within its host keeps the order of ties and forgets the text.
    ranked = F.transform("given", lambda x: F.struct(x["source"].alias("source"), F.array_position(names, x["label"]).alias("label")))
    patterns = labelled.where(F.size("given") > 1).groupBy(ranked.alias("given")).agg(F.count(F.lit(1)).alias("hosts")).checkpoint()
    ballots = patterns.select("hosts", "given", F.explode("given").alias("own"))
    others = F.filter("given", lambda x: x["source"] != F.col("own.source"))
    weights, figures = [FULL_WEIGHT] * len(sources), {}
    for _ in range(MAX_ROUNDS):
        agrees = _heaviest(others, _weights(weights)) == F.col("own.label")
        counted = ballots.groupBy("own.source").agg(F.sum("hosts"), F.coalesce(F.sum(F.when(agrees, F.col("hosts"))), F.lit(0)))
        figures = {source: (labels, agreed) for source, labels, agreed in counted.collect()}  # one row per source
        before, weights = weights, [
            FULL_WEIGHT * figures[i][1] // figures[i][0] if i in figures else 0 for i in range(len(sources))
        ]
        if weights == before:
            break
    rows = [(name, *figures.get(i, (0, 0)), weights[i]) for i, name in enumerate(sources)]
    return spark.createDataFrame(rows, "source string, labels long, agreed long, weight int")


def trusted_labels(labelled: DataFrame, weights: Mapping[str, int], sources: Sequence[str] = (*COLUMN_SOURCES, *VOTERS)) -> DataFrame:
    """(host, label): the label with the greatest total weight of every host that has one."""
    by_number = _weights([weights[name] for name in sources])
    return labelled.where(F.size("given") > 0).select("host", _heaviest(F.col("given"), by_number).alias("label"))
