"""Category labels per host from lookup responses, vendor reports and model labels:
parsing, latest-response selection, merging, majority vote and source agreement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.hosts import host_from_url
from meridian.functions.literals import literal_get
from meridian.operators.joins import small_side

# Vendors whose verdicts vote, in tie-break order (earliest first).
VOTERS = (
    "Ardent", "Bit.Guard", "Kestrel", "Norvale ThreatScope", "Cobalt Verdict",
    "Xenon Verdict Cloud", "Wavelet Scope", "peakmount.io", "Rootline", "kestrel",
)
NOT_A_VOTE = "uncategorized"


def category_codes(text: Column) -> Column:
    """The ``category.categories`` code list of a response; [] when absent or malformed."""
    codes = literal_get(text, "$.category.categories", "array<int>")
    return F.coalesce(codes, F.array().cast("array<int>"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its host and parsed category codes."""
    return responses.select(
        "url",
        host_from_url("url").alias("host"),
        "fetched_at",
        category_codes(F.col("category")).alias("codes"),
        "category",
    )


def latest_per_host(parsed: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each host's response with the latest fetched_at, ties to the greatest category text.

    ``max`` over a struct is a partial aggregate, so a host looked up many times costs
    no more than one row per task before the shuffle.
    """
    best = parsed.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.max(F.struct("fetched_at", "category", *[c for c in cols if c not in ("fetched_at", "category")])).alias("_r")
    )
    return best.select("host", "_r.*")


def decode_codes(latest: DataFrame, dictionary: DataFrame, positions: int = 2, prefix: str = "alpha_") -> DataFrame:
    """Names of the first ``positions`` codes from the code dictionary; null when absent."""
    names, _ = small_side(dictionary.select(F.col("id").alias("_id"), F.col("name").alias("_name")))
    out = latest
    for i in range(positions):
        d = names.select(F.col("_id").alias(f"_id{i}"), F.col("_name").alias(f"{prefix}{i + 1}"))
        out = out.withColumn(f"_c{i}", F.get(F.col("codes"), i)).join(d, F.col(f"_c{i}") == F.col(f"_id{i}"), "left")
    return out.select("host", "fetched_at", *[f"{prefix}{i + 1}" for i in range(positions)])


def vendor_verdicts(reports: DataFrame) -> DataFrame:
    """One (host, vendor, label) row per vendor of each host's latest report.

    Latest is the greatest source file, then row index. A report that does not parse
    (or is empty) leaves one row with null vendor and label, so the host is not lost.
    """
    once = reports.select("row_index", "src_file", "url", "cats").distinct()
    latest = (
        once.withColumn("host", host_from_url("url"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.max(F.struct("src_file", "row_index", "cats")).alias("_r"))
    )
    verdicts = literal_get(F.col("_r.cats"), "$", "map<string,string>")
    return latest.select("host", F.explode_outer(verdicts).alias("vendor", "label"))


def model_label_conflicts(model_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per consistent host, all differing rows of hosts labelled inconsistently)."""
    rows = (
        model_labels.withColumn("host", host_from_url("url"))
        .where(F.col("host").isNotNull())
        .select("host", "cats_base", "cats_gpt")
        .distinct()
    )
    per = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("_n"), F.first("cats_base").alias("cats_base"), F.first("cats_gpt").alias("cats_gpt")
    )
    clean = per.where(F.col("_n") == 1).drop("_n")
    conflicted = rows.join(per.where(F.col("_n") > 1).select("host"), "host")
    return clean, conflicted


def merge_label_sources(model_labels: DataFrame, decoded: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one label row per consistent host with decoded names and a vendor->label map, quarantine)."""
    base, quarantine = model_label_conflicts(model_labels)
    votes = verdicts.where(F.col("vendor").isNotNull()).groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("vendor", "label"))).alias("votes")
    )
    merged = (
        base.join(decoded.select("host", "alpha_1", "alpha_2"), "host", "left")
        .join(votes, "host", "left")
        .withColumn("votes", F.coalesce(F.col("votes"), F.create_map().cast("map<string,string>")))
    )
    return merged.select("host", "cats_base", "cats_gpt", "alpha_1", "alpha_2", "votes"), quarantine


def _ballots(voters: Sequence[str]) -> Column:
    """Voters' labels in voter order, without nulls and non-votes."""
    ballots = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.try_element_at(F.col("votes"), F.lit(v)).alias("label"))
        for i, v in enumerate(voters)
    ])
    return F.filter(ballots, lambda b: b["label"].isNotNull() & (b["label"] != F.lit(NOT_A_VOTE)))


def consensus_columns(voters: Sequence[str] = VOTERS) -> list[Column]:
    """category, source and votes of one merged label row, as column expressions.

    Majority label among voters; ties go to the label voted first; else the model label.
    A per-row projection, so callers can add it to any frame holding ``votes`` and
    ``cats_gpt`` without a join.
    """
    ballots = _ballots(voters)

    def tally(b):
        same = F.filter(ballots, lambda o: o["label"] == b["label"])
        return F.struct(
            F.size(same).alias("n"),
            (-F.array_min(F.transform(same, lambda o: o["pos"]))).alias("first"),
            b["label"].alias("label"),
        )

    winner = F.array_max(F.transform(ballots, tally))
    voted = F.size(ballots) > 0
    return [
        F.when(voted, winner["label"]).otherwise(F.col("cats_gpt")).alias("category"),
        F.when(voted, F.lit("vote")).otherwise(F.lit("model")).alias("source"),
        F.when(voted, winner["n"]).otherwise(F.lit(0)).cast("int").alias("votes"),
    ]


def consensus(merged: DataFrame, voters: Sequence[str] = VOTERS) -> DataFrame:
    """Majority label among voters; ties go to the label voted first; else the model label."""
    return merged.select("host", *consensus_columns(voters))


def label_sources(merged_with_category: DataFrame, voters: Sequence[str] = VOTERS) -> list[tuple[str, Column]]:
    base = [(c, F.col(c)) for c in ("cats_base", "cats_gpt", "alpha_1", "alpha_2")]
    vendors = [(v, F.try_element_at(F.col("votes"), F.lit(v))) for v in voters]
    return base + vendors + [("consensus", F.col("category"))]


def agreement_matrix(merged_with_category: DataFrame, voters: Sequence[str] = VOTERS) -> DataFrame:
    """Hosts on which each ordered pair of sources gives the same non-null label.

    All pairs are counted in one aggregation pass; the result is symmetric with a zero diagonal.
    """
    sources = label_sources(merged_with_category, voters)
    names = [n for n, _ in sources]
    proj = merged_with_category.select(*[c.alias(f"_s{i}") for i, (_, c) in enumerate(sources)])
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1, len(names))]
    counts = proj.agg(*[
        F.count_if(F.col(f"_s{i}").isNotNull() & (F.col(f"_s{i}") == F.col(f"_s{j}"))).alias(f"_p{i}_{j}")
        for i, j in pairs
    ])
    cells = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i == j:
                value = F.lit(0).cast("long")
            else:
                lo, hi = min(i, j), max(i, j)
                value = F.col(f"_p{lo}_{hi}")
            cells.append(F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"), value.alias("matches")))
    return counts.select(F.inline(F.array(*cells)))


def category_site_counts(consensus_rows: DataFrame) -> DataFrame:
    return consensus_rows.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("sites"), F.count_if(F.col("source") == "vote").alias("voted")
    )


def spread_array(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Array column to numbered columns ``prefix1..prefixN``, null padded; N is the longest array.

    Meant for short lists such as the category codes of a host. Null and empty arrays give nulls.
    """
    width = int(df.agg(F.max(F.size(column))).first()[0] or 0)
    return df.select(
        *[c for c in df.columns if c != column],
        *[F.get(F.col(column), i).alias(f"{prefix}{i + 1}") for i in range(max(width, 0))],
    )
