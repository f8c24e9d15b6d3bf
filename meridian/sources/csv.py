"""CSV sources and sinks.

Readers take an explicit schema (no inference pass), read quoted fields with doubled
quotes, and keep text exactly. ``multi_line`` is needed when quoted fields may hold
line breaks; it makes each file one split, so leave it off for large single files
known to be free of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.operators.joins import small_side
from meridian.session import ensure_checkpoint_dir

# Unquoted empty fields are replaced by this marker while parsing and then read as null, so a
# quoted empty field ("") can stay an empty string. It never appears in the files themselves.
_EMPTY_FIELD = "\u0000<null>\u0000"


def _reader(spark: SparkSession, sep: str, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("nullValue", _EMPTY_FIELD)
    )


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, sep: str = ",", multi_line: bool = True
) -> DataFrame:
    """Headed CSV files bound to ``schema`` by position; empty fields read as null."""
    return _reader(spark, sep, multi_line).schema(schema).csv(paths if isinstance(paths, str) else list(paths))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """New headed UTF-8 CSV folder without a row index; fails when ``path`` exists.

    Values holding the separator, quotes or line breaks are quoted with doubled quotes;
    null is an empty field and the empty string is a quoted empty field, so both read back.
    Blanks around a value are kept.
    """
    (
        df.write.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_tagged_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    rename: Mapping[str, str],
    tag: str,
    tag_pattern: str,
    tag_type: str = "int",
    sep: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Stack CSV files and add a column ``tag`` taken from each file name by ``tag_pattern``."""
    df = read_csv(spark, paths, schema, sep, multi_line)
    tagged = df.withColumn(tag, F.regexp_extract(F.col("_metadata.file_name"), tag_pattern, 1).cast(tag_type))
    return tagged.select(*[F.col(f"`{src}`").alias(dst) for src, dst in rename.items()], tag)


# Yearly journal exports: semicolon separated, year in the file name.
JOURNAL_CSV_SCHEMA = T.StructType([
    T.StructField("Sourceid", T.LongType()),
    T.StructField("Title", T.StringType()),
    T.StructField("%Female", T.StringType()),
    T.StructField("Areas", T.StringType()),
    T.StructField("SJR Best Quartile", T.StringType()),
])
JOURNAL_CSV_NAMES = {
    "Sourceid": "sourceid", "Title": "title", "%Female": "female_pct", "Areas": "areas",
    "SJR Best Quartile": "sjr_best_quartile",
}


def read_yearly_journals(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Yearly ';'-separated journal files, tagged with the year found in each file name."""
    df = read_tagged_csv(spark, paths, JOURNAL_CSV_SCHEMA, JOURNAL_CSV_NAMES, "year", r"((?:19|20)[0-9]{2})", sep=";")
    return df.select("sourceid", "year", "title", "female_pct", "areas", "sjr_best_quartile")


def _header_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """(file, line): the first line with text of every matching file, written once."""
    lines = (
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(root)
        .where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
        .select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("id"), "value")
    )
    ensure_checkpoint_dir(spark)
    first = lines.groupBy("_file").agg(F.min_by("value", "id").alias("line"))
    return first.select("_file", F.ltrim("line", F.lit("\ufeff")).alias("line")).checkpoint()


def read_csv_by_header(
    spark: SparkSession,
    root: str,
    required: Sequence[str],
    rename: Mapping[str, str] | None = None,
    types: Mapping[str, str] | None = None,
    name_prefix: str = "",
    name_suffix: str = ".csv",
    path_column: str = "src_file",
    fill_absent: bool = False,
) -> DataFrame:
    """Read a folder tree of headed CSVs whose headers differ in order, binding columns by name.

    The header, one line, of each file goes into a small name->position table. One scan then
    reads all files positionally and picks each required column by its file's header. Files
    lacking a required column are skipped, or read with nulls there if ``fill_absent`` is set.
    ``path_column`` holds the file path relative to ``root``.
    """
    rename = dict(rename or {})
    types = dict(types or {})
    glob = f"{name_prefix}*{name_suffix}"
    lines = _header_lines(spark, root, glob)
    max_columns = lines.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(max_columns)])
    cells = F.array(*[F.col(f"_c{i}") for i in range(max_columns)])
    # An unnamed header cell (such as an exported row index) reads as null; name it ''.
    names = F.transform(cells, lambda x: F.coalesce(x, F.lit("")))
    parsed = F.from_csv("line", schema.simpleString()[len("struct<"):-1].replace(":", " "), {"quote": '"', "escape": '"'})
    headers = lines.select("_file", parsed.alias("_h")).select("_file", "_h.*").select("_file", names.alias("_names"))
    headers, _ = small_side(headers)
    rows = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
        .option("recursiveFileLookup", True).option("pathGlobFilter", glob)
        .schema(schema).csv(root)
        .withColumn("_file", F.col("_metadata.file_path"))
        .join(headers, "_file")
    )
    positions = {c: F.array_position(F.col("_names"), F.lit(c)) for c in required}
    if not fill_absent:
        rows = rows.where(reduce(and_, [p > 0 for p in positions.values()]))
    root_uri = root.rstrip("/")
    rel = F.regexp_replace(F.col("_file"), r"^.*?" + _escape_regex(root_uri.split("://")[-1]) + "/", "")
    out = [
        F.get(cells, F.nullif(positions[c], F.lit(0)).cast("int") - 1).cast(types.get(c, "string")).alias(rename.get(c, c))
        for c in required
    ]
    return rows.select(*out, rel.alias(path_column))


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
