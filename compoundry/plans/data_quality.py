"""Checks of the landed rows: duplicates, losses, spelling variants, unreadable cells, file health.

These work on the landed table before or beside cleaning. Group statistics use
map-side reduced aggregates (min/max of structs, conditional counts), so a hot
compound name or a very large file does not funnel its rows through one task.
Where rows must meet their group's first position, the join is a sort-merge
join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compoundry.functions.parsing import (
    BLANK_PATTERN,
    is_blank,
    is_missing_number,
    is_missing_token,
    is_unparseable_number,
    parse_number,
    strip_ws,
)
from compoundry.operators.dedup import first_positions
from compoundry.operators.grouping import join_lookup
from compoundry.operators.quantiles import exact_quantiles
from compoundry.plans.cleaning import iqr_fences, parse_raw
from compoundry.schemas import CSV_COLUMNS, ORDER_COLUMNS, RAW_MEASURES, RAW_TEXT_COLUMNS
from compoundry.session import materialize

_ORDER = list(ORDER_COLUMNS)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (src_file, src_line): repeated deliveries are verbatim copies."""
    return raw.dropDuplicates(_ORDER)


def parsed_lines(raw: DataFrame) -> DataFrame:
    return parse_raw(distinct_lines(raw))


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Names on two or more lines: first line, whether copies disagree, distinct potencies."""
    p = parsed_lines(raw)
    content = F.struct(F.col("smiles"), F.col("target"), *[F.col(m) for m in RAW_MEASURES])
    agg = p.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct(*[F.col(c) for c in _ORDER])).alias("_first"),
        (F.min(content) != F.max(content)).alias("values_differ"),
        F.count_distinct("pIC50").alias("n_distinct_pic50"),
    )
    return agg.where(F.col("n_rows") >= 2).select(
        "name",
        "n_rows",
        F.col("_first.src_file").alias("first_src_file"),
        F.col("_first.src_line").alias("first_src_line"),
        "values_differ",
        "n_distinct_pic50",
    )


def lost_compounds(raw: DataFrame) -> DataFrame:
    """Names whose first line has a blank structure although a later line has a valid one."""
    p = parsed_lines(raw).withColumn("_blank", is_blank("smiles"))
    pos = F.struct(*[F.col(c) for c in _ORDER])
    agg = p.groupBy("name").agg(
        F.min(F.struct(*[F.col(c) for c in _ORDER], F.col("_blank"))).alias("_first"),
        F.count_if(~F.col("_blank")).alias("n_valid_copies"),
        F.min(F.when(~F.col("_blank"), pos)).alias("_valid"),
    )
    return agg.where(F.col("_first._blank") & (F.col("n_valid_copies") > 0)).select(
        "name",
        F.col("_first.src_file").alias("first_src_file"),
        F.col("_first.src_line").alias("first_src_line"),
        F.col("n_valid_copies").cast("long"),
        F.col("_valid.src_file").alias("first_valid_src_file"),
        F.col("_valid.src_line").alias("first_valid_src_line"),
    )


def target_spelling_variants(cleaned: DataFrame) -> DataFrame:
    """Exact target labels that share a trimmed, upper-cased form with another label."""
    per = cleaned.where(F.col("target").isNotNull()).groupBy("target").agg(F.count(F.lit(1)).alias("n_compounds"))
    per = per.withColumn("canonical", F.upper(strip_ws("target")))
    # One row per distinct label: a small table, grouped again by its canonical form.
    groups = per.groupBy("canonical").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    return (
        per.join(groups, "canonical", "inner")
        .select("canonical", "target", "n_compounds")
        .orderBy("canonical", "target")
    )


def name_variants(cleaned: DataFrame) -> DataFrame:
    """Compound names that differ only in case or surrounding white space."""
    named = cleaned.where(F.col("name").isNotNull()).select(
        F.lower(strip_ws("name")).alias("canonical"), "name", "record_id"
    )
    groups = named.groupBy("canonical").agg(F.count_distinct("name").alias("_k")).where(F.col("_k") >= 2)
    return named.join(groups.select("canonical"), "canonical", "left_semi").orderBy("canonical", "name")


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Every landed line that cleaning removes, with the reason and the line kept for its name."""
    p = parsed_lines(raw)
    firsts = first_positions(p, ["name"], _ORDER)
    joined = p.join(firsts, p["name"].eqNullSafe(firsts["name"]), "inner").drop(firsts["name"])
    is_first = (F.col("src_file") == F.col("first_src_file")) & (F.col("src_line") == F.col("first_src_line"))
    reason = F.when(~is_first, F.lit("duplicate_name")).when(is_blank("smiles"), F.lit("blank_structure"))
    out = joined.select(
        "src_file", "src_line", "name", "smiles", reason.alias("reason"), "first_src_file", "first_src_line"
    )
    return out.where(F.col("reason").isNotNull())


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Numeric cells that are neither a number nor a missing token, counted per column and text."""
    lines = distinct_lines(raw)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")) for c in RAW_MEASURES])
    long = lines.select(F.inline(cells)).where(is_unparseable_number("raw_value"))
    return (
        long.groupBy("column", "raw_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("column", F.desc("n_rows"), "raw_value")
    )


def missing_cells_by_column(raw: DataFrame) -> DataFrame:
    """Per CSV column: rows, missing cells, unreadable numeric cells, white-space-only text cells."""
    lines = distinct_lines(raw)
    aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
    for i, c in enumerate(CSV_COLUMNS):
        col = F.col(c)
        if c in RAW_TEXT_COLUMNS:
            missing = col.isNull() | is_missing_token(col)
            aggs += [
                F.count_if(missing).alias(f"m{i}"),
                F.lit(0).cast("long").alias(f"u{i}"),
                F.count_if(~missing & col.rlike(BLANK_PATTERN)).alias(f"b{i}"),
            ]
        else:
            aggs += [
                F.count_if(is_missing_number(col)).alias(f"m{i}"),
                F.count_if(is_unparseable_number(col)).alias(f"u{i}"),
                F.lit(0).cast("long").alias(f"b{i}"),
            ]
        entries.append(
            F.struct(
                F.lit(c).alias("column"), F.col("_rows").alias("n_rows"), F.col(f"m{i}").alias("n_missing"),
                F.col(f"u{i}").alias("n_unparseable"), F.col(f"b{i}").alias("n_blank"),
            )
        )
    return lines.agg(*aggs).select(F.inline(F.array(*entries)))


def file_row_counts(raw: DataFrame) -> DataFrame:
    """Per landed file: lines, repeated deliveries, blank structures, missing potencies, names.

    Names are counted by their exact text; nulls and missing-value tokens such as
    'NA' are no names.
    """
    per_line = raw.groupBy(*_ORDER).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("landed_at").alias("landed_at"),
        F.first("smiles").alias("smiles"),
        F.first("pIC50").alias("pIC50"),
        F.first("name").alias("name"),
    )
    smiles = F.col("smiles")
    blank = smiles.isNull() | is_missing_token(smiles) | smiles.rlike(BLANK_PATTERN)
    return (
        per_line.groupBy("src_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("n_rows"),
            (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_repeated"),
            F.count_if(blank).cast("long").alias("n_blank_smiles"),
            F.count_if(parse_number("pIC50").isNull()).cast("long").alias("n_missing_pic50"),
            F.count_distinct(F.when(~is_missing_token(F.col("name")), F.col("name"))).alias("n_names"),
        )
        .orderBy("src_file")
    )


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """Lines that arrived more than once, and whether all their copies are identical."""
    everything = F.struct(*[F.col(c) for c in raw.columns])
    return (
        raw.groupBy(*_ORDER)
        .agg(F.count(F.lit(1)).alias("n_copies"), (F.min(everything) == F.max(everything)).alias("identical"))
        .where(F.col("n_copies") >= 2)
        .orderBy(*_ORDER)
    )


BATCH_DATE_PATTERN = r"^raw/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def batch_date(key: str = "src_file"):
    """The batch date written in a raw key (raw/YYYY/MM/DD/...); null when absent or invalid."""
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(key, BATCH_DATE_PATTERN, 1),
        F.regexp_extract(key, BATCH_DATE_PATTERN, 2),
        F.regexp_extract(key, BATCH_DATE_PATTERN, 3),
    )
    return F.when(F.col(key).rlike(BATCH_DATE_PATTERN), F.try_to_date(ymd, "yyyy-MM-dd"))


def late_files(raw: DataFrame, min_days: int = 3) -> DataFrame:
    """Files that landed ``min_days`` or more after the midnight (UTC) of their batch date."""
    files = raw.groupBy("src_file").agg(
        F.min("landed_at").alias("landed_at"), F.count_distinct("src_line").alias("n_rows")
    )
    files = files.withColumn("batch_date", batch_date("src_file")).where(F.col("batch_date").isNotNull())
    # Epoch arithmetic keeps the day count independent of the session time zone.
    secs = F.unix_seconds("landed_at") - F.unix_date("batch_date").cast("long") * 86400
    out = files.withColumn("days_late", F.floor(secs / 86400).cast("int")).where(F.col("days_late") >= min_days)
    return out.select("src_file", "batch_date", "landed_at", "days_late", "n_rows").orderBy(
        F.desc("days_late"), "src_file"
    )


LAB_PATTERN = r"/(lab-[^/]+)/"


def lab_quality(raw: DataFrame, late_days: int = 3) -> DataFrame:
    """Per lab (the lab-NN folder of the file key): files, lines and their defects.

    Columns: lab; n_files; n_rows (distinct lines); n_repeated (deliveries beyond
    the first copy of a line); n_blank_smiles; n_missing_pic50; n_unparseable_cells
    (numeric cells that are neither a number nor a missing token); n_late_files
    (landed ``late_days`` or more after their batch date). Keys without a lab
    folder are grouped under a null lab. Aggregated per line, then per file,
    then per lab, each level reduced on the map side.
    """
    unparseable = sum(
        (is_unparseable_number(F.col(c)).cast("int") for c in RAW_MEASURES[1:]),
        is_unparseable_number(F.col(RAW_MEASURES[0])).cast("int"),
    )
    smiles = F.col("smiles")
    per_line = raw.groupBy(*_ORDER).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("landed_at").alias("landed_at"),
        F.first(smiles.isNull() | is_missing_token(smiles) | smiles.rlike(BLANK_PATTERN)).alias("_blank"),
        F.first(parse_number("pIC50").isNull()).alias("_no_pic50"),
        F.first(unparseable).alias("_bad_cells"),
    )
    days = F.floor((F.unix_seconds("landed_at") - F.unix_date("_batch").cast("long") * 86400) / 86400)
    per_file = (
        per_line.groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            (F.sum("_copies") - F.count(F.lit(1))).alias("_repeated"),
            F.count_if("_blank").alias("_blank"),
            F.count_if("_no_pic50").alias("_no_pic50"),
            F.sum("_bad_cells").alias("_bad_cells"),
            F.min("landed_at").alias("landed_at"),
        )
        .withColumn("_batch", batch_date("src_file"))
        .withColumn("_late", F.coalesce(days >= late_days, F.lit(False)))
        .withColumn("lab", F.regexp_extract("src_file", LAB_PATTERN, 1))
        .withColumn("lab", F.when(F.col("lab") != "", F.col("lab")))
    )
    return (
        per_file.groupBy("lab")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("_rows").cast("long").alias("n_rows"),
            F.sum("_repeated").cast("long").alias("n_repeated"),
            F.sum("_blank").cast("long").alias("n_blank_smiles"),
            F.sum("_no_pic50").cast("long").alias("n_missing_pic50"),
            F.sum("_bad_cells").cast("long").alias("n_unparseable_cells"),
            F.count_if("_late").alias("n_late_files"),
        )
        .orderBy(F.asc_nulls_last("lab"))
    )


CONTROL_PREFIX = "CTRL-"


def plate_control_check(raw: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per file: how far its control compounds read from their usual potency, and whether that is out of line.

    A control's usual potency is its median over all files. ``deviation`` is the median of a
    file's differences from it; ``off`` marks files outside the interquartile fences of all
    files' deviations. Files without control readings have a null deviation and ``off``.
    """
    lines = parsed_lines(raw)
    control = F.coalesce(F.col("name").startswith(CONTROL_PREFIX) & F.col("pIC50").isNotNull(), F.lit(False))
    controls = lines.where(control).select("src_file", "name", "pIC50")
    usual = exact_quantiles(controls, ["pIC50"], [0.5], ["usual"], ["name"]).select("name", "usual")
    apart = join_lookup(controls, usual, ["name"]).select("src_file", (F.col("pIC50") - F.col("usual")).alias("apart"))
    deviation = exact_quantiles(apart, ["apart"], [0.5], ["deviation"], ["src_file"]).select("src_file", "deviation")
    files = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(control).alias("n_controls"))
    files = materialize(files.join(deviation, "src_file", "left"), "control-check")
    quartiles = exact_quantiles(files, ["deviation"], [0.25, 0.75], ["q1", "q3"]).first()
    low, high = iqr_fences(quartiles["q1"], quartiles["q3"]) if quartiles else (0.0, 0.0)
    off = (F.col("deviation") < F.lit(low - tolerance)) | (F.col("deviation") > F.lit(high + tolerance))
    return files.select("src_file", "n_lines", "n_controls", "deviation", off.cast("int").alias("off"))
