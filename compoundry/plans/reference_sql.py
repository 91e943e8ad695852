"""Reference SQL (DuckDB dialect) stating what the jobs return, for tests on small tables.

Each text runs over the landed tables registered as views under their names
(``compound_rows``, ``landed_objects``, ``load_log``). They are independent,
single-machine restatements: quantiles are written out as linear interpolation
at position p*(n-1) (lo + (hi - lo) * frac), rounded means use exact decimal
sums, and row numbers use plain window functions.
"""

from __future__ import annotations

from compoundry.schemas import MISSING_TOKENS

# Unicode White_Space characters plus U+001C..U+001F, as an RE2 character class.
_WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
MEASURES = ("pIC50", "logP", "logS", "MW", "TPSA", "HBA", "HBD")
TEXT = ("name", "smiles", "target")
CSV = ("name", "smiles", *MEASURES, "target")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(col: str) -> str:
    s = _strip(col)
    return (
        f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') AND NOT isinf(TRY_CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def _text(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '{_WS}*'))"


def _unparseable(col: str) -> str:
    s = _strip(col)
    return f"({col} IS NOT NULL AND {s} NOT IN ({_TOKENS}) AND NOT regexp_full_match({s}, '{_NUMBER}'))"


def _quantile(table: str, col: str, p: float) -> str:
    """Scalar subquery: exact quantile of ``col`` over ``table`` by linear interpolation."""
    return f"""(SELECT CASE WHEN max(f) = 0 THEN max(vlo) ELSE max(vlo) + (max(vhi) - max(vlo)) * max(f) END FROM (
        SELECT CASE WHEN rn = floor(pos) THEN v END AS vlo, CASE WHEN rn = ceil(pos) THEN v END AS vhi,
               pos - floor(pos) AS f
        FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS rn, {p} * (count(*) OVER () - 1) AS pos
              FROM (SELECT {col} AS v FROM {table} WHERE {col} IS NOT NULL))))"""


def _group_quantiles(table: str, group: str, col: str, probs: dict[str, float]) -> str:
    """(group, n, <name>...) exact quantiles of ``col`` within each group."""
    picks = ", ".join(
        f"""CASE WHEN max(pos_{k}) = floor(max(pos_{k})) THEN max(CASE WHEN rn = floor(pos_{k}) THEN v END)
             ELSE max(CASE WHEN rn = floor(pos_{k}) THEN v END) + (max(CASE WHEN rn = ceil(pos_{k}) THEN v END)
                  - max(CASE WHEN rn = floor(pos_{k}) THEN v END)) * (max(pos_{k}) - floor(max(pos_{k}))) END AS {k}"""
        for k in probs
    )
    poss = ", ".join(f"{p} * (count(*) OVER (PARTITION BY g) - 1) AS pos_{k}" for k, p in probs.items())
    return f"""(SELECT g AS {group}, count(*) AS n, {picks} FROM (
        SELECT g, v, row_number() OVER (PARTITION BY g ORDER BY v) - 1 AS rn, {poss}
        FROM (SELECT {group} AS g, {col} AS v FROM {table} WHERE {col} IS NOT NULL)) GROUP BY g)"""


def _round_ratio(num: str, den: str, digits: int) -> str:
    """round(num/den, digits) half away from zero; num an exact decimal, den a count."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
        f"floor(abs({num}) * {10**digits} / ({den}) + 0.5) / {float(10**digits)} END + 0e0)"
    )


def _mean(col: str, digits: int) -> str:
    return _round_ratio(f"sum(CAST({col} AS DECIMAL(24,6)))", f"count({col})", digits)


def parsed_ctes(source: str = "compound_rows", p: str = "") -> str:
    return f"""{p}lines AS (SELECT DISTINCT * FROM {source}),
{p}parsed AS (
  SELECT src_file, src_line, landed_at, {_text('name')} AS name, {_text('smiles')} AS smiles,
         {', '.join(f'{_num(m)} AS {m}' for m in MEASURES)}, {_text('target')} AS target
  FROM {p}lines)"""


def cleaned_ctes(source: str = "compound_rows", p: str = "") -> str:
    """CTEs ending in ``{p}cleaned``: the 21-column cleaned table over ``source``."""
    imputed = ", ".join(f"coalesce({m}, {_quantile(f'{p}survivors', m, 0.5)}) AS {m.lower()}" for m in MEASURES)
    flags = []
    for c in ("pic50", "logp", "logs", "mw"):
        q1, q3 = _quantile(f"{p}imputed", c, 0.25), _quantile(f"{p}imputed", c, 0.75)
        flags.append(
            f"CASE WHEN {c} < {q1} - 1.5 * ({q3} - {q1}) OR {c} > {q3} + 1.5 * ({q3} - {q1}) THEN 1 ELSE 0 END AS {c}_outlier"
        )
    return f"""{parsed_ctes(source, p)},
{p}firsts AS (SELECT * FROM {p}parsed QUALIFY row_number() OVER (PARTITION BY name ORDER BY src_file, src_line) = 1),
{p}survivors AS (SELECT * FROM {p}firsts WHERE NOT {_blank('smiles')}),
{p}imputed AS (SELECT src_file, src_line, landed_at, name, smiles, {imputed}, target FROM {p}survivors),
{p}scored AS (
  SELECT *,
    CAST((CASE WHEN mw > 500 THEN 1 ELSE 0 END) + (CASE WHEN logp > 5 THEN 1 ELSE 0 END)
       + (CASE WHEN hba > 10 THEN 1 ELSE 0 END) + (CASE WHEN hbd > 5 THEN 1 ELSE 0 END) AS INTEGER) AS lipinski_violations,
    CASE WHEN mw = 0 THEN NULL ELSE pic50 * 1.37::DOUBLE / mw * 1000.0 END AS ligand_efficiency,
    CASE WHEN logs <= -6 THEN 'Insoluble' WHEN logs <= -4 THEN 'Poorly Soluble'
         WHEN logs <= -2 THEN 'Moderately Soluble' WHEN logs > -2 THEN 'Soluble' END AS solubility_class,
    CASE WHEN pic50 <= 7 THEN 'Low' WHEN pic50 <= 8 THEN 'Moderate' WHEN pic50 > 8 THEN 'High' END AS potency_class,
    {', '.join(flags)},
    row_number() OVER (ORDER BY src_file, src_line) AS _n
  FROM {p}imputed),
{p}cleaned AS (
  SELECT name, smiles, pic50, logp, logs, mw, tpsa, hba, hbd, target, lipinski_violations,
         CAST(CASE WHEN lipinski_violations = 0 THEN 1 ELSE 0 END AS INTEGER) AS lipinski_compliant,
         ligand_efficiency, solubility_class, potency_class,
         CAST(pic50_outlier AS INTEGER) AS pic50_outlier, CAST(logp_outlier AS INTEGER) AS logp_outlier,
         CAST(logs_outlier AS INTEGER) AS logs_outlier, CAST(mw_outlier AS INTEGER) AS mw_outlier,
         printf('MOL_%04d', _n) AS record_id, 'validated' AS data_quality
  FROM {p}scored)"""


def _over_cleaned(select: str) -> str:
    return f"WITH {cleaned_ctes()} {select}"


_RAW_COLUMNS = ", ".join(["src_file", "src_line", "landed_at", "name", "smiles", *MEASURES, "target"])

# Cleaning steps.
CLEANED_COMPOUNDS_SQL = _over_cleaned("SELECT * FROM cleaned")
RAW_VALUE_PARSING_SQL = f"""SELECT src_file, src_line, landed_at, {_text('name')} AS name, {_text('smiles')} AS smiles,
  {', '.join(f'{_num(m)} AS {m}' for m in MEASURES)}, {_text('target')} AS target FROM compound_rows"""
FIRST_ROW_PER_NAME_SQL = _over_cleaned(f"SELECT {_RAW_COLUMNS} FROM firsts")
NON_BLANK_STRUCTURES_SQL = f"SELECT * FROM ({RAW_VALUE_PARSING_SQL}) WHERE NOT {_blank('smiles')}"
MEDIAN_IMPUTED_SQL = _over_cleaned(
    f"SELECT src_file, src_line, landed_at, name, smiles, {', '.join(f'{m.lower()} AS {m}' for m in MEASURES)}, target FROM imputed"
)
LIPINSKI_RULES_SQL = _over_cleaned("SELECT name, lipinski_violations, lipinski_compliant FROM cleaned")
LIGAND_EFFICIENCY_SQL = _over_cleaned("SELECT name, ligand_efficiency FROM cleaned")
SOLUBILITY_CLASS_SQL = _over_cleaned("SELECT name, solubility_class FROM cleaned")
POTENCY_CLASS_SQL = _over_cleaned("SELECT name, potency_class FROM cleaned")
OUTLIER_FLAGS_SQL = _over_cleaned("SELECT name, pic50_outlier, logp_outlier, logs_outlier, mw_outlier FROM cleaned")
RECORD_IDS_SQL = _over_cleaned("SELECT name, record_id FROM cleaned")
NORMALIZED_NAMES_SQL = (
    "SELECT src_file, src_line, landed_at, name, smiles, pIC50 AS pic50, logP AS logp, logS AS logs, MW AS mw, "
    "TPSA AS tpsa, HBA AS hba, HBD AS hbd, target FROM compound_rows"
)

# Named queries over the cleaned table.
TARGET_STATISTICS_SQL = _over_cleaned(
    f"""SELECT target, count(*) AS n_compounds, {_mean('pic50', 3)} AS avg_potency,
  round(stddev_samp(pic50), 3) AS std_potency, round(min(pic50), 3) AS min_potency, round(max(pic50), 3) AS max_potency,
  {_mean('logp', 3)} AS avg_lipophilicity, {_mean('mw', 1)} AS avg_mol_weight
FROM cleaned WHERE data_quality = 'validated' GROUP BY target"""
)
DRUG_LIKE_CANDIDATES_SQL = _over_cleaned(
    """SELECT name, target, pic50, logp, logs, mw, tpsa, lipinski_violations, solubility_class, potency_class
FROM cleaned WHERE lipinski_compliant = 1 AND pic50 > 8.0 AND data_quality = 'validated'"""
)
CANDIDATE_SHORTLIST_SQL = _over_cleaned(
    "SELECT name, target, pic50, logp, logs, mw, solubility_class FROM cleaned WHERE lipinski_compliant = 1 AND pic50 > 8.0"
)
_S = "sum(CAST(pic50 AS DECIMAL(24,6))) OVER (PARTITION BY target)"
_N = "count(pic50) OVER (PARTITION BY target)"
TARGET_COMPARISON_SQL = _over_cleaned(
    f"""SELECT name, target, pic50, logp, {_round_ratio(_S, _N, 3)} AS target_avg_potency,
  {_round_ratio(f'(CAST(pic50 AS DECIMAL(24,6)) * {_N} - {_S})', _N, 3)} AS potency_vs_target_avg,
  CAST(rank() OVER (PARTITION BY target ORDER BY pic50 DESC NULLS LAST) AS INTEGER) AS potency_rank
FROM cleaned WHERE data_quality = 'validated'"""
)
SOLUBILITY_PROFILE_SQL = _over_cleaned(
    f"""SELECT solubility_class, count(*) AS n_compounds, {_mean('logp', 3)} AS avg_logp, {_mean('pic50', 3)} AS avg_potency,
  {_mean('mw', 1)} AS avg_mw, CAST(sum(lipinski_compliant) AS BIGINT) AS n_lipinski_pass
FROM cleaned GROUP BY solubility_class"""
)
OUTLIER_LISTING_SQL = _over_cleaned(
    """SELECT name, target, pic50, logp, logs, mw,
  CASE WHEN pic50_outlier = 1 THEN 'YES' ELSE '' END AS pic50_flag, CASE WHEN logp_outlier = 1 THEN 'YES' ELSE '' END AS logp_flag,
  CASE WHEN logs_outlier = 1 THEN 'YES' ELSE '' END AS logs_flag, CASE WHEN mw_outlier = 1 THEN 'YES' ELSE '' END AS mw_flag
FROM cleaned WHERE pic50_outlier = 1 OR logp_outlier = 1 OR logs_outlier = 1 OR mw_outlier = 1"""
)
_METRICS = {
    "Total Compounds": "CAST(count(*) AS VARCHAR)",
    "Validated Records": "CAST(count(*) FILTER (WHERE data_quality = 'validated') AS VARCHAR)",
    "Lipinski Compliant": "CAST(sum(lipinski_compliant) AS VARCHAR)",
    "High Potency (>8.0)": "CAST(sum(CASE WHEN pic50 > 8.0 THEN 1 ELSE 0 END) AS VARCHAR)",
    "Outliers Flagged": "CAST(sum(pic50_outlier + logp_outlier + logs_outlier + mw_outlier) AS VARCHAR)",
    "Unique Targets": "CAST(count(DISTINCT target) AS VARCHAR)",
}


def _metrics_sql(names: tuple[str, ...]) -> str:
    return _over_cleaned(
        " UNION ALL ".join(f"SELECT '{n}' AS metric, {_METRICS[n]} AS value FROM cleaned" for n in names)
    )


QUALITY_METRICS_SQL = _metrics_sql(tuple(_METRICS))
QUALITY_METRICS_SHORT_SQL = _metrics_sql(("Total Compounds", "Lipinski Compliant", "High Potency (>8.0)", "Unique Targets"))
COMPOUND_SUMMARY_SQL = _over_cleaned(
    f"""SELECT target, count(*) AS n_compounds, {_mean('pic50', 3)} AS avg_pic50, {_mean('logp', 3)} AS avg_logp,
  {_mean('logs', 3)} AS avg_logs, {_mean('mw', 1)} AS avg_mw, CAST(sum(lipinski_compliant) AS BIGINT) AS n_lipinski_compliant,
  {_round_ratio('sum(lipinski_compliant) * 100', 'count(*)', 1)} AS pct_lipinski
FROM cleaned GROUP BY target"""
)
POTENCY_RANKING_SQL = _over_cleaned(
    """SELECT record_id, name, target, pic50, logp, logs, lipinski_compliant,
  CAST(rank() OVER (PARTITION BY target ORDER BY pic50 DESC NULLS LAST) AS INTEGER) AS potency_rank
FROM cleaned WHERE data_quality = 'validated'"""
)
TOP_PER_TARGET_SQL = f"""SELECT name, target, pic50, potency_rank FROM ({POTENCY_RANKING_SQL}) WHERE potency_rank <= 3"""
LOAD_COUNT_SQL = _over_cleaned("SELECT count(*) AS n_rows FROM cleaned")
CHART_SOLUBILITY_SQL = _over_cleaned(
    "SELECT solubility_class, count(*) AS n FROM cleaned WHERE data_quality = 'validated' AND solubility_class IS NOT NULL GROUP BY 1"
)
CHART_PROPERTY_SPACE_SQL = _over_cleaned(
    """SELECT record_id, 'logp' AS property, logp AS x, pic50, lipinski_compliant, 5.0::DOUBLE AS cutoff FROM cleaned WHERE data_quality = 'validated'
UNION ALL SELECT record_id, 'mw', mw, pic50, lipinski_compliant, 500.0::DOUBLE FROM cleaned WHERE data_quality = 'validated'"""
)

# Reports.
_SOL = ("Insoluble", "Poorly Soluble", "Moderately Soluble", "Soluble")
_POT = ("Low", "Moderate", "High")
CLASS_CROSSTAB_SQL = _over_cleaned(
    f"""SELECT s.l AS solubility_class, p.l AS potency_class,
  count(c.solubility_class) AS n,
  count(*) FILTER (WHERE c.lipinski_compliant = 1) AS n_compliant
FROM (VALUES {', '.join(f"('{x}')" for x in _SOL)}) s(l) CROSS JOIN (VALUES {', '.join(f"('{x}')" for x in _POT)}) p(l)
LEFT JOIN cleaned c ON c.solubility_class = s.l AND c.potency_class = p.l GROUP BY 1, 2"""
)
LIPINSKI_RULE_BREAKDOWN_SQL = _over_cleaned(
    """SELECT target, count(*) AS n_compounds, count(*) FILTER (WHERE mw > 500) AS n_mw_over_500,
  count(*) FILTER (WHERE logp > 5) AS n_logp_over_5, count(*) FILTER (WHERE hba > 10) AS n_hba_over_10,
  count(*) FILTER (WHERE hbd > 5) AS n_hbd_over_5, count(*) FILTER (WHERE lipinski_violations = 0) AS n_zero,
  count(*) FILTER (WHERE lipinski_violations = 1) AS n_one, count(*) FILTER (WHERE lipinski_violations >= 2) AS n_two_plus
FROM cleaned GROUP BY target"""
)
OUTLIER_COUNTS_BY_TARGET_SQL = _over_cleaned(
    f"""SELECT target, count(*) AS n_compounds, CAST(sum(pic50_outlier) AS BIGINT) AS n_pic50, CAST(sum(logp_outlier) AS BIGINT) AS n_logp,
  CAST(sum(logs_outlier) AS BIGINT) AS n_logs, CAST(sum(mw_outlier) AS BIGINT) AS n_mw,
  count(*) FILTER (WHERE pic50_outlier = 1 OR logp_outlier = 1 OR logs_outlier = 1 OR mw_outlier = 1) AS n_any,
  {_round_ratio('100 * count(*) FILTER (WHERE pic50_outlier = 1 OR logp_outlier = 1 OR logs_outlier = 1 OR mw_outlier = 1)', 'count(*)', 1)} AS pct_any
FROM cleaned GROUP BY target"""
)
_CLEANED_COLS = (
    "name", "smiles", "pic50", "logp", "logs", "mw", "tpsa", "hba", "hbd", "target", "lipinski_violations",
    "lipinski_compliant", "ligand_efficiency", "solubility_class", "potency_class", "pic50_outlier", "logp_outlier",
    "logs_outlier", "mw_outlier", "record_id", "data_quality",
)
QUALITY_TOTALS_SQL = _over_cleaned(
    f"""SELECT * FROM (VALUES ('total_records', (SELECT count(*) FROM cleaned)),
  ('total_features', 21),
  ('missing_values', (SELECT coalesce(sum({' + '.join(f'CASE WHEN {c} IS NULL THEN 1 ELSE 0 END' for c in _CLEANED_COLS)}), 0) FROM cleaned)),
  ('lipinski_compliant', (SELECT coalesce(sum(lipinski_compliant), 0) FROM cleaned)),
  ('outliers_flagged', (SELECT coalesce(sum(pic50_outlier + logp_outlier + logs_outlier + mw_outlier), 0) FROM cleaned))
) t(metric, value)"""
)
CLASS_DISTRIBUTIONS_SQL = _over_cleaned(
    " UNION ALL ".join(
        [f"SELECT 'solubility_class' AS dimension, '{x}' AS label, count(*) FILTER (WHERE solubility_class = '{x}') AS n FROM cleaned" for x in _SOL]
        + [f"SELECT 'potency_class', '{x}', count(*) FILTER (WHERE potency_class = '{x}') FROM cleaned" for x in _POT]
    )
)
_LIMITS = (("name", 100), ("smiles", 500), ("target", 50), ("solubility_class", 30), ("potency_class", 20), ("data_quality", 20))
CONSTRAINT_VIOLATIONS_SQL = _over_cleaned(
    " UNION ALL ".join(
        [
            "SELECT 'unique' AS rule, 'record_id' AS column, coalesce((SELECT sum(k) FROM (SELECT count(*) k FROM cleaned "
            "WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1)), 0) AS n_violations"
        ]
        + [f"SELECT 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM cleaned" for c in ("record_id", "name", "smiles")]
        + [f"SELECT 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM cleaned" for c, n in _LIMITS]
    )
)
OUTLIER_FENCES_SQL = _over_cleaned(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  (SELECT count(*) FROM cleaned WHERE {c} < q1 - 1.5 * (q3 - q1)) AS n_below,
  (SELECT count(*) FROM cleaned WHERE {c} > q3 + 1.5 * (q3 - q1)) AS n_above
FROM (SELECT (SELECT count({c}) FROM cleaned) AS n, {_quantile('cleaned', c, 0.25)} AS q1, {_quantile('cleaned', c, 0.75)} AS q3)"""
        for c in ("pic50", "logp", "logs", "mw")
    )
)
TARGET_QUARTILES_SQL = _over_cleaned(
    f"""SELECT t.target, coalesce(q.n, 0) AS n, q.p25, q.median, q.p75
FROM (SELECT DISTINCT target FROM cleaned) t
LEFT JOIN {_group_quantiles('cleaned', 'target', 'pic50', {'p25': 0.25, 'median': 0.5, 'p75': 0.75})} q
  ON t.target IS NOT DISTINCT FROM q.target"""
)
TARGET_SPELLING_VARIANTS_SQL = _over_cleaned(
    f"""SELECT canonical, target, n_compounds FROM (
  SELECT upper({_strip('target')}) AS canonical, target, count(*) AS n_compounds,
         count(*) OVER (PARTITION BY upper({_strip('target')})) AS k
  FROM cleaned WHERE target IS NOT NULL GROUP BY target) WHERE k >= 2"""
)
NAME_VARIANTS_SQL = _over_cleaned(
    f"""SELECT canonical, name, record_id FROM (
  SELECT lower({_strip('name')}) AS canonical, name, record_id, count(DISTINCT name) OVER (PARTITION BY lower({_strip('name')})) AS k
  FROM cleaned WHERE name IS NOT NULL) WHERE k >= 2"""
)

# Checks of the landed rows.
_PARSED = f"WITH {parsed_ctes()}"
CONFLICTING_DUPLICATES_SQL = f"""{_PARSED}
SELECT name, count(*) AS n_rows, arg_min(src_file, (src_file, src_line)) AS first_src_file,
  arg_min(src_line, (src_file, src_line)) AS first_src_line,
  count(DISTINCT (smiles, target, {', '.join(MEASURES)})) > 1 AS values_differ, count(DISTINCT pIC50) AS n_distinct_pic50
FROM parsed GROUP BY name HAVING count(*) >= 2"""
LOST_COMPOUNDS_SQL = f"""{_PARSED},
f AS (SELECT *, {_blank('smiles')} AS blank,
        row_number() OVER (PARTITION BY name ORDER BY src_file, src_line) AS rn FROM parsed)
SELECT a.name, a.src_file AS first_src_file, a.src_line AS first_src_line,
  (SELECT count(*) FROM f b WHERE b.name IS NOT DISTINCT FROM a.name AND NOT b.blank) AS n_valid_copies,
  (SELECT arg_min(src_file, (src_file, src_line)) FROM f b WHERE b.name IS NOT DISTINCT FROM a.name AND NOT b.blank) AS first_valid_src_file,
  (SELECT arg_min(src_line, (src_file, src_line)) FROM f b WHERE b.name IS NOT DISTINCT FROM a.name AND NOT b.blank) AS first_valid_src_line
FROM f a WHERE a.rn = 1 AND a.blank
  AND EXISTS (SELECT 1 FROM f b WHERE b.name IS NOT DISTINCT FROM a.name AND NOT b.blank)"""
QUARANTINED_ROWS_SQL = f"""{_PARSED},
f AS (SELECT *, first_value(src_file) OVER w AS first_src_file, first_value(src_line) OVER w AS first_src_line
      FROM parsed WINDOW w AS (PARTITION BY name ORDER BY src_file, src_line))
SELECT src_file, src_line, name, smiles,
  CASE WHEN src_file <> first_src_file OR src_line <> first_src_line THEN 'duplicate_name' ELSE 'blank_structure' END AS reason,
  first_src_file, first_src_line
FROM f WHERE src_file <> first_src_file OR src_line <> first_src_line OR {_blank('smiles')}"""
UNPARSEABLE_VALUES_SQL = f"""WITH lines AS (SELECT DISTINCT * FROM compound_rows)
{' UNION ALL '.join(f"SELECT '{m}' AS column, {m} AS raw_value, count(*) AS n_rows FROM lines WHERE {_unparseable(m)} GROUP BY {m}" for m in MEASURES)}"""
_MISSING_TEXT = "({c} IS NULL OR {c} IN (" + _TOKENS + "))"
MISSING_CELLS_BY_COLUMN_SQL = "WITH lines AS (SELECT DISTINCT * FROM compound_rows) " + " UNION ALL ".join(
    (
        f"SELECT '{c}' AS column, count(*) AS n_rows, count(*) FILTER (WHERE {_MISSING_TEXT.format(c=c)}) AS n_missing, "
        f"0::BIGINT AS n_unparseable, count(*) FILTER (WHERE NOT {_MISSING_TEXT.format(c=c)} AND regexp_full_match({c}, '{_WS}*')) AS n_blank FROM lines"
    )
    if c in TEXT
    else (
        f"SELECT '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL OR {_strip(c)} IN ({_TOKENS})), "
        f"count(*) FILTER (WHERE {_unparseable(c)}), 0::BIGINT FROM lines"
    )
    for c in CSV
)
FILE_ROW_COUNTS_SQL = f"""WITH lines AS (SELECT src_file, src_line, count(*) AS copies, min(landed_at) AS landed_at,
    any_value(smiles) AS smiles, any_value(pIC50) AS pic50, any_value(name) AS name FROM compound_rows GROUP BY 1, 2)
SELECT src_file, min(landed_at) AS landed_at, count(*) AS n_rows, sum(copies) - count(*) AS n_repeated,
  count(*) FILTER (WHERE smiles IS NULL OR smiles IN ({_TOKENS}) OR regexp_full_match(smiles, '{_WS}*')) AS n_blank_smiles,
  count(*) FILTER (WHERE ({_num('pic50')}) IS NULL) AS n_missing_pic50,
  count(DISTINCT CASE WHEN name NOT IN ({_TOKENS}) THEN name END) AS n_names
FROM lines GROUP BY src_file"""
REPEATED_DELIVERIES_SQL = """SELECT src_file, src_line, count(*) AS n_copies, count(DISTINCT compound_rows) = 1 AS identical
FROM compound_rows GROUP BY src_file, src_line HAVING count(*) >= 2"""
LATE_FILES_SQL = """SELECT src_file, batch_date, landed_at, days_late, n_rows FROM (
  SELECT src_file, min(landed_at) AS landed_at, count(DISTINCT src_line) AS n_rows,
    TRY_CAST(regexp_extract(src_file, '^raw/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 1) || '-' ||
             regexp_extract(src_file, '^raw/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 2) || '-' ||
             regexp_extract(src_file, '^raw/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 3) AS DATE) AS batch_date,
    CAST(floor((epoch(min(landed_at)) - epoch(CAST(batch_date AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late
  FROM compound_rows GROUP BY src_file)
WHERE batch_date IS NOT NULL AND days_late >= 3"""

# Load bookkeeping.
_DATA_FILE = (
    "(lower(object_key) LIKE '%.csv' AND NOT starts_with(string_split(object_key, '/')[-1], '.') "
    "AND NOT starts_with(string_split(object_key, '/')[-1], '_'))"
)
LANDING_RECONCILIATION_SQL = f"""WITH landed AS (SELECT src_file AS object_key, count(DISTINCT src_line) AS n_rows FROM compound_rows GROUP BY 1),
keys AS (SELECT object_key FROM landed_objects WHERE {_DATA_FILE} UNION SELECT object_key FROM landed)
SELECT k.object_key, o.size_bytes, coalesce(l.n_rows, 0) AS n_rows,
  CASE WHEN o.object_key IS NULL THEN 'not_listed' WHEN l.n_rows IS NULL THEN 'no_rows' ELSE 'ok' END AS status
FROM keys k LEFT JOIN landed_objects o ON o.object_key = k.object_key LEFT JOIN landed l ON l.object_key = k.object_key"""
FILE_LOAD_STATUS_SQL = """WITH a AS (SELECT DISTINCT * FROM load_log)
SELECT object_key, count(DISTINCT run_id) AS n_attempts, count(*) FILTER (WHERE status = 'done') AS n_done,
  count(*) FILTER (WHERE status = 'failed') AS n_failed, count(*) FILTER (WHERE status = 'started') AS n_unfinished,
  arg_max(status, (started_at, run_id)) AS last_status, min(started_at) AS first_started_at, max(ended_at) AS last_ended_at,
  count(*) FILTER (WHERE status = 'done') > 0 AS loaded
FROM a GROUP BY object_key"""
FILES_PENDING_LOAD_SQL = f"""WITH a AS (SELECT DISTINCT * FROM load_log)
SELECT o.object_key, count(DISTINCT a.run_id) AS n_attempts, arg_max(a.status, (a.started_at, a.run_id)) AS last_status,
  arg_max(a.started_at, (a.started_at, a.run_id)) AS last_started_at
FROM landed_objects o LEFT JOIN a ON a.object_key = o.object_key
WHERE {_DATA_FILE.replace('object_key', 'o.object_key')} AND o.size_bytes > 0
  AND o.object_key NOT IN (SELECT object_key FROM load_log WHERE status = 'done')
GROUP BY o.object_key"""
PENDING_FILE_ROWS_SQL = f"""SELECT DISTINCT src_file, src_line, {', '.join(CSV)} FROM compound_rows
WHERE src_file NOT IN (SELECT object_key FROM load_log WHERE status = 'done')"""
_DIFF_COLS = [c for c in _CLEANED_COLS if c != "name"]
CLEANED_TABLE_DIFF_SQL = f"""WITH done_rows AS (
  SELECT * FROM compound_rows WHERE src_file IN (SELECT object_key FROM load_log WHERE status = 'done')),
{cleaned_ctes('done_rows', 'o_')},
{cleaned_ctes('compound_rows', 'n_')},
j AS (SELECT o.name AS o_name, n.name AS n_name, o.record_id AS old_record_id, n.record_id AS new_record_id,
        o.record_id IS NOT NULL AS in_o, n.record_id IS NOT NULL AS in_n,
        {' + '.join(f'(CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN 1 ELSE 0 END)' for c in _DIFF_COLS)} AS k
      FROM o_cleaned o FULL OUTER JOIN n_cleaned n ON o.name IS NOT DISTINCT FROM n.name)
SELECT coalesce(n_name, o_name) AS name,
  CASE WHEN NOT in_o THEN 'added' WHEN NOT in_n THEN 'removed' ELSE 'changed' END AS change,
  old_record_id, new_record_id, CAST(CASE WHEN in_o AND in_n THEN k ELSE 0 END AS INTEGER) AS n_changed_columns
FROM j WHERE NOT in_o OR NOT in_n OR k > 0"""

# Summaries with floating means: pandas-style describe, rounded half to even at 3 decimals.
_SUMMARY = ("pic50", "logp", "logs", "mw", "tpsa")
_STATS = (("count", "cnt"), ("mean", "mean"), ("std", "sd"), ("min", "mn"), ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "mx"))


def _summary_sql(by_target: bool) -> str:
    g = "target, " if by_target else ""
    gk = "target" if by_target else "0"
    # Group key text; a null target is its own group, apart from the empty label.
    gcol = "coalesce(target, chr(0)) || '|' || col" if by_target else "col"
    cols = ", ".join(
        f"round_even(max(CASE WHEN col = '{c}' THEN val END) * 1000, 0) / 1000 + 0e0 AS {c}" for c in _SUMMARY
    )
    stats = " UNION ALL ".join(f"SELECT {g}col, '{s}' AS statistic, {i} AS o, {k} AS val FROM s" for i, (s, k) in enumerate(_STATS))
    quant = _group_quantiles("long", "gcol", "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return _over_cleaned(
        f"""SELECT {g}statistic, {cols} FROM (
  WITH long AS (SELECT {gk} AS gk, col, v, {gcol} AS gcol FROM (
        UNPIVOT (SELECT {g}{', '.join(_SUMMARY)} FROM cleaned) ON {', '.join(_SUMMARY)} INTO NAME col VALUE v)),
  q AS {quant},
  s AS (SELECT {'any_value(l.gk) AS target, ' if by_target else ''}l.col, count(l.v)::DOUBLE AS cnt,
          avg(CAST(l.v AS DECIMAL(24,6)))::DOUBLE AS mean,
          stddev_samp(l.v) AS sd, min(l.v) AS mn, max(l.v) AS mx, any_value(q.q25) AS q25, any_value(q.q50) AS q50,
          any_value(q.q75) AS q75
        FROM long l JOIN q ON q.gcol = l.gcol GROUP BY l.gcol, l.col)
  {stats}) GROUP BY {g}statistic, o"""
    )


NUMERIC_SUMMARY_SQL = _summary_sql(False)
NUMERIC_SUMMARY_BY_TARGET_SQL = _summary_sql(True)
PROPERTY_CORRELATIONS_SQL = _over_cleaned(
    " UNION ALL ".join(
        f"""SELECT '{a}' AS property_a, '{b}' AS property_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0
        AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS pearson_r FROM cleaned"""
        for i, a in enumerate(_SUMMARY)
        for b in _SUMMARY[i + 1:]
    )
)
LIGAND_EFFICIENCY_BY_TARGET_SQL = _over_cleaned(
    f"""SELECT t.target, count(c.ligand_efficiency) AS n, avg(c.ligand_efficiency) AS mean_le, any_value(q.median_le) AS median_le,
  arg_max(c.name, (c.ligand_efficiency, -CAST(substr(c.record_id, 5) AS BIGINT))) FILTER (WHERE c.ligand_efficiency IS NOT NULL) AS best_name,
  max(c.ligand_efficiency) AS best_le
FROM (SELECT DISTINCT target FROM cleaned) t
JOIN cleaned c ON c.target IS NOT DISTINCT FROM t.target
LEFT JOIN {_group_quantiles('cleaned', 'target', 'ligand_efficiency', {'median_le': 0.5})} q ON q.target IS NOT DISTINCT FROM t.target
GROUP BY t.target"""
)
CHART_TARGET_POTENCY_SQL = f"""SELECT target, avg_pic50, CASE WHEN avg_pic50 IS NOT NULL THEN printf('%.2f', avg_pic50) END AS label
FROM ({COMPOUND_SUMMARY_SQL})"""

LAB_QUALITY_SQL = f"""WITH lines AS (
  SELECT src_file, src_line, count(*) AS copies, min(landed_at) AS landed_at,
    bool_or(smiles IS NULL OR smiles IN ({_TOKENS}) OR regexp_full_match(smiles, '{_WS}*')) AS blank,
    bool_or(({_num('pIC50')}) IS NULL) AS no_pic50,
    max({' + '.join(f'CAST({_unparseable(m)} AS INTEGER)' for m in MEASURES)}) AS bad_cells
  FROM compound_rows GROUP BY 1, 2),
files AS (
  SELECT src_file, count(*) AS n_rows, sum(copies) - count(*) AS repeated, count(*) FILTER (WHERE blank) AS blank,
    count(*) FILTER (WHERE no_pic50) AS no_pic50, sum(bad_cells) AS bad_cells, min(landed_at) AS landed_at,
    TRY_CAST(regexp_extract(src_file, '^raw/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/', 1) || '-' ||
             regexp_extract(src_file, '^raw/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/', 2) || '-' ||
             regexp_extract(src_file, '^raw/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/', 3) AS DATE) AS batch_date,
    nullif(regexp_extract(src_file, '/(lab-[^/]+)/', 1), '') AS lab
  FROM lines GROUP BY src_file)
SELECT lab, count(*) AS n_files, sum(n_rows)::BIGINT AS n_rows, sum(repeated)::BIGINT AS n_repeated,
  sum(blank)::BIGINT AS n_blank_smiles, sum(no_pic50)::BIGINT AS n_missing_pic50, sum(bad_cells)::BIGINT AS n_unparseable_cells,
  count(*) FILTER (WHERE floor((epoch(landed_at) - epoch(CAST(batch_date AS TIMESTAMP))) / 86400) >= 3) AS n_late_files
FROM files GROUP BY lab"""
