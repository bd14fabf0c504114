"""SQL fragments that define the cohort inputs, shared by the cohort and
gene-set SQL texts."""

# Strip characters up to U+0020 at both ends of {c}.
TRIM = r"regexp_replace(regexp_replace({c}, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '')"

# The five cancer types that define the cohort.
CANCER_LIST = "'breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma'"

VALID_PATIENTS = (
    "valid AS (SELECT " + TRIM.format(c="patient_id") + " AS patient_id, diseases FROM patients "
    "WHERE " + TRIM.format(c="patient_id") + " <> 'id' AND response IS NOT NULL AND response <> '')"
)

TOKENS = (
    r"tokens AS (SELECT patient_id, unnest(list_filter(regexp_split_to_array(diseases, '[ \t\n\x0B\f\r]+'), "
    r"lambda t: t <> '')) AS disease FROM valid)"
)

CANCER_PAIRS = "pairs AS (SELECT patient_id, disease FROM tokens WHERE disease IN (" + CANCER_LIST + "))"

MARKERS = (
    "markers AS (SELECT " + TRIM.format(c="patient_id") + " AS patient_id FROM gene_expression "
    "WHERE gene_id = 42 AND expression_value > 1250000 AND NOT isnan(expression_value))"
)

OVER = (
    "over AS (SELECT DISTINCT " + TRIM.format(c="patient_id") + " AS patient_id, gene_id FROM gene_expression "
    "WHERE expression_value > 1250000 AND NOT isnan(expression_value))"
)

# One row per valid metadata row naming at least one cancer.
COHORT_ROWS = (
    "cohort AS (SELECT patient_id FROM (SELECT patient_id, row_number() OVER () AS rid, "
    r"list_filter(regexp_split_to_array(diseases, '[ \t\n\x0B\f\r]+'), lambda t: t <> '') AS toks FROM valid) "
    "WHERE list_has_any(toks, [" + CANCER_LIST + "]))"
)
