"""DuckDB reference queries for the ingest jobs, run against views of the input tables."""

from laytime.plans.common_sql import FINITE_SHIPMENTS, LATEST_REPORTS, format_each
from laytime.schema import (
    CATEGORY_FIELDS,
    FIELD_TYPES,
    FIELDS,
    NUMERIC_FIELDS,
    SHIPMENT_TYPES,
)

_NULL_UNLESS_OK = "CASE WHEN status = 'ok' THEN {0} END AS {0}"


def _cast_text_sql(text_expr: str, data_type: str) -> str:
    if data_type == "string":
        return text_expr
    if data_type == "timestamp_ntz":
        pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
        return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN try_strptime({text_expr}, '%Y-%m-%d %H:%M:%S') END"
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        if data_type == "double"
        else r"[+-]?\d+"
    )
    cast_expr = f"TRY_CAST({text_expr} AS {data_type})"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _json_object_sql(text_expr: str) -> str:
    """Build SQL that nulls text unless it is a strict JSON object; DuckDB alone accepts NaN and trailing commas."""
    blanked_strings_expr = (
        rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    )
    return rf"""CASE WHEN json_valid({text_expr}) AND regexp_matches({text_expr}, '^\s*\{{')
                      AND NOT regexp_matches({blanked_strings_expr}, '(?i)nan|inf|,\s*[\]}}]') THEN {text_expr} END"""


def _cast_json_value_sql(json_expr: str, data_type: str) -> str:
    if data_type == "string":
        return f"CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN json_extract_string({json_expr}, '$') END"
    number_expr = f"TRY_CAST(json_extract_string({json_expr}, '$') AS DOUBLE)"
    is_valid = (
        f"{number_expr} = floor({number_expr})"
        if data_type == "int"
        else f"isfinite({number_expr})"
    )
    is_number = f"json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} AND {is_valid} THEN TRY_CAST({number_expr} AS {data_type}) END"


def _json_field_sql(path: str, field_type: str) -> str:
    json_expr = f"json_extract(document, '$.{path}')"
    if field_type == "length":
        return f"CASE WHEN json_type({json_expr}) = 'ARRAY' THEN json_array_length({json_expr})::INT END"
    return _cast_json_value_sql(json_expr, field_type)


EXPORTED_SHIPMENTS = f"""
SELECT * REPLACE (
    {format_each("nullif({0}, '') AS {0}", CATEGORY_FIELDS)},
    {format_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", NUMERIC_FIELDS)})
FROM shipments
"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|),'
_TYPED_CSV_FIELDS = ", ".join(
    f"{_cast_text_sql(f'cells[{index}]', data_type)} AS {name}"
    for index, (name, data_type) in enumerate(SHIPMENT_TYPES.items(), start=1)
)
PARSED_CSV_LINES = f"""
WITH cut AS (
    SELECT line_id, file_name,
           regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN}){{{len(SHIPMENT_TYPES)}}}') AS shaped,
           [nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS cells
    FROM shipment_csv_lines
    WHERE line != '' AND NOT starts_with(line, 'shipment_id,')),
typed AS (
    SELECT *, {_TYPED_CSV_FIELDS} FROM cut),
checked AS (
    SELECT *, CASE WHEN NOT shaped THEN 'bad_shape'
                   WHEN shipment_id IS NULL OR list_count(cells) !=
                       {format_each("({0} IS NOT NULL)::INT", SHIPMENT_TYPES, " + ")}
                        THEN 'bad_value'
                   ELSE 'ok' END AS status
    FROM typed)
SELECT line_id, file_name, status, {format_each(_NULL_UNLESS_OK, SHIPMENT_TYPES)} FROM checked
"""

UPSERTED_SHIPMENTS = f"""
WITH winners AS (
    SELECT * FROM ({PARSED_CSV_LINES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY line_id DESC) = 1)
SELECT {format_each("{0}", SHIPMENT_TYPES)},
       IF(shipment_id IN (SELECT shipment_id FROM shipments), 'updated', 'inserted') AS action, line_id
FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM shipments WHERE shipment_id NOT IN (SELECT shipment_id FROM winners)
"""

MERGED_LABELS = f"""
SELECT shipment_id, s.delayed AS previous_delayed, coalesce(r.delayed, s.delayed) AS delayed, report_id,
       CASE WHEN report_id IS NULL THEN 'no_report'
            WHEN s.delayed IS NULL OR s.delayed NOT IN (0, 1) THEN 'filled'
            WHEN s.delayed = r.delayed THEN 'confirmed'
            ELSE 'corrected' END AS action
FROM shipments s LEFT JOIN {LATEST_REPORTS} r USING (shipment_id)
"""

PARSED_REQUESTS = f"""
WITH bodies AS (SELECT DISTINCT request_id, {_json_object_sql("body")} AS document FROM api_requests),
members AS (
    SELECT *, list_reverse(json_keys(document)) AS names, list_reverse(json_extract(document, '$.*')) AS contents
    FROM bodies),
picked AS (
    SELECT request_id, document, names, {format_each("contents[list_position(names, '{0}')] AS raw_{0}", FIELDS)}
    FROM members),
typed AS (
    SELECT *, {", ".join(f"{_cast_json_value_sql(f'raw_{name}', data_type)} AS {name}" for name, data_type in FIELD_TYPES.items())}
    FROM picked),
checked AS (
    SELECT *, CASE WHEN document IS NULL THEN 'malformed'
                   WHEN NOT list_has_all(names, [{format_each("'{0}'", FIELDS)}]) THEN 'missing_field'
                   WHEN {format_each("({0} IS NULL AND json_type(raw_{0}) != 'NULL')", FIELDS, " OR ")} THEN 'bad_type'
                   ELSE 'ok' END AS status
    FROM typed)
SELECT request_id, status, {format_each(_NULL_UNLESS_OK, FIELDS)} FROM checked
"""

_FORM_TEXT = "trim(coalesce(nullif({0}, ''), '0'), ' ')"
TYPED_FORMS = f"""
WITH typed AS (
    SELECT DISTINCT post_id, {format_each("{0}", CATEGORY_FIELDS)},
           {", ".join(f"{_cast_text_sql(_FORM_TEXT.format(name), FIELD_TYPES[name])} AS {name}" for name in NUMERIC_FIELDS)}
    FROM form_posts),
checked AS (
    SELECT *, CASE {format_each("WHEN {0} IS NULL THEN '{0}'", NUMERIC_FIELDS, " ")} END AS bad_field,
           CASE WHEN bad_field IS NULL THEN 'ok' ELSE 'bad_number' END AS status
    FROM typed)
SELECT post_id, status, bad_field, {format_each(_NULL_UNLESS_OK, FIELDS)} FROM checked
"""

_CATEGORY_UNPIVOT = (
    "SELECT shipment_id, '{0}' AS field_name, {0} AS field_value FROM shipments"
)
DOMAIN_VIOLATIONS = f"""
SELECT *, count(*) OVER (PARTITION BY field_name, field_value) AS value_rows
FROM ({format_each(_CATEGORY_UNPIVOT, CATEGORY_FIELDS, " UNION ALL ")}) v
WHERE field_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM field_options o WHERE o.field_name = v.field_name AND o.option_value = v.field_value)
"""

UTILIZATION_MISMATCHES = f"""
SELECT *, stated_pct - computed_pct AS difference
FROM (SELECT shipment_id, cargo_utilization_pct AS stated_pct,
             CASE WHEN cargo_weight_tons IS NOT NULL AND vessel_capacity_teu != 0
                  THEN greatest(0, least(100, cargo_weight_tons / vessel_capacity_teu * 100)) END AS computed_pct
      FROM {FINITE_SHIPMENTS})
WHERE abs(stated_pct - computed_pct) > 0.1 OR (stated_pct IS NULL) != (computed_pct IS NULL)
"""

SERVING_SETTINGS = f"""
SELECT model_name, family, document IS NOT NULL AS readable,
       {_json_field_sql("project_info.version", "string")} AS version,
       {_json_field_sql("best_model.name", "string")} AS display_name,
       coalesce({_json_field_sql("best_model.optimal_threshold", "double")}, 0.316) AS threshold,
       {_json_field_sql("best_model.test_metrics.recall", "double")} AS test_recall,
       {_json_field_sql('preprocessing.class_weights."1"', "double")} AS delayed_weight,
       {_json_field_sql("preprocessing.numeric_features", "length")} AS numeric_features,
       {_json_field_sql("model_comparison", "length")} AS models_compared
FROM (SELECT *, {_json_object_sql("metadata")} AS document FROM model_registry)
"""
