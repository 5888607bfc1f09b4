"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations


def try_parse_json(text_expr: str) -> str:
    return f"CASE WHEN json_valid({text_expr}) THEN {text_expr}::JSON END"


def json_string_at(json_expr: str, path: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '${path}') = 'VARCHAR' THEN {json_expr} ->> '${path}' END"


def json_number_at(json_expr: str, path: str) -> str:
    is_number = f"json_type({json_expr}, '${path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN ({json_expr} ->> '${path}')::DOUBLE END"


def json_integer_at(json_expr: str, path: str, sql_type: str = "BIGINT") -> str:
    number_expr = json_number_at(json_expr, path)
    return f"CASE WHEN {number_expr} % 1 = 0 THEN TRY_CAST({json_expr} ->> '${path}' AS {sql_type}) END"


def join_strings(list_expr: str) -> str:
    return f"coalesce(array_to_string(list_filter({list_expr}, lambda x: x IS NOT NULL), ', '), '')"


def join_strings_at(json_expr: str, path: str) -> str:
    list_expr = f"list_transform(json_extract({json_expr}, '${path}[*]'), lambda e: {json_string_at('e', '')})"
    return join_strings(list_expr)


def normalize_text_sql(text_expr: str) -> str:
    unaccented_lower = (
        f"lower(regexp_replace(strip_accents({text_expr}), '\\p{{M}}', '', 'g'))"
    )
    return f"trim(regexp_replace({unaccented_lower}, '[ \\t\\r\\n]+', ' ', 'g'), ' ')"


def count_objects(list_expr: str) -> str:
    return (
        f"coalesce(len(list_filter({list_expr}, lambda e: json_type(e) = 'OBJECT')), 0)"
    )


def extract_notice_fields(record: str) -> str:
    return f"""
    {json_string_at(record, ".numeroControlePNCP")} AS numeroControlePNCP,
    {json_string_at(record, ".orgaoEntidade.cnpj")} AS cnpj,
    {json_string_at(record, ".orgaoEntidade.razaoSocial")} AS razaoSocial,
    {json_string_at(record, ".unidadeOrgao.municipioNome")} AS municipioNome,
    {json_string_at(record, ".unidadeOrgao.ufSigla")} AS ufSigla,
    {json_string_at(record, ".objetoCompra")} AS objetoCompra,
    {json_number_at(record, ".valorTotalEstimado")} AS valorTotalEstimado,
    {json_string_at(record, ".modalidadeNome")} AS modalidadeNome,
    {json_string_at(record, ".situacaoCompraNome")} AS situacaoCompraNome,
    {json_string_at(record, ".linkSistemaOrigem")} AS linkSistemaOrigem,
    {json_string_at(record, ".dataPublicacaoPncp")} AS dataPublicacaoPncp,
    {json_integer_at(record, ".codigoModalidadeContratacao", "INT")} AS codigoModalidadeContratacao,
    {json_integer_at(record, ".codigoModoDisputa", "INT")} AS codigoModoDisputa,
    {json_string_at(record, ".codigoMunicipioIbge")} AS codigoMunicipioIbge"""


NOTICE_COLUMNS = """numeroControlePNCP, cnpj, razaoSocial, municipioNome, ufSigla, objetoCompra,
    valorTotalEstimado, modalidadeNome, situacaoCompraNome, linkSistemaOrigem, dataPublicacaoPncp,
    codigoModalidadeContratacao, codigoModoDisputa, codigoMunicipioIbge"""

REFINED_SELECT_LIST = """numeroControlePNCP AS id, razaoSocial AS entidade, municipioNome AS municipio,
    ufSigla AS uf, objetoCompra AS descricao, valorTotalEstimado AS valor,
    modalidadeNome AS modalidade, situacaoCompraNome AS status, linkSistemaOrigem AS linkOrigem,
    substr(dataPublicacaoPncp, 1, 10) AS data_publicacao"""

PUBLISHED_IN_2025 = (
    "substr(dataPublicacaoPncp, 1, 10) BETWEEN '2025-01-01' AND '2025-12-31'"
)

TOTAL_VALUE_AGG = "coalesce(sum(valorTotalEstimado), 0) AS total_valor"

# `stored` adds flattened fields, publication date and parsed extra JSON; `current` is the latest row per key.
STORED_CTES = f"""
stored AS (
    SELECT *, orgaoEntidade.cnpj AS cnpj, orgaoEntidade.razaoSocial AS razaoSocial,
        unidadeOrgao.municipioNome AS municipioNome, unidadeOrgao.ufSigla AS ufSigla,
        CASE WHEN regexp_matches(dataPublicacaoPncp, '^\\d{{4}}-\\d\\d-\\d\\d')
            AND NOT starts_with(dataPublicacaoPncp, '0000')
            THEN TRY_CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE) END AS day,
        CASE WHEN json_type({try_parse_json("extra_json")}) = 'OBJECT' THEN extra_json::JSON END AS extra
    FROM stored_notices
),
current AS (
    SELECT * FROM stored WHERE numeroControlePNCP IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY doc_id DESC) = 1
)"""

# `answers` parses the landed pages, `records` explodes them, and `winners` is the latest record per key.
LANDED_CTES = f"""
answers AS (
    SELECT *, coalesce(json_type(body, '$.data') = 'ARRAY', false) AS is_good,
        CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END
            AS elements
    FROM (
        SELECT *, CASE WHEN http_status = 200 THEN {try_parse_json("payload")} END AS body FROM notice_pages
    )
),
records AS (
    SELECT page_id, run_id, pagina, fetched_at, pos, record, {extract_notice_fields("record")}
    FROM (
        SELECT *, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS record
        FROM answers
    )
    WHERE json_type(record) = 'OBJECT'
),
winners AS (
    SELECT * FROM records WHERE numeroControlePNCP IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY numeroControlePNCP ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
)"""


def with_payload_elements(table: str) -> str:
    """Build a query that parses any supported payload shape into ``elements`` (null if invalid)."""
    return f"""
    SELECT *, CASE
        WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
        WHEN json_type(body, '$.data') = 'NULL' THEN []::JSON[]
        WHEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.data') THEN [body]
    END AS elements
    FROM (SELECT *, {try_parse_json("payload")} AS body FROM {table})"""


def explode_records_sql(subquery: str) -> str:
    """Build a query that explodes ``elements`` into one row per JSON object, with its position."""
    return f"""
    SELECT * FROM (
        SELECT *, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS record
        FROM ({subquery})
    ) WHERE json_type(record) = 'OBJECT'"""


UPLOADS_CTE = f"uploads AS ({with_payload_elements('upload_payloads')})"

# Flattened records from the landed university responses.
UNIVERSITY_RECORDS_CTES = f"""
lists AS (
    SELECT *, json_extract({try_parse_json("payload")}, '$[*]') AS elements
    FROM university_responses WHERE http_status = 200
),
entries AS (
    SELECT fetched_at, response_id, pos, {json_string_at("record", ".name")} AS name,
        {json_string_at("record", ".country")} AS country,
        {json_string_at("record", '."state-province"')} AS state_province,
        {join_strings_at("record", ".web_pages")} AS web_pages,
        {join_strings_at("record", ".domains")} AS domains
    FROM ({explode_records_sql("FROM lists")})
)"""

# Deduplicated update requests. `patch` is null unless `new_data` is a JSON object.
PATCHES_CTES = f"""
patches AS (
    SELECT *, CASE WHEN json_type({try_parse_json("new_data")}) = 'OBJECT' THEN new_data::JSON END AS patch
    FROM (SELECT DISTINCT * FROM notice_patches)
)"""


def last_set(path: str, value_expr: str) -> str:
    """Aggregate patches to the last valid value at ``path``, wrapped in a list, or null if unset."""
    is_set = f"json_type(patch, '${path}') = 'NULL' OR {value_expr} IS NOT NULL"
    return f"last([{value_expr}] ORDER BY requested_at, request_id) FILTER ({is_set})"


LAST_PATCH_VALUES = f"""
    {last_set(".situacaoCompraNome", json_string_at("patch", ".situacaoCompraNome"))} AS new_status,
    {last_set(".valorTotalEstimado", json_number_at("patch", ".valorTotalEstimado"))} AS new_value,
    {last_set(".linkSistemaOrigem", json_string_at("patch", ".linkSistemaOrigem"))} AS new_link"""


def patched_value(patch_expr: str, original_expr: str) -> str:
    return (
        f"CASE WHEN {patch_expr} IS NULL THEN {original_expr} ELSE {patch_expr}[1] END"
    )


def apply_changes_sql(notices: str) -> str:
    """Select the status, value and link of deduplicated notices after all patches and deletions."""
    return f"""
SELECT numeroControlePNCP AS id, {patched_value("new_status", "situacaoCompraNome")} AS status,
    {patched_value("new_value", "valorTotalEstimado")} AS valor,
    {patched_value("new_link", "linkSistemaOrigem")} AS linkOrigem
FROM {notices}
LEFT JOIN (SELECT notice_key, {LAST_PATCH_VALUES} FROM patches GROUP BY ALL) changes
    ON changes.notice_key = numeroControlePNCP
ANTI JOIN notice_deletions deletions ON deletions.notice_key = numeroControlePNCP"""
