"""DuckDB reference SQL for the audit queries."""

from tenderlake.queries.shared_sql import (
    NOTICE_COLUMNS,
    LANDED_CTES,
    REFINED_SELECT_LIST,
    STORED_CTES,
    count_objects,
    normalize_text_sql,
    json_integer_at,
)
from tenderlake.schemas import REFINED_SOURCES

_LEAF_PARENTS = {
    "cnpj": "orgaoEntidade.",
    "razaoSocial": "orgaoEntidade.",
    "municipioNome": "unidadeOrgao.",
    "ufSigla": "unidadeOrgao.",
}
_HAS_UNPARSED_VALUE = " OR ".join(
    f"({leaf} IS NULL AND json_type(record, '$.{_LEAF_PARENTS.get(leaf, '')}{leaf}') <> 'NULL')"
    for leaf in map(str.strip, NOTICE_COLUMNS.split(","))
)


def _json_type_name(duckdb_type: str) -> str:
    return f"""CASE WHEN {duckdb_type} = 'VARCHAR' THEN 'string'
        WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower({duckdb_type}) END"""


def _url_parameter(name: str, column: str) -> str:
    return f"'{name}=' || replace(url_encode({column}::VARCHAR), '%20', '+')"


PAGE_VERDICTS = f"""
WITH {LANDED_CTES}
SELECT page_id,
    CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
        WHEN http_status <> 200 OR coalesce(payload, '') = '' THEN 'no_content'
        WHEN NOT json_valid(payload) THEN 'bad_json'
        WHEN json_type(body) <> 'OBJECT' OR json_type(body, '$.data') NOT IN ('ARRAY', 'NULL')
            THEN 'bad_shape'
        WHEN coalesce(len(elements), 0) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
    {count_objects("elements")} AS n_records,
    coalesce(len(elements), 0) - n_records AS n_bad_elements, coalesce(n, 0) AS n_mistyped
FROM answers LEFT JOIN (
    SELECT page_id, count(*) AS n FROM records
    WHERE {_HAS_UNPARSED_VALUE} OR json_type(record, '$.orgaoEntidade') NOT IN ('OBJECT', 'NULL')
        OR json_type(record, '$.unidadeOrgao') NOT IN ('OBJECT', 'NULL')
    GROUP BY ALL
) USING (page_id)"""

MISSING_PAGE_RANGES = f"""
WITH {LANDED_CTES},
expected AS (
    SELECT run_id, unnest(generate_series(1, last_page)) AS pagina FROM (
        SELECT run_id, greatest(max(pagina),
            max({json_integer_at("body", ".totalPaginas")}) FILTER (is_good)) AS last_page
        FROM answers GROUP BY ALL
    )
)
SELECT run_id, min(pagina) AS first_page, max(pagina) AS last_page FROM (
    SELECT *, pagina - row_number() OVER (PARTITION BY run_id ORDER BY pagina) AS island
    FROM expected ANTI JOIN (FROM answers WHERE is_good) USING (run_id, pagina)
) GROUP BY run_id, island"""

UNANSWERED_REQUESTS = f"""
WITH {LANDED_CTES}
SELECT concat_ws('&', {_url_parameter("dataInicial", "data_inicial")},
        {_url_parameter("dataFinal", "data_final")},
        {_url_parameter("codigoModalidadeContratacao", "codigo_modalidade")},
        {_url_parameter("pagina", "pagina")}, {_url_parameter("tamanhoPagina", "tamanho_pagina")},
        {_url_parameter("codigoModoDisputa", "codigo_modo_disputa")}, {_url_parameter("uf", "uf")},
        {_url_parameter("codigoMunicipioIbge", "codigo_municipio_ibge")}) AS request,
    count(*) AS n_attempts, last(http_status ORDER BY fetched_at, page_id) AS last_status
FROM answers GROUP BY request HAVING NOT bool_or(is_good)"""

RUN_AUDITS = f"""
WITH {LANDED_CTES}
SELECT run_id, n_attempts, n_failed, n_records, coalesce(keys, 0) AS n_keys,
    coalesce(moved, 0) AS n_shifted, declared_total,
    coalesce(n_keys >= declared_total, false) AS is_complete
FROM (
    SELECT run_id, count(*) AS n_attempts, count(*) FILTER (NOT is_good) AS n_failed,
        sum({count_objects("elements")})::BIGINT AS n_records,
        max({json_integer_at("body", ".totalRegistros")}) FILTER (is_good) AS declared_total
    FROM answers GROUP BY ALL
) LEFT JOIN (
    SELECT run_id, count(*) AS keys, count(*) FILTER (n_pages > 1) AS moved FROM (
        SELECT run_id, count(DISTINCT pagina) AS n_pages FROM records
        WHERE numeroControlePNCP IS NOT NULL GROUP BY run_id, numeroControlePNCP
    ) GROUP BY ALL
) USING (run_id)"""

PATH_PROFILE = f"""
WITH RECURSIVE {LANDED_CTES},
inner_values AS (
    SELECT page_id, pos, m.key AS path, m.type AS kind, m.value AS value
    FROM records, json_each(record) m
    UNION ALL
    SELECT page_id, pos, v.path || if(kind = 'ARRAY', '[]', '.' || m.key), m.type, m.value
    FROM (FROM inner_values WHERE kind IN ('OBJECT', 'ARRAY')) v, json_each(v.value) m
)
SELECT path, {_json_type_name("kind")} AS json_type, count(*) AS n_values,
    count(DISTINCT (page_id, pos)) AS n_records
FROM inner_values GROUP BY ALL"""

RULE_VIOLATIONS = f"""
WITH {STORED_CTES}
SELECT doc_id, 'key' AS rule FROM stored
WHERE regexp_full_match(numeroControlePNCP, '\\d{{14}}-\\d-\\d+/\\d{{4}}') IS NOT TRUE
UNION ALL SELECT doc_id, 'cnpj' FROM stored WHERE regexp_full_match(cnpj, '\\d{{14}}') IS NOT TRUE
UNION ALL SELECT doc_id, 'uf' FROM stored WHERE regexp_full_match(ufSigla, '[A-Z]{{2}}') IS NOT TRUE
UNION ALL SELECT doc_id, 'date' FROM stored WHERE day IS NULL
UNION ALL SELECT doc_id, 'value' FROM stored WHERE valorTotalEstimado < 0"""

MEMBER_DRIFT = f"""
WITH {STORED_CTES},
seen AS (
    SELECT m.key AS member, {_json_type_name("m.type")} AS json_type, count(*) AS n_docs,
        min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
    FROM stored, json_each(extra) m GROUP BY ALL
)
SELECT *,
    date_trunc('month', first_seen) > (SELECT date_trunc('month', min(ingested_at)) FROM stored)
        AS is_new,
    EXISTS (FROM seen other WHERE other.member = seen.member
        AND other.json_type NOT IN (seen.json_type, 'null')) AS has_other_type
FROM seen"""

_COMPLETENESS_PER_FIELD = " UNION ALL".join(f"""
SELECT '{name}' AS field, count(*) AS n_rows, count(*) - count({name}) AS n_null,
    count(*) FILTER (regexp_full_match({name}::VARCHAR, '[ \\t\\r\\n]*')) AS n_blank,
    count(DISTINCT {name}) AS n_distinct
FROM refined""" for name in REFINED_SOURCES)
FIELD_COMPLETENESS = f"""
WITH {STORED_CTES}, refined AS (SELECT {REFINED_SELECT_LIST} FROM stored) {_COMPLETENESS_PER_FIELD}"""

DUPLICATE_KEYS = """
SELECT numeroControlePNCP, count(*) AS n_copies, count(DISTINCT batch_id) AS n_batches,
    min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM stored_notices WHERE numeroControlePNCP IS NOT NULL GROUP BY ALL HAVING n_copies > 1"""

INSERTS_PER_BATCH = """
SELECT batch_id, min(ingested_at) AS loaded_at, count(*) AS n_inserted,
    count(numeroControlePNCP) FILTER (copy = 1) AS n_new,
    count(numeroControlePNCP) FILTER (copy > 1) AS n_repeated,
    count(*) FILTER (numeroControlePNCP IS NULL) AS n_no_key
FROM (
    SELECT *, row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY doc_id) AS copy
    FROM stored_notices
) GROUP BY ALL"""

REPUBLISHED_NOTICES = f"""
WITH {STORED_CTES}
SELECT numeroControlePNCP, min(numeroControlePNCP) OVER purchase AS group_key,
    count(*) OVER purchase AS group_size
FROM (SELECT *, {normalize_text_sql("objetoCompra")} AS text FROM current)
WHERE cnpj IS NOT NULL AND text <> '' AND valorTotalEstimado IS NOT NULL
WINDOW purchase AS (PARTITION BY cnpj, text, valorTotalEstimado) QUALIFY group_size > 1"""

VALUE_OUTLIERS = f"""
WITH {STORED_CTES},
valued AS (
    SELECT numeroControlePNCP, codigoModalidadeContratacao, valorTotalEstimado AS valor FROM current
    WHERE codigoModalidadeContratacao IS NOT NULL AND valorTotalEstimado > 0
)
SELECT * FROM valued JOIN (
    SELECT codigoModalidadeContratacao, sorted[(len(sorted) + 1) // 2] AS median_valor,
        sorted[(99 * len(sorted) + 99) // 100] AS p99_valor
    FROM (
        SELECT codigoModalidadeContratacao, list(valor ORDER BY valor) AS sorted
        FROM valued GROUP BY ALL
    )
) USING (codigoModalidadeContratacao) WHERE valor > p99_valor"""
