"""Expected results of the read queries, in DuckDB SQL."""

from tenderlake.queries.shared_sql import (
    NOTICE_COLUMNS,
    PUBLISHED_IN_2025,
    LANDED_CTES,
    STORED_CTES,
    try_parse_json,
    normalize_text_sql,
    join_strings,
    json_number_at,
    json_string_at,
    json_integer_at,
)

_LISTING_COLUMNS = (
    "doc_id, numeroControlePNCP, ufSigla, dataPublicacaoPncp, valorTotalEstimado"
)

ALL_DOCUMENTS = f"WITH {STORED_CTES} SELECT doc_id, batch_id, ingested_at, {NOTICE_COLUMNS}, extra_json FROM stored"

DOCUMENTS_BY_NOTICE_KEY = (
    f"{ALL_DOCUMENTS} WHERE numeroControlePNCP = '00900100000180-1-000000000/2024'"
)

DOCUMENTS_BY_AGENCY = f"{ALL_DOCUMENTS} WHERE cnpj = '00900100000180'"

FIRST_SUSPENDED_DOCUMENTS = f"""
WITH {STORED_CTES}
SELECT {_LISTING_COLUMNS} FROM stored WHERE situacaoCompraNome = 'Suspensa' ORDER BY doc_id LIMIT 100"""

DOCUMENTS_WITH_DISPUTE_MODE = f"""
WITH {STORED_CTES}
SELECT {_LISTING_COLUMNS} FROM stored
WHERE {PUBLISHED_IN_2025} AND codigoModalidadeContratacao = 6 AND codigoModoDisputa = 0"""

DOCUMENTS_BY_MUNICIPALITY = f"""
WITH {STORED_CTES}
SELECT {_LISTING_COLUMNS}, codigoModoDisputa FROM stored
WHERE {PUBLISHED_IN_2025} AND codigoModalidadeContratacao = 8 AND ufSigla = 'PE'
    AND codigoMunicipioIbge = '2690001'"""

THIRD_SEARCH_PAGE = f"""
WITH {STORED_CTES}
SELECT row_number() OVER (ORDER BY dataPublicacaoPncp, numeroControlePNCP NULLS LAST, doc_id)
    AS row_no, {_LISTING_COLUMNS}
FROM stored WHERE {PUBLISHED_IN_2025} AND codigoModalidadeContratacao = 6 QUALIFY row_no BETWEEN 21 AND 30"""

_SEARCH_RESULT_COLUMNS = """source, source_id, pos, numeroControlePNCP, dataPublicacaoPncp, situacaoCompraNome,
    valorTotalEstimado"""

_DATE_SEARCH_CTES = f"""
{STORED_CTES}, {LANDED_CTES},
dated AS (
    SELECT 'stored' AS source, doc_id AS source_id, 0 AS pos, {NOTICE_COLUMNS} FROM stored
    UNION ALL SELECT 'landed', page_id, pos, {NOTICE_COLUMNS} FROM records
)"""

_ROW_NO = """row_number() OVER (
    ORDER BY dataPublicacaoPncp, numeroControlePNCP NULLS LAST, source, source_id, pos) AS row_no"""

NUMBERED_DATE_SEARCH = f"""
WITH {_DATE_SEARCH_CTES}
SELECT {_ROW_NO}, (row_no - 1) // 50 + 1 AS pagina, {_SEARCH_RESULT_COLUMNS}
FROM dated WHERE {PUBLISHED_IN_2025} AND codigoModalidadeContratacao = 6 AND ufSigla = 'PE'"""

NOTICES_FOR_MONTH = f"""
WITH {_DATE_SEARCH_CTES}
SELECT {_SEARCH_RESULT_COLUMNS} FROM dated
WHERE left(dataPublicacaoPncp, 10) BETWEEN '2025-03-01' AND '2025-03-31'
    AND codigoModalidadeContratacao = 6"""

PAGE_AFTER_MIDPOINT = f"""
WITH {_DATE_SEARCH_CTES}
SELECT {_ROW_NO}, {_SEARCH_RESULT_COLUMNS} FROM dated
WHERE left(dataPublicacaoPncp, 10) BETWEEN '2024-01-01' AND '2025-12-31'
    AND codigoModalidadeContratacao = 6
QUALIFY (row_no - 1) // 50 = count(*) OVER () // 100 + 1"""

DOCUMENTS_MATCHING_COMPOUND_FILTER = f"""
WITH {STORED_CTES}
SELECT {_LISTING_COLUMNS}, situacaoCompraNome FROM stored
WHERE valorTotalEstimado >= 100000 AND valorTotalEstimado < 5000000
    AND ufSigla IN ('PE', 'BA', 'SP')
    AND coalesce(situacaoCompraNome, '') NOT IN ('Anulada', 'Revogada')
    AND (linkSistemaOrigem IS NULL
        OR translate(substr(objetoCompra, 1, 12), 'REGISTOD', 'registod') = 'registro de ')"""

DOCUMENTS_WITH_UNTYPED_VALUES = f"""
WITH {STORED_CTES}
SELECT doc_id, numeroControlePNCP, {json_string_at("extra", ".processo")} AS processo FROM stored
WHERE json_type(extra, '$.srp') = 'BOOLEAN' AND (extra ->> '$.srp') = 'true'
    AND {json_number_at("extra", ".amparoLegal.codigo")} = 18"""

DOCUMENTS_BY_FIELD_PRESENCE = f"""
WITH {STORED_CTES}
SELECT doc_id, numeroControlePNCP, {json_string_at("extra", ".processo")} AS processo,
    {json_integer_at("extra", ".anoCompra")} AS anoCompra
FROM stored
WHERE json_type(extra, '$.srp') = 'BOOLEAN' AND (extra ->> '$.srp') = 'false'
    AND {json_number_at("extra", ".amparoLegal.codigo")} = 18
    AND coalesce(json_type(extra, '$.orgaoSubRogado'), 'NULL') = 'NULL'"""

DOCUMENTS_WITH_ARRAY_FIELDS = f"""
WITH {STORED_CTES}
SELECT * FROM (
    SELECT doc_id, numeroControlePNCP,
        coalesce(len(list_filter(json_extract(extra, '$.fontesOrcamentarias[*]'),
            lambda fund: {json_number_at("fund", ".codigo")} = 2)), 0)::INT AS n_matching_funds,
        coalesce(len(list_filter(json_extract(extra, '$.etiquetas[*]'),
            lambda tag: {json_string_at("tag", "")} = 'urgente')), 0) > 0 AS is_urgent
    FROM stored
) WHERE n_matching_funds > 0 OR is_urgent"""

PROMOTED_FIELDS = f"""
WITH {STORED_CTES}
SELECT doc_id, {json_string_at("extra", ".processo")} AS processo,
    CASE WHEN json_type(extra, '$.srp') = 'BOOLEAN' THEN (extra ->> '$.srp') = 'true' END AS srp,
    {json_number_at("extra", ".valorTotalHomologado")} AS valor_homologado,
    {json_integer_at("extra", ".amparoLegal.codigo")} AS amparo_codigo,
    {json_integer_at("extra", ".orgaoSubRogado.unidade.codigo")} AS subrogado_unidade,
    {json_string_at("extra", ".fontesOrcamentarias[0].nome")} AS primeira_fonte,
    CASE WHEN json_type(extra, '$.fontesOrcamentarias') = 'ARRAY'
        THEN json_array_length(extra, '$.fontesOrcamentarias')::INT END AS n_fontes
FROM stored"""

SAVED_FILTER_MATCHES = f"""
WITH {STORED_CTES},
filters AS (
    SELECT * FROM (
        SELECT filter_id, coalesce(max_rows, 0) AS max_rows,
            {try_parse_json("coalesce(filter_json, '{}')")} AS wanted
        FROM saved_filters
    ) WHERE max_rows >= 0 AND json_type(wanted) = 'OBJECT'
),
conditions AS (
    SELECT filter_id, '$."' || replace(m.key, '.', '"."') || '"' AS path, m.value AS wanted,
        m.type AS kind,
        m.key IN (SELECT column_name FROM (DESCRIBE stored_notices)
            WHERE column_name NOT IN ('doc_id', 'batch_id', 'ingested_at', 'extra_json'))
        OR m.key IN ('orgaoEntidade.cnpj', 'orgaoEntidade.razaoSocial',
            'unidadeOrgao.municipioNome', 'unidadeOrgao.ufSigla') AS is_typed
    FROM filters, json_each(wanted) m
),
documents AS (
    SELECT doc_id, to_json(s) AS typed, extra FROM stored_notices s JOIN stored USING (doc_id)
),
failures AS (
    SELECT filter_id, doc_id FROM (
        SELECT *, json_extract(CASE WHEN is_typed THEN typed ELSE extra END, path) AS found
        FROM conditions, documents
    )
    WHERE NOT coalesce(CASE
        WHEN kind = 'NULL' THEN coalesce(json_type(found), 'NULL') = 'NULL'
        WHEN kind IN ('VARCHAR', 'BOOLEAN')
            THEN json_type(found) = kind AND (found ->> '$') = (wanted ->> '$')
        ELSE {json_number_at("found", "")} = {json_number_at("wanted", "")} END, false)
)
SELECT filter_id, doc_id, numeroControlePNCP
FROM (SELECT * FROM filters, stored) ANTI JOIN failures USING (filter_id, doc_id)
QUALIFY max_rows = 0 OR row_number() OVER (PARTITION BY filter_id ORDER BY doc_id) <= max_rows"""

KEYWORD_SEARCH_MATCHES = f"""
WITH {STORED_CTES}
SELECT numeroControlePNCP, ufSigla AS uf, objetoCompra AS descricao, valorTotalEstimado AS valor
FROM current
WHERE list_has_all(regexp_extract_all({normalize_text_sql("objetoCompra")}, '[\\p{{L}}\\p{{N}}]+'),
    ['aquisicao', 'escolar'])"""

UNIVERSITIES_BY_COUNTRY = f"""
SELECT name, country, state_province, {join_strings("web_pages")} AS web_pages,
    {join_strings("domains")} AS domains
FROM universities WHERE country = 'Brazil'"""
