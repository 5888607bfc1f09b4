"""Expected results of the load queries, in DuckDB SQL."""

from tenderlake.queries.shared_sql import (
    NOTICE_COLUMNS,
    PUBLISHED_IN_2025,
    LANDED_CTES,
    REFINED_SELECT_LIST,
    STORED_CTES,
    UPLOADS_CTE,
    count_objects,
    extract_notice_fields,
    json_number_at,
    explode_records_sql,
    json_string_at,
    with_payload_elements,
)

_DEFAULT_SEARCH_FILTER = (
    f"codigoModalidadeContratacao = 6 AND ufSigla = 'PE' AND {PUBLISHED_IN_2025}"
)

REFINED_SEARCH_RESULTS = f"""
WITH {LANDED_CTES} SELECT page_id, pos, {REFINED_SELECT_LIST} FROM records WHERE {_DEFAULT_SEARCH_FILTER}"""

FIRST_REFINED_PAGE = f"""
WITH {LANDED_CTES}
SELECT (row_number() OVER (
    ORDER BY dataPublicacaoPncp, numeroControlePNCP NULLS LAST, page_id, pos))::INT AS row_no,
    {REFINED_SELECT_LIST}
FROM records WHERE {_DEFAULT_SEARCH_FILTER} QUALIFY row_no <= 50"""

_LANDED_RECORDS = explode_records_sql(
    with_payload_elements("(FROM notice_pages WHERE http_status = 200)")
)

DOCUMENTS_AFTER_INSERT = f"""
WITH {STORED_CTES}
SELECT doc_id, batch_id, ingested_at, {NOTICE_COLUMNS} FROM stored
UNION ALL
SELECT (SELECT coalesce(max(doc_id), 0) FROM stored)
        + row_number() OVER (ORDER BY fetched_at, page_id, pos),
    (SELECT coalesce(max(batch_id), 0) + 1 FROM stored), fetched_at, {extract_notice_fields("record")}
FROM ({_LANDED_RECORDS})"""

REFINED_DOCUMENTS = (
    f"WITH {STORED_CTES} SELECT doc_id, {REFINED_SELECT_LIST} FROM stored"
)

PAGE_FILE_SUMMARIES = f"""
WITH {LANDED_CTES}
SELECT page_id, strlen(payload) AS n_bytes,
    CASE WHEN json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.data'), 'NULL') IN ('ARRAY', 'NULL')
        THEN {count_objects("elements")} END AS n_records,
    {json_string_at("elements[1]", ".numeroControlePNCP")} AS first_key
FROM answers WHERE http_status = 200 AND payload <> ''"""

UPLOAD_OUTCOMES = f"""
WITH {UPLOADS_CTE}
SELECT upload_id, db_name, collection_name,
    CASE WHEN elements IS NULL THEN 'invalid' WHEN len(elements) = 0 THEN 'empty'
        WHEN n > 0 THEN 'inserted' ELSE 'rejected' END AS outcome,
    n AS n_inserted, coalesce(len(elements), 0) - n AS n_rejected
FROM (SELECT *, {count_objects("elements")} AS n FROM uploads)"""

UPLOADED_DOCUMENTS_OF_STATE = f"""
WITH {UPLOADS_CTE}
SELECT upload_id, pos, numeroControlePNCP, valorTotalEstimado
FROM (SELECT *, {extract_notice_fields("record")} FROM ({explode_records_sql("FROM uploads")}))
WHERE db_name = 'compras' AND collection_name = 'avisos_bruto' AND ufSigla = 'PE'"""

UNIFIED_UPLOADS = f"""
WITH {UPLOADS_CTE},
records AS ({explode_records_sql("FROM uploads")})
SELECT upload_id, pos, 'raw' AS shape, {REFINED_SELECT_LIST}
FROM (SELECT *, {extract_notice_fields("record")} FROM records WHERE NOT json_exists(record, '$.id'))
UNION ALL
SELECT upload_id, pos, 'refined', {json_string_at("record", ".id")}, {json_string_at("record", ".entidade")},
    {json_string_at("record", ".municipio")}, {json_string_at("record", ".uf")},
    {json_string_at("record", ".descricao")},
    {json_number_at("record", ".valor")}, {json_string_at("record", ".modalidade")},
    {json_string_at("record", ".status")}, {json_string_at("record", ".linkOrigem")},
    {json_string_at("record", ".data_publicacao")}
FROM records WHERE json_exists(record, '$.id')"""
