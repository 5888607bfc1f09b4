"""Expected results of updates, deletions and merges, in DuckDB SQL.

The two queries that set arbitrary paths are tested against a request-by-request replay instead.
"""

from tenderlake.queries.shared_sql import (
    NOTICE_COLUMNS,
    PUBLISHED_IN_2025,
    LANDED_CTES,
    LAST_PATCH_VALUES,
    PATCHES_CTES,
    REFINED_SELECT_LIST,
    STORED_CTES,
    UNIVERSITY_RECORDS_CTES,
    apply_changes_sql,
    join_strings,
    extract_notice_fields,
    json_number_at,
    patched_value,
    explode_records_sql,
    json_string_at,
    with_payload_elements,
)
from tenderlake.schemas import NOTICE, get_leaf_paths

_NUMBERED_DUPLICATES_CTE = """
copies AS (
    SELECT *, row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY doc_id) AS copy
    FROM stored
)"""

_MERGED_CTE = """
merged AS (
    SELECT * FROM current ANTI JOIN winners USING (numeroControlePNCP)
    UNION ALL BY NAME SELECT * FROM winners
)"""

_REMAINING_DOCS_CTE = """
survivors AS (
    SELECT * FROM copies
    WHERE copy > (SELECT count(DISTINCT request_id) FROM notice_deletions
        WHERE notice_key = numeroControlePNCP)
)"""

UPDATE_OUTCOMES = f"""
WITH {PATCHES_CTES}
SELECT request_id, notice_key,
    CASE WHEN patch IS NULL THEN 'invalid' WHEN first_id IS NULL THEN 'not_found' ELSE 'found' END
        AS outcome,
    CASE WHEN patch IS NOT NULL THEN first_id END AS doc_id
FROM patches LEFT JOIN (
    SELECT numeroControlePNCP, min(doc_id) AS first_id FROM stored_notices GROUP BY ALL
) ON numeroControlePNCP = notice_key"""

DOCUMENTS_AFTER_DELETIONS = f"""
WITH {STORED_CTES}, {_NUMBERED_DUPLICATES_CTE}, {_REMAINING_DOCS_CTE}
SELECT doc_id, batch_id, numeroControlePNCP, cnpj, situacaoCompraNome, valorTotalEstimado
FROM survivors"""

DELETION_OUTCOMES = f"""
WITH {STORED_CTES}, {_NUMBERED_DUPLICATES_CTE}
SELECT request_id, notice_key, doc_id IS NOT NULL AS removed, doc_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY notice_key ORDER BY requested_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM notice_deletions)
) LEFT JOIN copies ON numeroControlePNCP = notice_key AND copy = turn"""

DOCUMENTS_AFTER_CHANGE_LOG = f"""
WITH {STORED_CTES}, {_NUMBERED_DUPLICATES_CTE}, {_REMAINING_DOCS_CTE}, {PATCHES_CTES},
aimed AS (
    SELECT *, 1 + (SELECT count(DISTINCT d.request_id) FROM notice_deletions d
        WHERE d.notice_key = p.notice_key AND d.requested_at < p.requested_at) AS target
    FROM patches p WHERE patch IS NOT NULL
)
SELECT doc_id, numeroControlePNCP,
    {patched_value("new_status", "situacaoCompraNome")} AS situacaoCompraNome,
    {patched_value("new_value", "valorTotalEstimado")} AS valorTotalEstimado,
    {patched_value("new_link", "linkSistemaOrigem")} AS linkSistemaOrigem, coalesce(n, 0) AS n_patches
FROM survivors
LEFT JOIN (SELECT notice_key, target, count(*) AS n, {LAST_PATCH_VALUES} FROM aimed GROUP BY ALL)
    ON notice_key = numeroControlePNCP AND target = copy"""

MERGED_RAW_NOTICES = f"""
WITH {STORED_CTES}, {LANDED_CTES}
SELECT doc_id AS stored_doc_id, 'kept' AS action, {NOTICE_COLUMNS}
FROM stored ANTI JOIN winners USING (numeroControlePNCP)
UNION ALL
SELECT first_id, CASE WHEN first_id IS NULL THEN 'inserted' ELSE 'updated' END, {NOTICE_COLUMNS}
FROM winners LEFT JOIN (SELECT numeroControlePNCP, min(doc_id) AS first_id FROM stored GROUP BY ALL)
    USING (numeroControlePNCP)"""

MERGED_REFINED_NOTICES = f"""
WITH {STORED_CTES}, {LANDED_CTES},
before AS (SELECT {REFINED_SELECT_LIST} FROM current),
incoming AS (SELECT {REFINED_SELECT_LIST} FROM winners)
SELECT *, 'kept' AS action FROM before ANTI JOIN incoming USING (id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN before USING (id)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM before)
UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM before) SEMI JOIN before USING (id)"""

MERGED_UNIVERSITIES = f"""
WITH {UNIVERSITY_RECORDS_CTES},
winners AS (
    SELECT name, country, state_province, web_pages, domains
    FROM entries WHERE name IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, name ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT name, country, state_province, {join_strings("web_pages")} AS web_pages,
    {join_strings("domains")} AS domains, 'kept' AS action
FROM universities ANTI JOIN winners USING (country, name)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN universities USING (country, name)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN universities USING (country, name)"""

COMPACTED_NOTICES = f"""
WITH {STORED_CTES}
SELECT first_id AS doc_id, {NOTICE_COLUMNS}, extra_json, n - 1 AS n_removed
FROM current
JOIN (SELECT numeroControlePNCP, min(doc_id) AS first_id, count(*) AS n FROM stored GROUP BY ALL)
    USING (numeroControlePNCP)"""

LANDED_VS_STORED_DIFF = f"""
WITH {STORED_CTES}, {LANDED_CTES}
SELECT numeroControlePNCP, state, CASE WHEN state = 'different' THEN paths END AS changed
FROM (
    SELECT numeroControlePNCP, concat_ws(',',
        if(w.objetoCompra IS DISTINCT FROM c.objetoCompra, 'objetoCompra', NULL),
        if(w.valorTotalEstimado IS DISTINCT FROM c.valorTotalEstimado, 'valorTotalEstimado', NULL),
        if(w.situacaoCompraNome IS DISTINCT FROM c.situacaoCompraNome, 'situacaoCompraNome', NULL),
        if(w.linkSistemaOrigem IS DISTINCT FROM c.linkSistemaOrigem, 'linkSistemaOrigem', NULL),
        if(w.razaoSocial IS DISTINCT FROM c.razaoSocial, 'orgaoEntidade.razaoSocial', NULL)
        ) AS paths,
        CASE WHEN c.doc_id IS NULL THEN 'only_landed' WHEN w.page_id IS NULL THEN 'only_stored'
            WHEN paths = '' THEN 'same' ELSE 'different' END AS state
    FROM winners w FULL JOIN current c USING (numeroControlePNCP)
)"""

STATE_TOTALS_BEFORE_AND_AFTER_MERGE = f"""
WITH {STORED_CTES}, {LANDED_CTES}, {_MERGED_CTE}
SELECT ufSigla AS uf, count(*) FILTER (NOT later) AS n_before, count(*) FILTER (later) AS n_after,
    coalesce(sum(valorTotalEstimado) FILTER (NOT later), 0) AS total_before,
    coalesce(sum(valorTotalEstimado) FILTER (later), 0) AS total_after
FROM (
    SELECT ufSigla, valorTotalEstimado, false AS later FROM current
    UNION ALL SELECT ufSigla, valorTotalEstimado, true FROM merged
) GROUP BY ALL"""

NIGHTLY_REFINED_NOTICES = f"""
WITH {STORED_CTES}, {LANDED_CTES}, {PATCHES_CTES}, {_MERGED_CTE} {apply_changes_sql("merged")}"""


def _nightly_run_sql(refined_table: str, comparison_op: str) -> str:
    """Build SQL applying one nightly batch to ``refined_table``, split at a 2026-02-15 cutoff."""
    cutoff_condition = f"{comparison_op} TIMESTAMP '2026-02-15'"
    return f"""
WITH notice_pages AS (FROM main.notice_pages WHERE fetched_at {cutoff_condition}),
notice_patches AS (FROM main.notice_patches WHERE requested_at {cutoff_condition}),
notice_deletions AS (FROM main.notice_deletions WHERE requested_at {cutoff_condition}),
{LANDED_CTES}, {PATCHES_CTES},
merged AS (
    SELECT numeroControlePNCP, situacaoCompraNome, valorTotalEstimado, linkSistemaOrigem
    FROM winners
    UNION ALL SELECT id, status, valor, linkOrigem
    FROM {refined_table} ANTI JOIN winners ON id = numeroControlePNCP
) {apply_changes_sql("merged")}"""


REFINED_AFTER_TWO_NIGHTLY_RUNS = f"""
WITH {STORED_CTES}, at_first AS (SELECT {REFINED_SELECT_LIST} FROM current),
in_between AS ({_nightly_run_sql("at_first", "<")})
FROM ({_nightly_run_sql("in_between", ">=")})"""

NOTICES_AFTER_DELETIONS_AND_MERGE = f"""
WITH {STORED_CTES}, {LANDED_CTES}, {_NUMBERED_DUPLICATES_CTE}, {_REMAINING_DOCS_CTE}
SELECT {NOTICE_COLUMNS} FROM survivors ANTI JOIN winners USING (numeroControlePNCP)
UNION ALL SELECT {NOTICE_COLUMNS} FROM winners"""

_NEW_ID = """(SELECT greatest(max(doc_id), 0) FROM stored_notices)
    + row_number() OVER (ORDER BY fetched_at, page_id, pos)"""

IDS_OF_INSERTED_RECORDS = f"""
SELECT page_id, pos, {_NEW_ID} AS doc_id,
    {json_string_at("record", ".numeroControlePNCP")} AS numeroControlePNCP
FROM ({explode_records_sql(with_payload_elements("notice_pages WHERE http_status = 200"))})"""

COMPACTED_AFTER_INSERT = f"""
WITH {STORED_CTES},
firsts AS (SELECT numeroControlePNCP, min(doc_id) AS id FROM stored GROUP BY ALL),
documents AS (
    SELECT id, {NOTICE_COLUMNS} FROM current JOIN firsts USING (numeroControlePNCP)
    UNION ALL SELECT {_NEW_ID}, {extract_notice_fields("record")}
    FROM ({explode_records_sql(with_payload_elements("notice_pages WHERE http_status = 200"))})
)
SELECT min(id) OVER copies AS doc_id, {NOTICE_COLUMNS}, count(*) OVER copies - 1 AS n_removed
FROM documents WHERE numeroControlePNCP IS NOT NULL
WINDOW copies AS (PARTITION BY numeroControlePNCP) QUALIFY id = max(id) OVER copies"""

# Documents and their IDs after applying the deletions, then merging the landed records.
_APPLIED_CHANGES_CTES = f"""
{STORED_CTES}, {LANDED_CTES}, {_NUMBERED_DUPLICATES_CTE}, {_REMAINING_DOCS_CTE},
firsts AS (SELECT numeroControlePNCP, min(doc_id) AS doc_id FROM survivors GROUP BY ALL),
documents AS (
    SELECT doc_id, {NOTICE_COLUMNS} FROM survivors ANTI JOIN winners USING (numeroControlePNCP)
    UNION ALL SELECT doc_id, {NOTICE_COLUMNS} FROM winners JOIN firsts USING (numeroControlePNCP)
    UNION ALL SELECT {_NEW_ID}, {NOTICE_COLUMNS} FROM winners ANTI JOIN firsts USING (numeroControlePNCP)
)"""

_LEAF_NAMES_BY_PATH = {path: path.rpartition(".")[2] for path in get_leaf_paths(NOTICE)}
_CHANGED_FIELD_EXPRS = ", ".join(
    f"if(b.{leaf} IS DISTINCT FROM a.{leaf}, '{path}', NULL)"
    for path, leaf in _LEAF_NAMES_BY_PATH.items()
)

NET_CHANGES_PER_DOCUMENT = f"""
WITH {_APPLIED_CHANGES_CTES}
SELECT * FROM (
    SELECT doc_id, coalesce(a.numeroControlePNCP, b.numeroControlePNCP) AS numeroControlePNCP,
        CASE WHEN b.doc_id IS NULL THEN 'inserted' WHEN a.doc_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
        CASE WHEN action = 'updated' THEN concat_ws(',', {_CHANGED_FIELD_EXPRS}) END AS changed
    FROM stored b FULL JOIN documents a USING (doc_id)
) WHERE changed IS DISTINCT FROM ''"""

REFINED_AFTER_CHANGES = f"""
WITH {_APPLIED_CHANGES_CTES}
SELECT {REFINED_SELECT_LIST} FROM documents WHERE numeroControlePNCP IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY doc_id DESC) = 1"""

SEARCH_AFTER_CHANGES = f"""
WITH {_APPLIED_CHANGES_CTES}
SELECT row_number() OVER (ORDER BY dataPublicacaoPncp, numeroControlePNCP NULLS LAST, doc_id)
        AS row_no,
    (row_no - 1) // 50 + 1 AS pagina, doc_id, numeroControlePNCP, dataPublicacaoPncp,
    situacaoCompraNome, valorTotalEstimado
FROM documents WHERE {PUBLISHED_IN_2025} AND codigoModalidadeContratacao = 6 AND ufSigla = 'PE'"""

EVENT_JOURNAL = f"""
WITH {STORED_CTES}, {LANDED_CTES}, {PATCHES_CTES},
events AS (
    SELECT NULL::TIMESTAMP AS happened, -1 AS step, doc_id AS source_id, 0 AS pos, doc_id AS own_id,
        numeroControlePNCP, [situacaoCompraNome] AS status, [valorTotalEstimado] AS valor
    FROM stored
    UNION ALL SELECT fetched_at, 0, page_id, pos,
        (SELECT greatest(max(doc_id), 0) FROM stored)
            + row_number() OVER (ORDER BY fetched_at, page_id, pos),
        numeroControlePNCP, [situacaoCompraNome], [valorTotalEstimado]
    FROM records
    UNION ALL SELECT requested_at, 1, request_id, 0, NULL, notice_key,
        CASE WHEN json_type(patch, '$.situacaoCompraNome') IN ('VARCHAR', 'NULL')
            THEN [{json_string_at("patch", ".situacaoCompraNome")}] END,
        CASE WHEN json_type(patch, '$.valorTotalEstimado')
                IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
            THEN [{json_number_at("patch", ".valorTotalEstimado")}] END
    FROM patches WHERE patch IS NOT NULL AND notice_key IS NOT NULL
    UNION ALL SELECT DISTINCT requested_at, 2, request_id, 0, NULL, notice_key, NULL, NULL
    FROM notice_deletions WHERE notice_key IS NOT NULL
), counted AS (
    SELECT *, count(own_id) OVER so_far AS n_copies,
        count(CASE step WHEN 2 THEN 1 END) OVER so_far AS n_asked, row_number() OVER so_far AS turn
    FROM events
    WINDOW so_far AS (PARTITION BY numeroControlePNCP
        ORDER BY happened NULLS FIRST, step, source_id, pos ROWS UNBOUNDED PRECEDING)
), aimed AS (
    SELECT *, CASE WHEN step < 1 THEN n_copies
        ELSE n_asked + 2 - step - greatest(max(n_asked - n_copies) OVER earlier, 0) END AS target
    FROM counted
    WINDOW earlier AS (PARTITION BY numeroControlePNCP ORDER BY turn
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT ['insert', 'update', 'delete'][step + 1] AS action, source_id, pos,
    first(own_id) OVER so_far AS doc_id, numeroControlePNCP,
    (last(status IGNORE NULLS) OVER earlier)[1] AS status_before,
    CASE WHEN step < 2 THEN (last(status IGNORE NULLS) OVER so_far)[1] END AS status_after,
    (last(valor IGNORE NULLS) OVER earlier)[1] AS valor_before,
    CASE WHEN step < 2 THEN (last(valor IGNORE NULLS) OVER so_far)[1] END AS valor_after
FROM aimed WHERE target <= n_copies
WINDOW so_far AS (PARTITION BY numeroControlePNCP, target ORDER BY turn ROWS UNBOUNDED PRECEDING),
    earlier AS (PARTITION BY numeroControlePNCP, target ORDER BY turn
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY step >= 0"""
