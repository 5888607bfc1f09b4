"""DuckDB SQL queries for the dashboard, history and export reports."""

from tenderlake.queries.shared_sql import (
    NOTICE_COLUMNS,
    REFINED_SELECT_LIST,
    STORED_CTES,
    TOTAL_VALUE_AGG,
    json_string_at,
)

_SUMMARY_AGGREGATES = (
    f"count(*) AS n_notices, count(DISTINCT cnpj) AS n_agencies, {TOTAL_VALUE_AGG}"
)

STATE_MONTH_TOTALS = f"""
WITH {STORED_CTES}
SELECT ufSigla AS uf, strftime(day, '%Y-%m') AS month, count(*) AS n_notices,
    count(valorTotalEstimado) AS n_valued, count(DISTINCT cnpj) AS n_agencies, {TOTAL_VALUE_AGG}
FROM current GROUP BY ALL"""

LOCATION_ROLLUP = f"""
WITH {STORED_CTES}
SELECT 'municipality' AS level, ufSigla AS uf, codigoMunicipioIbge, {_SUMMARY_AGGREGATES}
FROM current GROUP BY ufSigla, codigoMunicipioIbge
UNION ALL SELECT 'state', ufSigla, NULL, {_SUMMARY_AGGREGATES} FROM current GROUP BY ufSigla
UNION ALL SELECT 'all', NULL, NULL, {_SUMMARY_AGGREGATES} FROM current"""

MODALITY_STATUS_TOTALS = f"""
WITH {STORED_CTES}
SELECT ['both', 'modalidade', 'status', 'all'][grouping(modalidadeNome, situacaoCompraNome) + 1]
        AS level,
    modalidadeNome AS modalidade, situacaoCompraNome AS status, count(*) AS n_notices, {TOTAL_VALUE_AGG},
    count(*) / (SELECT count(*) FROM current) AS share
FROM current GROUP BY CUBE (modalidadeNome, situacaoCompraNome) HAVING count(*) > 0"""

TOP_AGENCIES = f"""
WITH {STORED_CTES}
SELECT uf,
    (row_number() OVER (PARTITION BY uf ORDER BY round(total_valor, 2) DESC, cnpj))::INT AS rank,
    cnpj, entidade, n_notices, total_valor
FROM (
    SELECT ufSigla AS uf, cnpj, last(razaoSocial ORDER BY doc_id) AS entidade,
        count(*) AS n_notices,
        sum(valorTotalEstimado::VARCHAR::DECIMAL(38, 10))::VARCHAR::DOUBLE AS total_valor
    FROM current WHERE ufSigla IS NOT NULL AND cnpj IS NOT NULL AND valorTotalEstimado IS NOT NULL
    GROUP BY ALL
) QUALIFY rank <= 10"""

LATEST_PER_MUNICIPALITY = f"""
WITH {STORED_CTES}
SELECT codigoMunicipioIbge, (row_number() OVER (PARTITION BY codigoMunicipioIbge
    ORDER BY dataPublicacaoPncp DESC, numeroControlePNCP))::INT AS rank, {REFINED_SELECT_LIST}
FROM current WHERE day IS NOT NULL AND codigoMunicipioIbge IS NOT NULL QUALIFY rank <= 10"""

DAILY_TREND = f"""
WITH {STORED_CTES},
calendar AS (
    SELECT uf, DATE '2025-01-01' + unnest(range(365))::INT AS day
    FROM (SELECT DISTINCT ufSigla AS uf FROM current WHERE year(day) = 2025 AND ufSigla IS NOT NULL)
),
per_day AS (
    SELECT ufSigla, day, count(*) AS n, sum(valorTotalEstimado) AS valor FROM current GROUP BY ALL
)
SELECT uf, c.day, coalesce(sum(n) FILTER (p.day = c.day), 0)::BIGINT AS n_notices,
    coalesce(sum(n) FILTER (p.day > c.day - 7), 0)::BIGINT AS n_last_7_days,
    coalesce(sum(valor) FILTER (year(p.day) = 2025), 0) AS valor_year_to_date
FROM calendar c LEFT JOIN per_day p ON ufSigla = uf AND p.day <= c.day GROUP BY ALL"""

SOURCE_SYSTEM_TOTALS = f"""
WITH {STORED_CTES}
SELECT nullif(regexp_replace(regexp_extract(lower(trim(linkSistemaOrigem, ' ')),
    '^https?://([^/:?#]*)', 1), '^www\\.', ''), '') AS host, {_SUMMARY_AGGREGATES}
FROM current GROUP BY host"""

LOAD_DELAYS = f"""
WITH {STORED_CTES},
firsts AS (
    SELECT day, (ingested_at::DATE - day)::INT AS delay FROM stored
    WHERE numeroControlePNCP IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY doc_id) = 1
)
SELECT strftime(day, '%Y-%m') AS month, count(*) AS n_notices, avg(delay) AS mean_days,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days, max(delay) AS max_days
FROM firsts WHERE day IS NOT NULL GROUP BY month"""

NOTICE_VERSIONS = """
WITH marked AS (
    SELECT *, row_number() OVER copies = 1
        OR situacaoCompraNome IS DISTINCT FROM lag(situacaoCompraNome) OVER copies
        OR valorTotalEstimado IS DISTINCT FROM lag(valorTotalEstimado) OVER copies AS starts
    FROM stored_notices WHERE numeroControlePNCP IS NOT NULL
    WINDOW copies AS (PARTITION BY numeroControlePNCP ORDER BY ingested_at, doc_id)
),
versions AS (
    SELECT numeroControlePNCP, version, situacaoCompraNome, valorTotalEstimado,
        min(ingested_at) AS valid_from, count(*) AS n_copies
    FROM (
        SELECT *, (sum(starts::INT) OVER (
            PARTITION BY numeroControlePNCP ORDER BY ingested_at, doc_id))::INT AS version
        FROM marked
    ) GROUP BY ALL
)
SELECT * EXCLUDE (n_copies),
    lead(valid_from) OVER (PARTITION BY numeroControlePNCP ORDER BY version) AS valid_to, n_copies
FROM versions"""

MIDYEAR_SNAPSHOT = f"""
WITH {STORED_CTES}
SELECT doc_id, {REFINED_SELECT_LIST} FROM stored
WHERE ingested_at < TIMESTAMP '2025-07-01' AND numeroControlePNCP IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY doc_id DESC) = 1"""

EXPORTED_DOCUMENTS = f"""
WITH {STORED_CTES} SELECT doc_id, {NOTICE_COLUMNS}, {json_string_at("extra", ".processo")} AS processo FROM stored"""

PAGE_INDEX = f"""
WITH {STORED_CTES}
SELECT (row_no - 1) // 50 + 1 AS pagina, count(*)::INT AS n_records,
    arg_min(numeroControlePNCP, row_no) AS first_key,
    arg_max(numeroControlePNCP, row_no) AS last_key
FROM (
    SELECT *,
        row_number() OVER (ORDER BY dataPublicacaoPncp NULLS LAST, numeroControlePNCP) AS row_no
    FROM current
) GROUP BY 1"""

AGENCIES = f"""
WITH {STORED_CTES}
SELECT cnpj, last(razaoSocial ORDER BY doc_id) FILTER (razaoSocial IS NOT NULL) AS razaoSocial,
    count(DISTINCT razaoSocial) AS n_names, count(DISTINCT numeroControlePNCP) AS n_notices,
    count(*) AS n_docs
FROM stored WHERE cnpj IS NOT NULL GROUP BY cnpj"""
