"""Expected results of the university directory queries, in DuckDB SQL."""

from tenderlake.queries.shared_sql import (
    STORED_CTES,
    TOTAL_VALUE_AGG,
    normalize_text_sql,
)

_NORMALIZED_DOMAINS = "list_filter(list_transform(domains, lambda d: lower(trim(d, ' '))), lambda d: d <> '')"

_LISTINGS_CTE = f"""
listings AS (
    SELECT DISTINCT * FROM (SELECT unnest({_NORMALIZED_DOMAINS}) AS domain, country, name FROM universities)
    WHERE country IS NOT NULL AND name IS NOT NULL
)"""

DOMAIN_INDEX = f"""
WITH {_LISTINGS_CTE} SELECT *, count(*) OVER (PARTITION BY domain) AS n_institutions FROM listings"""

REGION_COUNTS = f"""
SELECT country, state_province, count(*) AS n_rows, count(DISTINCT name) AS n_universities,
    len(list_distinct(flatten(list(coalesce({_NORMALIZED_DOMAINS}, []))))) AS n_domains
FROM universities GROUP BY country, state_province"""

UNIVERSITIES_AS_BUYERS = f"""
WITH {STORED_CTES}
SELECT name, count(doc_id) AS n_notices, count(DISTINCT cnpj) AS n_agencies, {TOTAL_VALUE_AGG}
FROM (SELECT DISTINCT name FROM universities WHERE country = 'Brazil' AND name IS NOT NULL)
LEFT JOIN current ON nullif({normalize_text_sql("razaoSocial")}, '') = {normalize_text_sql("name")}
GROUP BY name"""

RELATED_GROUPS = f"""
WITH RECURSIVE {_LISTINGS_CTE},
links AS (
    SELECT DISTINCT a.domain AS source, b.domain AS target
    FROM listings a JOIN listings b USING (country, name)
),
reachable AS (
    SELECT source, target FROM links
    UNION SELECT r.source, l.target FROM reachable r JOIN links l ON l.source = r.target
),
grouped AS (
    SELECT country, name, min(target) AS group_domain
    FROM universities
    LEFT JOIN listings USING (country, name) LEFT JOIN reachable ON source = domain
    WHERE country IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
SELECT *, if(group_domain IS NULL, 1, count(*) OVER (PARTITION BY group_domain)) AS group_size
FROM grouped"""
