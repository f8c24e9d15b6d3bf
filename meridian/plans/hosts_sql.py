"""DuckDB SQL stating what the host jobs return, over views named like the input tables."""

NORMALIZED_VISITS_CTE = r"""
once AS (SELECT DISTINCT src_file, req_host, request_count FROM visit_counts),
norm AS (
  SELECT src_file, request_count,
    nullif(regexp_replace(regexp_replace(lower(regexp_replace(req_host, '^\s+|\s+$', '', 'g')), ':[0-9]+$', ''),
                          '\.+$', ''), '') AS host
  FROM once),
rollup AS (
  SELECT host, CAST(coalesce(sum(request_count), 0) AS BIGINT) AS visits, count(DISTINCT src_file) AS files
  FROM norm WHERE host IS NOT NULL GROUP BY host)
"""

HOST_VISIT_ROLLUP_SQL = f"WITH {NORMALIZED_VISITS_CTE} SELECT * FROM rollup"

HEAD_HOSTS_CTE = NORMALIZED_VISITS_CTE + """,
ranked AS (
  SELECT host, visits,
    row_number() OVER (ORDER BY visits DESC, host) AS rank,
    sum(visits) OVER (ORDER BY visits DESC, host ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    (SELECT sum(visits) FROM rollup) AS total
  FROM rollup),
head AS (
  SELECT host, CAST(rank AS INTEGER) AS rank, visits, CAST(cum AS DOUBLE) / total AS cumulative_share
  FROM ranked WHERE total > 0 AND CAST(cum - visits AS DOUBLE) / total < 0.9)
"""

HEAD_HOSTS_SQL = f"WITH {HEAD_HOSTS_CTE} SELECT * FROM head"

LOOKUP_REQUESTS_CTE = HEAD_HOSTS_CTE + """,
reqs AS (
  SELECT host, kind,
    CASE WHEN regexp_matches(host, '^(?i)https?://') THEN host ELSE 'https://' || host END AS url, rank AS position
  FROM head, (VALUES ('category'), ('threat'), ('report')) k(kind)),
requests AS (
  SELECT host, kind, url,
    replace(replace(replace(to_base64(encode(url)), '=', ''), '+', '-'), '/', '_') AS request_id, position
  FROM reqs)
"""

LOOKUP_REQUESTS_SQL = f"WITH {LOOKUP_REQUESTS_CTE} SELECT * FROM requests"

SLICE_ROWS_SQL = f"""WITH {LOOKUP_REQUESTS_CTE}
SELECT * FROM requests WHERE kind = 'category' AND position - 1 >= 0 AND position - 1 < 100"""

KEYWORD_LABELS_SQL = f"""WITH {NORMALIZED_VISITS_CTE},
m AS (
  SELECT r.host, k.priority, k.category, k.keyword
  FROM rollup r JOIN keyword_rules k ON contains(r.host, lower(k.keyword))),
best AS (SELECT host, arg_min(category, priority) AS category, arg_min(keyword, priority) AS keyword FROM m GROUP BY host)
SELECT r.host, coalesce(b.category, 'Others') AS category, b.keyword
FROM rollup r LEFT JOIN best b USING (host)"""

GROUP_TOTAL_SQL = """
WITH t AS (SELECT cn, CAST(coalesce(sum(rx_bytes), 0) AS BIGINT) AS user_rx_bytes, count(*) AS user_requests
           FROM proxy_log GROUP BY cn)
SELECT p.ts_millis, p.cn, p.req_host, p.rx_bytes, t.user_rx_bytes, t.user_requests
FROM proxy_log p JOIN t ON p.cn IS NOT DISTINCT FROM t.cn"""

APPROX_HEAVY_HOSTS_SQL = r"""
WITH h AS (
  SELECT nullif(regexp_replace(regexp_replace(lower(regexp_replace(req_host, '^\s+|\s+$', '', 'g')), ':[0-9]+$', ''),
                               '\.+$', ''), '') AS host FROM proxy_log),
c AS (SELECT host, count(*) AS requests FROM h WHERE host IS NOT NULL GROUP BY host)
SELECT host, requests, requests / (SELECT count(*) FROM proxy_log) AS share FROM c
WHERE requests >= 0.01 * (SELECT count(*) FROM proxy_log)"""

APPROX_DAILY_USER_HOSTS_SQL = r"""
WITH h AS (
  SELECT cn, CAST(ts_millis AS DATE) AS day,
    nullif(regexp_replace(regexp_replace(lower(regexp_replace(req_host, '^\s+|\s+$', '', 'g')), ':[0-9]+$', ''),
                          '\.+$', ''), '') AS host
  FROM proxy_log WHERE cn IS NOT NULL)
SELECT cn, day, count(DISTINCT host) AS hosts, count(*) AS requests FROM h GROUP BY cn, day"""

KEYWORD_OTHERS_SHARE_SQL = f"""WITH {NORMALIZED_VISITS_CTE},
m AS (SELECT DISTINCT r.host FROM rollup r JOIN keyword_rules k ON contains(r.host, lower(k.keyword)))
SELECT count(*) AS hosts, count(*) FILTER (WHERE m.host IS NULL) AS other_hosts,
  CAST(coalesce(sum(visits), 0) AS BIGINT) AS visits,
  CAST(coalesce(sum(visits) FILTER (WHERE m.host IS NULL), 0) AS BIGINT) AS other_visits,
  CASE WHEN coalesce(sum(visits), 0) = 0 THEN NULL
       ELSE coalesce(sum(visits) FILTER (WHERE m.host IS NULL), 0) / sum(visits) END AS other_share
FROM rollup LEFT JOIN m USING (host)"""
