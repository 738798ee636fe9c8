"""DuckDB statements of what the jobs return, used to test them.

Each statement reads the tables as views under their own names
(``traffic_lines``, ``traffic_records``, ``portal_records``, ``case_labels``,
``sensors``) and
restates a job's rules directly in SQL, independently of the Spark code:
the line split, key filters, last-wins by log position, the token rules,
form decoding and the wide layout.  Approximate and sampled jobs have no
statement, since their exact output is not fixed.

DuckDB's ``url_decode`` keeps ``+`` and passes bad escapes through, so the
form decoding below turns ``+`` into a space first and gives NULL when a
``%`` lacks two hex digits.
"""

from __future__ import annotations

# Characters U+0001 to U+0020 (U+0000 cannot appear in DuckDB text): the
# set Java's String.trim removes.
TRIM_CHARS = "(" + " || ".join(f"chr({code})" for code in range(1, 33)) + ")"
KNOWN = "('REQUEST', 'HEADERS', 'BARS', 'TCP', 'PARAMS', 'AGENT', 'XDATA')"
BAD_ESCAPE = "'%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)'"


def _trim(x: str) -> str:
    return f"trim({x}, {TRIM_CHARS})"


def _tokens(p: str) -> str:
    return (
        f"list_transform(CASE WHEN contains({p}, '=') THEN string_split({p}, '&') ELSE [] END, "
        f"lambda x, i: struct_pack(pos := i, k := split_part({_trim('x')}, '=', 1), "
        f"v := split_part({_trim('x')}, '=', 2)))"
    )


def _last(toks: str, cond: str) -> str:
    return f"coalesce(list_filter({toks}, lambda t: {cond})[-1].v, '')"


def _decode_once(s: str) -> str:
    return (
        f"(CASE WHEN {s} IS NULL OR regexp_matches({s}, {BAD_ESCAPE}) THEN NULL "
        f"ELSE url_decode(replace({s}, '+', ' ')) END)"
    )


def _decode_twice(s: str) -> str:
    return f"coalesce({_decode_once(_decode_once(s))}, '')"


def _code(x: str) -> str:
    d = _decode_once(x)
    return (
        f"(CASE WHEN contains({x}, '%') THEN (CASE WHEN {d} IS NULL THEN '' "
        f"WHEN contains({d}, ':') THEN split_part({d}, ':', 3) "
        f"WHEN contains({d}, '%') THEN split_part({d}, '%3A', 3) ELSE '' END) "
        f"WHEN contains({x}, ':') AND NOT contains(lower({x}), 'blank') THEN split_part({x}, ':', 3) "
        f"ELSE '' END)"
    )


def _whole(p: str) -> str:
    return f"(CASE WHEN length({p}) > 1 OR strlen({p}) = 4 THEN {p} ELSE '' END)"


_EMAIL_COND = (
    "t.k IN ('emailId', 'emailId.emailId', 'emailAddress') "
    "OR (contains(lower(t.k), 'email') AND contains(t.v, '%2540'))"
)

# Kept records of the landed log: split on tabs (trailing empties dropped),
# blank and trace keys and short lines removed, J and S rewritten to D.
LOG_RECORDS_CTE = f"""
pieces AS (
  SELECT line_id, sensor, shard, line_no, landed_at, line,
         string_split(rtrim(line, chr(9)), chr(9)) AS p
  FROM traffic_lines
),
recs AS (
  SELECT line_id, shard, line_no, landed_at,
         translate(p[1], 'JS', 'DD') AS timestamp, p[2] AS field, p[3] AS value,
         (shard, line_no) AS ord
  FROM pieces
  WHERE p[1] <> '' AND upper(left(p[1], 1)) <> 'T' AND len(p) >= 3
),
urecs AS (
  SELECT DISTINCT ON (line_id) * FROM recs
)"""


def _sections_cte(source: str) -> str:
    cols = ",\n  ".join(
        f"arg_max(val, ord) FILTER (WHERE tag = '{t}') AS {t.lower()}"
        for t in ("REQUEST", "HEADERS", "BARS", "TCP", "PARAMS", "AGENT", "XDATA")
    )
    return f"""
trimmed AS (
  SELECT *, {_trim('field')} AS tag, {_trim("coalesce(value, '')")} AS val FROM {source}
),
sections AS (
  SELECT timestamp,
  {cols},
  min(landed_at) AS txn_time
  FROM trimmed GROUP BY timestamp
)"""


def _wide_cte(client_port: str = "serverIp", server_ip: str = "clientPort") -> str:
    return f"""
toks AS (
  SELECT timestamp, txn_time, agent, xdata,
    {_tokens('request')} AS t_request, {_tokens('headers')} AS t_headers,
    {_tokens('bars')} AS t_bars, {_tokens('tcp')} AS t_tcp, {_tokens('params')} AS t_params
  FROM sections
),
raw AS (
  SELECT timestamp, txn_time, agent, xdata,
    {_last('t_request', "t.k = 'method'")} AS method,
    {_last('t_request', "t.k = 'page'")} AS page,
    {_last('t_headers', "t.k = 'host'")} AS host,
    {_last('t_bars', "t.k = 'JSESSIONID'")} AS jsession_id,
    {_last('t_bars', "t.k = 'eshr'")} AS eshr_raw,
    {_last('t_tcp', "t.k = 'clientIp'")} AS client_ip,
    {_last('t_tcp', f"t.k = '{client_port}'")} AS client_port,
    {_last('t_tcp', f"t.k = '{server_ip}'")} AS server_ip,
    {_last('t_tcp', "t.k = 'serverPort'")} AS server_port,
    {_last('t_params', _EMAIL_COND)} AS email_raw,
    {_last('t_params', "t.k = '_om_req_id'")} AS code_raw,
    {_last('t_params', "t.k IN ('accountNumber', 'wcAccountNumber')")} AS account_number,
    {_last('t_params', "t.k = 'notes'")} AS notes_raw,
    {_last('t_headers', "t.k = 'user-agent'")} AS user_agent
  FROM toks
),
wide AS (
  SELECT timestamp, method, page, host, jsession_id, {_decode_twice('eshr_raw')} AS eshr,
    client_ip, client_port, server_ip, server_port,
    replace(email_raw, '%2540', '@') AS customer_email_address,
    {_code('code_raw')} AS om_req_id, account_number, {_decode_twice('notes_raw')} AS notes,
    user_agent, {_whole('agent')} AS user_agent_changed, {_whole('xdata')} AS sdata, txn_time
  FROM raw
)"""


WIDE_COLUMNS = (
    "timestamp, method, page, host, jsession_id, eshr, client_ip, client_port, server_ip, "
    "server_port, customer_email_address, om_req_id, account_number, notes, user_agent, "
    "user_agent_changed, sdata"
)

# The whole log job over traffic_lines, with the transaction time.
LOG_WIDE = f"WITH {LOG_RECORDS_CTE},{_sections_cte('recs')},{_wide_cte()}"
LOG_WIDE_LABELLED = (
    f"WITH {LOG_RECORDS_CTE},{_sections_cte('recs')},{_wide_cte('clientPort', 'serverIp')}"
)


def _feed_wide(clean: bool, feed: str = "traffic_records") -> str:
    key_filter = "WHERE txn_key <> '' AND upper(left(txn_key, 1)) <> 'T'" if clean else ""
    key = "translate(txn_key, 'JS', 'DD')" if clean else "txn_key"
    return f"""WITH feed AS (
  SELECT {key} AS timestamp, tag AS field, payload AS value, seq AS ord,
         received_at AS landed_at
  FROM {feed} {key_filter}
),{_sections_cte('feed')},{_wide_cte()}"""


def _wide_select(cols: str) -> str:
    return f"{LOG_WIDE} SELECT {cols} FROM wide"


WIDE_TRANSACTIONS = _wide_select(WIDE_COLUMNS)

# An escape that a lenient form decoder accepts.
ESCAPE = "'%([0-9A-Fa-f]{2}|[+][0-9A-Fa-f]|-0)'"

QUARANTINE_REASONS = f"""WITH pieces AS (
  SELECT DISTINCT line_id, shard, line_no, line,
         string_split(rtrim(line, chr(9)), chr(9)) AS p
  FROM traffic_lines
),
judged AS (
  SELECT *, p[1] <> '' AND upper(left(p[1], 1)) <> 'T' AS kept,
         {_trim('p[2]')} AS tag,
         list_transform(CASE WHEN contains(p[3], '=') THEN string_split(p[3], '&') ELSE [] END,
                        lambda x: {_trim('x')}) AS toks
  FROM pieces
),
codes AS (
  SELECT *, list_transform(list_filter(toks, lambda x: split_part(x, '=', 1) = '_om_req_id'),
                           lambda x: split_part(x, '=', 2)) AS req
  FROM judged
),
reasons AS (
  SELECT line_id, shard, line_no, 'F1' AS reason FROM codes
   WHERE length(line) > 0 AND length(replace(line, chr(9), '')) = 0
  UNION ALL
  SELECT line_id, shard, line_no, 'F2' FROM codes WHERE kept AND len(p) < 3
  UNION ALL
  SELECT line_id, shard, line_no, 'F3' FROM codes
   WHERE kept AND len(p) >= 3 AND tag IN ('REQUEST', 'HEADERS', 'TCP')
     AND len(list_filter(toks, lambda x: regexp_full_match(x, '=+'))) > 0
  UNION ALL
  SELECT line_id, shard, line_no, 'F4' FROM codes
   WHERE kept AND len(p) >= 3 AND tag = 'PARAMS'
     AND len(list_filter(toks, lambda x: NOT contains(x, '=') AND contains(lower(x), 'email')
         AND x NOT IN ('emailId', 'emailId.emailId', 'emailAddress'))) > 0
  UNION ALL
  SELECT line_id, shard, line_no, 'F5' FROM codes
   WHERE kept AND len(p) >= 3 AND tag = 'PARAMS'
     AND len(list_filter(req, lambda v: contains(regexp_replace(v, {ESCAPE}, '', 'g'), '%'))) > 0
  UNION ALL
  SELECT line_id, shard, line_no, 'F6' FROM codes
   WHERE kept AND len(p) >= 3 AND tag = 'PARAMS'
     AND len(list_filter(req, lambda v:
       CASE WHEN contains(v, '%') THEN
         CASE WHEN {_decode_once('v')} IS NULL THEN false
              WHEN contains({_decode_once('v')}, ':') THEN len(string_split({_decode_once('v')}, ':')) < 3
              WHEN contains({_decode_once('v')}, '%') THEN len(string_split({_decode_once('v')}, '%3A')) < 3
              ELSE false END
       ELSE contains(v, ':') AND NOT contains(lower(v), 'blank') AND len(string_split(v, ':')) < 3
       END)) > 0
)
SELECT DISTINCT line_id, shard, line_no, reason FROM reasons"""

BAD_RECORDS = (
    QUARANTINE_REASONS.replace(
        """SELECT DISTINCT line_id, shard, line_no, line,
         string_split(rtrim(line, chr(9)), chr(9)) AS p
  FROM traffic_lines""",
        """SELECT DISTINCT rec_id AS line_id, collector AS shard, seq AS line_no, 'x' AS line,
         [txn_key, tag, payload] AS p
  FROM traffic_records WHERE tag IS NOT NULL AND payload IS NOT NULL""",
    ).replace("DISTINCT line_id, shard, line_no, reason", "DISTINCT line_id AS rec_id, shard AS collector, line_no AS seq, reason")
)

CLEAN_RECORDS = f"""WITH {LOG_RECORDS_CTE}
SELECT line_id, shard, line_no, timestamp, field, value FROM urecs"""

DISTINCT_LINES = """SELECT DISTINCT ON (line_id) line_id, sensor, shard, line_no, line, landed_at
FROM traffic_lines"""

SECTIONS = f"""WITH {LOG_RECORDS_CTE},{_sections_cte('recs')}
SELECT timestamp, request, headers, bars, tcp, params, agent, xdata FROM sections"""

PAYLOAD_TOKENS = f"""WITH {LOG_RECORDS_CTE},
exploded AS (
  SELECT line_id, timestamp, {_trim('field')} AS field, unnest({_tokens('value')}) AS t FROM urecs
)
SELECT line_id, timestamp, field, t.pos::INTEGER AS pos, t.k AS k, t.v AS v FROM exploded"""

DECODED_TOKENS = f"""WITH tokens AS ({PAYLOAD_TOKENS})
SELECT line_id, pos, v, {_decode_twice('v')} AS decoded FROM tokens"""

ORDERED_RECORDS = f"""WITH {LOG_RECORDS_CTE}
SELECT timestamp, list(field ORDER BY shard, line_no) AS fields,
       list(value ORDER BY shard, line_no) AS payloads
FROM urecs GROUP BY timestamp"""

TAGS_PROFILED = f"""WITH {LOG_RECORDS_CTE}
SELECT {_trim('field')} AS tag, count(*) AS lines, count(DISTINCT timestamp) AS transactions,
       count(*) FILTER (WHERE {_trim('value')} = '') AS empty_payloads,
       {_trim('field')} IN {KNOWN} AS known
FROM urecs GROUP BY 1"""

HOT_KEYS = f"""WITH {LOG_RECORDS_CTE},
per_key AS (
  SELECT timestamp, count(*) AS lines, count(DISTINCT {_trim('field')}) AS tags FROM urecs GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY lines DESC, timestamp))::INTEGER AS rank_no, timestamp, lines, tags,
       lines / (SELECT count(*) FROM urecs) AS share
FROM per_key ORDER BY lines DESC, timestamp LIMIT 20"""

LATE_RECORDS = f"""WITH {LOG_RECORDS_CTE},
firsts AS (SELECT timestamp, min(landed_at) AS first_landed_at FROM urecs GROUP BY 1)
SELECT line_id, u.timestamp, field, landed_at, first_landed_at,
       floor((epoch_us(landed_at) - epoch_us(first_landed_at)) / 1000000)::BIGINT AS delay_seconds
FROM urecs u JOIN firsts f USING (timestamp)
WHERE epoch_us(landed_at) - epoch_us(first_landed_at) > 3600000000::BIGINT"""

SHARD_HEALTH = f"""WITH d AS (
  SELECT DISTINCT ON (line_id) *, string_split(rtrim(line, chr(9)), chr(9)) AS p FROM traffic_lines
),
copies AS (SELECT shard, count(*) - count(DISTINCT line_id) AS copies FROM traffic_lines GROUP BY 1),
f AS (
  SELECT *, p[1] = '' AS blank, p[1] <> '' AND upper(left(p[1], 1)) = 'T' AS trace FROM d
)
SELECT shard, max(sensor) AS sensor, max(landed_at) AS landed_at, count(*) AS lines, max(c.copies) AS copies,
  count(*) FILTER (WHERE blank) AS blank, count(*) FILTER (WHERE trace) AS trace,
  count(*) FILTER (WHERE NOT blank AND NOT trace AND len(p) < 3) AS short,
  count(*) FILTER (WHERE NOT blank AND NOT trace AND len(p) > 3) AS extra,
  count(*) FILTER (WHERE NOT blank AND NOT trace AND len(p) >= 3 AND {_trim('p[2]')} NOT IN {KNOWN}) AS unknown_tag
FROM f JOIN copies c USING (shard) GROUP BY shard"""

FEED_HEALTH = f"""WITH d AS (SELECT DISTINCT ON (rec_id) * FROM traffic_records),
copies AS (SELECT collector, count(*) - count(DISTINCT rec_id) AS copies FROM traffic_records GROUP BY 1)
SELECT collector, count(*) AS records, max(c.copies) AS copies,
  count(*) FILTER (WHERE tag IS NULL) AS null_tags,
  count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
  count(*) FILTER (WHERE txn_key = '') AS blank_keys,
  count(*) FILTER (WHERE upper(left(txn_key, 1)) = 'T') AS trace_keys,
  count(*) FILTER (WHERE tag IS NOT NULL AND {_trim('tag')} NOT IN {KNOWN}) AS unknown_tags
FROM d JOIN copies c USING (collector) GROUP BY collector"""

LINES_AFTER_RETIREMENT = """SELECT DISTINCT line_id, l.sensor, shard, line_no, landed_at, retired_at
FROM traffic_lines l JOIN sensors s ON l.sensor = s.sensor
WHERE s.retired_at IS NOT NULL AND l.landed_at > s.retired_at"""

SITE_DAYS = f"""WITH d AS (
  SELECT DISTINCT ON (line_id) *, string_split(rtrim(line, chr(9)), chr(9)) AS p FROM traffic_lines
),
k AS (
  SELECT d.*, s.site, CAST(timezone('UTC', landed_at) AS DATE) AS landed_day,
    CASE WHEN p[1] <> '' AND upper(left(p[1], 1)) <> 'T' AND len(p) >= 3
         THEN translate(p[1], 'JS', 'DD') END AS key
  FROM d LEFT JOIN sensors s ON d.sensor = s.sensor
)
SELECT site, landed_day, count(*) AS lines, count(DISTINCT key) AS transactions,
       count(DISTINCT sensor) AS sensors
FROM k GROUP BY site, landed_day"""

REPEATED_TAGS = f"""WITH {LOG_RECORDS_CTE}
SELECT timestamp, {_trim('field')} AS tag, count(*) AS lines,
       count(DISTINCT {_trim('value')}) AS distinct_payloads, arg_max(line_id, ord) AS last_line_id
FROM urecs WHERE {_trim('field')} IN {KNOWN}
GROUP BY 1, 2 HAVING count(*) >= 2"""

EMPTY_TRANSACTIONS = f"""{LOG_WIDE},
stats AS (
  SELECT timestamp, count(*) AS lines, list_sort(list(DISTINCT {_trim('field')})) AS tags
  FROM urecs GROUP BY 1
)
SELECT w.timestamp, s.lines, s.tags FROM wide w JOIN stats s USING (timestamp)
WHERE method = '' AND page = '' AND host = '' AND jsession_id = '' AND eshr = ''
  AND client_ip = '' AND client_port = '' AND server_ip = '' AND server_port = ''
  AND customer_email_address = '' AND om_req_id = '' AND account_number = '' AND notes = ''
  AND user_agent = '' AND user_agent_changed = '' AND sdata = ''"""

PAGE_METHODS = _wide_select("method, page, count(*) AS transactions") + " GROUP BY 1, 2"

TOP_PAGES = f"""{LOG_WIDE},
c AS (SELECT host, page, count(*) AS transactions FROM wide GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY transactions DESC, page) AS rank_no FROM c)
SELECT host, rank_no::INTEGER AS rank_no, page, transactions FROM r WHERE rank_no <= 10"""

HOST_METHOD_ROLLUP = f"""{LOG_WIDE}
SELECT host, method, (2 - grouping(host) - grouping(method))::INTEGER AS rollup_level,
       count(*) AS transactions
FROM wide GROUP BY ROLLUP (host, method)"""

AGENT_PAIRS = _wide_select("user_agent, user_agent_changed, count(*) AS transactions") + (
    " WHERE user_agent <> '' AND user_agent_changed <> '' GROUP BY 1, 2"
)

HOURLY_TRANSACTIONS = f"""{LOG_WIDE}
SELECT time_bucket(INTERVAL 1 HOUR, txn_time) AS hour_start, count(*) AS transactions,
       count(*) FILTER (WHERE account_number <> '') AS with_account,
       count(*) FILTER (WHERE method = 'POST') AS post_requests
FROM wide GROUP BY 1"""

SESSIONS = f"""{LOG_WIDE}
SELECT jsession_id, count(*) AS transactions,
  count(DISTINCT account_number) FILTER (WHERE account_number <> '') AS accounts,
  count(DISTINCT client_ip) FILTER (WHERE client_ip <> '') AS client_ips,
  min(txn_time) AS first_seen, max(txn_time) AS last_seen
FROM wide WHERE jsession_id <> '' GROUP BY 1"""

ACCOUNTS = f"""{LOG_WIDE}
SELECT account_number, count(*) AS transactions,
  count(DISTINCT lower(customer_email_address)) FILTER (WHERE customer_email_address <> '') AS emails,
  count(DISTINCT jsession_id) FILTER (WHERE jsession_id <> '') AS sessions,
  count(DISTINCT client_ip) FILTER (WHERE client_ip <> '') AS client_ips,
  count(DISTINCT host) FILTER (WHERE host <> '') AS hosts,
  min(txn_time) AS first_seen, max(txn_time) AS last_seen
FROM wide WHERE account_number <> '' GROUP BY 1"""

SHARED_EMAILS = f"""{LOG_WIDE},
e AS (SELECT lower(customer_email_address) AS email, account_number FROM wide
      WHERE customer_email_address <> '')
SELECT email, count(DISTINCT account_number) FILTER (WHERE account_number <> '') AS accounts,
  list_sort(list(DISTINCT account_number) FILTER (WHERE account_number <> '')) AS account_numbers,
  count(*) AS transactions
FROM e GROUP BY 1
HAVING count(DISTINCT account_number) FILTER (WHERE account_number <> '') >= 2"""

SHARED_CLIENT_IPS = f"""{LOG_WIDE}
SELECT client_ip, count(DISTINCT account_number) FILTER (WHERE account_number <> '') AS accounts,
       count(*) AS transactions
FROM wide WHERE client_ip <> '' GROUP BY 1
HAVING count(DISTINCT account_number) FILTER (WHERE account_number <> '') >= 3"""

REUSED_CODES = f"""{LOG_WIDE}
SELECT om_req_id, count(*) AS transactions,
       count(DISTINCT account_number) FILTER (WHERE account_number <> '') AS accounts
FROM wide WHERE om_req_id <> '' GROUP BY 1 HAVING count(*) >= 2"""

STAFF_COOKIE_PARTS = f"""{LOG_WIDE}
SELECT timestamp, (generate_subscripts(string_split(eshr, '|'), 1))::INTEGER AS pos,
       unnest(string_split(eshr, '|')) AS part
FROM wide WHERE eshr <> ''"""

EMPLOYEE_ACCESS = f"""{LOG_WIDE}
SELECT split_part(eshr, '|', 1) AS employee, count(*) AS transactions,
  count(DISTINCT account_number) FILTER (WHERE account_number <> '') AS accounts,
  count(DISTINCT jsession_id) FILTER (WHERE jsession_id <> '') AS sessions
FROM wide WHERE eshr <> '' AND split_part(eshr, '|', 1) <> '' GROUP BY 1"""

EMAIL_DOMAINS = f"""{LOG_WIDE}
SELECT {_trim("lower(string_split(customer_email_address, '@')[-1])")} AS domain,
  count(*) AS transactions,
  count(DISTINCT account_number) FILTER (WHERE account_number <> '') AS accounts
FROM wide WHERE contains(customer_email_address, '@') GROUP BY 1"""

EMAIL_CHANGES = f"""{LOG_WIDE},
e AS (
  SELECT account_number, timestamp, txn_time AS changed_at, lower(customer_email_address) AS email,
    lag(lower(customer_email_address)) OVER (PARTITION BY account_number ORDER BY txn_time, timestamp)
      AS previous_email
  FROM wide WHERE account_number <> '' AND customer_email_address <> ''
)
SELECT account_number, timestamp, changed_at, previous_email, email FROM e
WHERE previous_email IS NOT NULL AND previous_email <> email"""

CASE_TRAFFIC = f"""{LOG_WIDE},
c AS (SELECT DISTINCT ON (case_id) * FROM case_labels)
SELECT c.case_id, c.account_number, lower(c.disposition) AS disposition,
  count(w.txn_time) AS transactions_before,
  count(DISTINCT w.client_ip) FILTER (WHERE w.client_ip <> '') AS client_ips_before,
  count(DISTINCT w.jsession_id) FILTER (WHERE w.jsession_id <> '') AS sessions_before
FROM c LEFT JOIN wide w ON w.account_number = c.account_number AND w.account_number <> ''
  AND w.txn_time >= c.opened_at - INTERVAL 24 HOUR AND w.txn_time < c.opened_at
GROUP BY 1, 2, 3"""

PORTAL_WIDE = _feed_wide(True, "portal_records")

# The latest earlier payee of each transfer, and that payee's latest earlier change.
TAKEOVERS = f"""{PORTAL_WIDE},
steps AS (SELECT account_number, timestamp, page, txn_time FROM wide WHERE account_number <> ''),
payees AS (
  SELECT t.account_number, t.timestamp, t.txn_time AS transfer_at,
         max((p.txn_time, p.timestamp)) AS payee
  FROM steps t JOIN steps p ON p.account_number = t.account_number
   AND p.page = '/payee/add' AND (p.txn_time, p.timestamp) < (t.txn_time, t.timestamp)
  WHERE t.page = '/transfer/confirm' GROUP BY ALL
)
SELECT y.account_number, y.timestamp, transfer_at, payee[1] AS payee_at, max(c.txn_time) AS changed_at
FROM payees y JOIN steps c ON c.account_number = y.account_number
 AND c.page IN ('/password/reset', '/profile/email') AND (c.txn_time, c.timestamp) < payee
GROUP BY ALL HAVING max(c.txn_time) >= transfer_at - INTERVAL 60 MINUTE"""


def _changed(name: str) -> str:
    before = (
        f"last_value(nullif({name}, '') IGNORE NULLS) OVER (PARTITION BY jsession_id "
        "ORDER BY txn_time, timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return f"coalesce({name} <> '' AND {name} <> {before}, false) AS {name.replace('_number', '')}_change"


SESSION_CHANGES = f"""{PORTAL_WIDE}
SELECT * FROM (
  SELECT jsession_id, timestamp, txn_time AS seen_at, {_changed('account_number')},
         {_changed('client_ip')}, {_changed('user_agent')}, eshr <> '' AS staff
  FROM wide WHERE jsession_id <> ''
) WHERE account_change OR client_ip_change OR user_agent_change"""

PAGE_STEPS = f"""{PORTAL_WIDE},
steps AS (
  SELECT jsession_id, page,
         lead(page) OVER (PARTITION BY jsession_id ORDER BY txn_time, timestamp) AS next_page
  FROM wide WHERE jsession_id <> '' AND page <> ''
)
SELECT page, next_page, count(*) AS steps, count(DISTINCT jsession_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps WHERE next_page IS NOT NULL GROUP BY page, next_page"""

UNUSUAL_STAFF_HOURS = f"""{PORTAL_WIDE},
hourly AS (
  SELECT split_part(eshr, '|', 1) AS employee, date_trunc('hour', txn_time) AS hour_start,
         count(DISTINCT account_number) AS accounts
  FROM wide WHERE split_part(eshr, '|', 1) <> '' AND account_number <> '' GROUP BY ALL
)
SELECT employee, hour_start, accounts, usual_accounts FROM hourly
JOIN (SELECT employee, median(accounts)::double AS usual_accounts FROM hourly GROUP BY 1) USING (employee)
WHERE accounts > 3 * usual_accounts"""

REQUEST_RATES = f"""{PORTAL_WIDE}
SELECT account_number, date_trunc('minute', txn_time) AS minute_start, count(*) AS transactions,
       count(*) FILTER (WHERE method = 'POST') AS post_requests, count(*) > 10 AS above_threshold
FROM wide WHERE account_number <> '' GROUP BY 1, 2"""

ORACLE_SQL: dict[str, str] = {
    "takeover_sequences": TAKEOVERS,
    "session_takeover_signals": SESSION_CHANGES,
    "session_page_flows": PAGE_STEPS,
    "staff_access_anomalies": UNUSUAL_STAFF_HOURS,
    "account_request_rate": REQUEST_RATES,
    "log_to_table": WIDE_TRANSACTIONS,
    "records_to_table": f"{_feed_wide(True)} SELECT {WIDE_COLUMNS} FROM wide",
    "widen_records": f"{_feed_wide(False)} SELECT {WIDE_COLUMNS} FROM wide",
    "quarantine_bad_lines": QUARANTINE_REASONS,
    "quarantine_bad_records": BAD_RECORDS,
    "dedup_lines": DISTINCT_LINES,
    "clean_records": CLEAN_RECORDS,
    "group_transactions": ORDERED_RECORDS,
    "pivot_sections": SECTIONS,
    "payload_tokens": PAYLOAD_TOKENS,
    "decode_columns": DECODED_TOKENS,
    "request_columns": _wide_select("timestamp, method, page"),
    "header_columns": _wide_select("timestamp, host, user_agent"),
    "cookie_columns": _wide_select("timestamp, jsession_id, eshr"),
    "connection_columns": _wide_select("timestamp, client_ip, client_port, server_ip, server_port"),
    "connection_columns_labelled": (
        f"{LOG_WIDE_LABELLED} SELECT timestamp, client_ip, client_port, server_ip, server_port FROM wide"
    ),
    "param_columns": _wide_select(
        "timestamp, customer_email_address, om_req_id, account_number, notes"
    ),
    "customer_emails": _wide_select("timestamp, customer_email_address"),
    "request_codes": _wide_select("timestamp, om_req_id"),
    "agent_column": _wide_select("timestamp, user_agent_changed"),
    "xdata_column": _wide_select("timestamp, sdata"),
    "tag_profile": TAGS_PROFILED,
    "key_skew": HOT_KEYS,
    "late_lines": LATE_RECORDS,
    "shard_quality": SHARD_HEALTH,
    "records_quality": FEED_HEALTH,
    "retired_sensor_lines": LINES_AFTER_RETIREMENT,
    "site_daily_traffic": SITE_DAYS,
    "repeated_tags": REPEATED_TAGS,
    "empty_transactions": EMPTY_TRANSACTIONS,
    "page_method_counts": PAGE_METHODS,
    "top_pages_per_host": TOP_PAGES,
    "traffic_rollup": HOST_METHOD_ROLLUP,
    "agent_header_pairs": AGENT_PAIRS,
    "transactions_per_hour": HOURLY_TRANSACTIONS,
    "session_summary": SESSIONS,
    "account_activity": ACCOUNTS,
    "shared_emails": SHARED_EMAILS,
    "shared_client_ips": SHARED_CLIENT_IPS,
    "request_code_reuse": REUSED_CODES,
    "eshr_parts": STAFF_COOKIE_PARTS,
    "employee_account_access": EMPLOYEE_ACCESS,
    "email_domains": EMAIL_DOMAINS,
    "email_changes": EMAIL_CHANGES,
    "case_traffic_summary": CASE_TRAFFIC,
}
