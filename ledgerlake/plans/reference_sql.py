"""DuckDB SQL stating what the queries return, written independently of the Spark plans.

Each constant is a complete query over the source tables registered as views under their
own names (``profile_fields``, ``txn_fields``, ``profile_lines``, ``txn_lines``).  Dedup
here uses ``ROW_NUMBER`` windows rather than the struct maximum the Spark plans use, and the
text rules use RE2 patterns, so agreement checks the rules rather than one formulation.
Queries whose result is approximate by design have no SQL.
"""

# Python's white-space characters as an RE2 character-class body.
WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

DIGITS = "[0-9](?:_?[0-9])*"
AMOUNT_RE = (
    f"[{WS}]*(?:[+-]?(?:{DIGITS}(?:\\.(?:{DIGITS})?)?|\\.{DIGITS})(?:[eE][+-]?{DIGITS})?"
    f"|[+-]?(?i:nan|inf|infinity))[{WS}]*"
)
TIMESTAMP_RE = (
    f"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})[{WS}]+([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})$"
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def _clean(x: str) -> str:
    return f"regexp_replace({_strip(x)}, '[^a-zA-Z0-9{WS}]', '', 'g')"


def _value(x: str) -> str:
    bare = f"replace({_strip(x)}, '_', '')"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{AMOUNT_RE}') THEN "
        f"CASE WHEN lower({bare}) IN ('nan', '+nan', '-nan') THEN 'nan'::DOUBLE "
        f"WHEN lower({bare}) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE "
        f"WHEN lower({bare}) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE "
        f"ELSE TRY_CAST({bare} AS DOUBLE) END END)"
    )


def _txn_parts(x: str) -> str:
    return f"string_split(split_part({x}, ' ', 1), '-')"


def _txn_ok(amount: str, date: str) -> str:
    return (
        f"(coalesce({_value(amount)} BETWEEN 0 AND 1000000, false) AND {date} IS NOT NULL "
        f"AND len({_txn_parts(date)}) >= 3)"
    )


def _profile_ok(email: str, date: str) -> str:
    return (
        f"(coalesce({email}, 'null') <> 'null' "
        f"AND len(string_split(coalesce({date}, '2099-12-01'), '-')) = 3)"
    )


def _timestamp(x: str) -> str:
    def g(i: int) -> str:
        return f"CAST(regexp_extract({x}, '{TIMESTAMP_RE}', {i}) AS INTEGER)"

    return (
        f"(CASE WHEN regexp_matches({x}, '{TIMESTAMP_RE}') AND {g(1)} >= 1 AND {g(4)} <= 23 "
        f"AND {g(5)} <= 59 AND {g(6)} <= 59 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', "
        f"{g(1)}, {g(2)}, {g(3)}, {g(4)}, {g(5)}, {g(6)}) AS TIMESTAMP) END)"
    )


def _enriched(src: str) -> str:
    """The nine silver transaction columns of records in ``src`` that pass the checks."""
    return f"""
    SELECT transaction_id, customer_id, transaction_date,
           {_value('amount')} AS amount,
           {_clean('category')} AS category,
           {_value('amount')} > 1000 AS is_large_transaction,
           {_txn_parts('transaction_date')}[1] AS year,
           {_txn_parts('transaction_date')}[2] AS month,
           {_txn_parts('transaction_date')}[3] AS day
    FROM {src} WHERE {_txn_ok('amount', 'transaction_date')}"""


def _profile_enriched(src: str) -> str:
    parts = "string_split(coalesce(signup_date, '2099-12-01'), '-')"
    return f"""
    SELECT customer_id, first_name, last_name, email, signup_date,
           {parts}[1] AS year, {parts}[2] AS month, {parts}[3] AS day
    FROM {src} WHERE {_profile_ok('email', 'signup_date')}"""


BY_CATEGORY = (
    "ORDER BY category DESC NULLS LAST, customer_id DESC NULLS LAST, "
    "transaction_date DESC NULLS LAST, amount DESC NULLS LAST"
)
BY_DATE = (
    "ORDER BY transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST, "
    "amount DESC NULLS LAST, category DESC NULLS LAST"
)
BY_SIGNUP = (
    "ORDER BY signup_date DESC NULLS LAST, first_name DESC NULLS LAST, "
    "last_name DESC NULLS LAST, email DESC NULLS LAST"
)


def _kept_txn(src: str, order: str = BY_CATEGORY) -> str:
    return f"""
    SELECT transaction_id, customer_id, transaction_date, amount, category FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id {order}) AS rn FROM {src}
    ) WHERE rn = 1"""


def _kept_profile(src: str) -> str:
    return f"""
    SELECT customer_id, first_name, last_name, email, signup_date FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id {BY_SIGNUP}) AS rn FROM {src}
    ) WHERE rn = 1"""


def _scan(src: str, names: list[str]) -> str:
    cols = ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(names))
    return f"""
    SELECT file_path, line_no, line, {cols} FROM (
      SELECT file_path, line_no, line, string_split(line, ',') AS f FROM {src} WHERE line_no > 1
    ) WHERE len(f) >= {len(names)}"""


PROFILE_NAMES = ["customer_id", "first_name", "last_name", "email", "signup_date"]
TXN_NAMES = ["transaction_id", "customer_id", "transaction_date", "amount", "category"]
SILVER_PROFILE_COLS = "customer_id, first_name, last_name, email, signup_date, year, month, day"
SILVER_TXN_COLS = (
    "transaction_id, customer_id, transaction_date, amount, category, is_large_transaction, "
    "year, month, day"
)

# Shared building blocks, as CTEs.
CLEAN_TXN_CTE = f"WITH kept AS ({_kept_txn('txn_fields')}), clean AS ({_enriched('kept')})"
CLEAN_PROFILE_CTE = f"WITH pk AS ({_kept_profile('profile_fields')}), cp AS ({_profile_enriched('pk')})"
TXN_SCAN_CTE = f"ts AS ({_scan('txn_lines', TXN_NAMES)})"
PROFILE_SCAN_CTE = f"ps AS ({_scan('profile_lines', PROFILE_NAMES)})"
SILVER_TXN_CTE = f"WITH {TXN_SCAN_CTE}, sk AS ({_kept_txn('ts')}), st AS ({_enriched('sk')})"
SILVER_BOTH_CTE = (
    f"{SILVER_TXN_CTE}, {PROFILE_SCAN_CTE}, spk AS ({_kept_profile('ps')}), "
    f"sp AS ({_profile_enriched('spk')})"
)

PARSE_AMOUNT_SQL = f"SELECT transaction_id, amount, {_value('amount')} AS amount_value FROM txn_fields"

AMOUNT_RANGE_SQL = f"""
SELECT transaction_id, {_value('amount')} AS amount FROM txn_fields
WHERE {_value('amount')} BETWEEN 0 AND 1000000"""

LARGE_FLAG_SQL = f"""
SELECT transaction_id, amount, amount > 1000 AS is_large_transaction FROM ({AMOUNT_RANGE_SQL})"""

CLEAN_CATEGORY_SQL = f"SELECT DISTINCT category, {_clean('category')} AS clean FROM txn_fields"

PROFILE_DATE_PARTS_SQL = """
SELECT signup_date, p[1] AS year, p[2] AS month, p[3] AS day FROM (
  SELECT DISTINCT signup_date, string_split(signup_date, '-') AS p
  FROM profile_fields WHERE signup_date IS NOT NULL
) WHERE len(p) = 3"""

TRANSACTION_DATE_PARTS_SQL = f"""
SELECT transaction_date, p[1] AS year, p[2] AS month, p[3] AS day FROM (
  SELECT DISTINCT transaction_date, {_txn_parts('transaction_date')} AS p
  FROM txn_fields WHERE transaction_date IS NOT NULL
) WHERE len(p) >= 3"""

PARSE_TIMESTAMP_SQL = f"""
SELECT transaction_date, {_timestamp('transaction_date')} AS ts
FROM (SELECT DISTINCT transaction_date FROM txn_fields WHERE transaction_date IS NOT NULL)"""

VALID_PROFILES_SQL = (
    f"SELECT * FROM profile_fields WHERE {_profile_ok('email', 'signup_date')}"
)

ENRICH_TRANSACTIONS_SQL = _enriched("txn_fields")

DEDUP_PROFILES_SQL = _kept_profile("profile_fields")
DEDUP_TRANSACTIONS_SQL = _kept_txn("txn_fields")
DEDUP_TRANSACTIONS_BY_DATE_SQL = _kept_txn("txn_fields", BY_DATE)

LATEST_TRANSACTION_SQL = f"""
SELECT customer_id, transaction_id, transaction_date, amount, category, ts FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ts DESC,
    transaction_id DESC NULLS LAST, amount DESC NULLS LAST, category DESC NULLS LAST,
    transaction_date DESC NULLS LAST) AS rn
  FROM (SELECT *, {_timestamp('transaction_date')} AS ts FROM txn_fields)
  WHERE ts IS NOT NULL
) WHERE rn = 1"""

DEDUP_ORDER_AUDIT_SQL = f"""
WITH c AS ({_kept_txn('txn_fields')}), d AS ({_kept_txn('txn_fields', BY_DATE)})
SELECT c.transaction_id,
  struct_pack(customer_id := c.customer_id, transaction_date := c.transaction_date,
              amount := c.amount, category := c.category) AS by_category,
  struct_pack(customer_id := d.customer_id, transaction_date := d.transaction_date,
              amount := d.amount, category := d.category) AS by_date
FROM c JOIN d USING (transaction_id)
WHERE (c.customer_id, c.transaction_date, c.amount, c.category)
  IS DISTINCT FROM (d.customer_id, d.transaction_date, d.amount, d.category)"""

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS row_count,
  count(DISTINCT struct_pack(a := customer_id, b := transaction_date, c := amount, d := category))
    AS distinct_rows
FROM txn_fields GROUP BY transaction_id HAVING count(*) > 1"""

REPEATED_ROWS_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount, category, count(*) AS copies
FROM txn_fields GROUP BY ALL HAVING count(*) >= 2"""

CLEAN_PROFILES_SQL = f"{CLEAN_PROFILE_CTE} SELECT * FROM cp"
CLEAN_TRANSACTIONS_SQL = f"{CLEAN_TXN_CTE} SELECT * FROM clean"

VANISHED_PROFILES_SQL = f"""
WITH pk AS ({_kept_profile('profile_fields')}),
anyok AS (SELECT customer_id, bool_or({_profile_ok('email', 'signup_date')}) AS ok
          FROM profile_fields GROUP BY customer_id)
SELECT pk.customer_id,
  CASE WHEN coalesce(email, 'null') = 'null' THEN 'null_email' ELSE 'bad_date' END AS reason,
  anyok.ok AS had_valid_row
FROM pk JOIN anyok USING (customer_id)
WHERE NOT {_profile_ok('email', 'signup_date')}"""

VANISHED_TRANSACTIONS_SQL = f"""
WITH k AS ({_kept_txn('txn_fields')}),
anyok AS (SELECT transaction_id, bool_or({_txn_ok('amount', 'transaction_date')}) AS ok
          FROM txn_fields GROUP BY transaction_id)
SELECT k.transaction_id,
  CASE WHEN {_value('amount')} IS NULL THEN 'bad_amount'
       WHEN NOT ({_value('amount')} BETWEEN 0 AND 1000000) THEN 'out_of_range'
       ELSE 'bad_date' END AS reason,
  anyok.ok AS had_valid_row
FROM k JOIN anyok USING (transaction_id)
WHERE NOT {_txn_ok('amount', 'transaction_date')}"""

CUSTOMER_TOTALS_HISTORY_SQL = (
    f"{CLEAN_TXN_CTE} SELECT customer_id, round(sum(amount), 2) AS total_amount FROM clean GROUP BY 1"
)
CATEGORY_TOTALS_HISTORY_SQL = (
    f"{CLEAN_TXN_CTE} SELECT category, round(sum(amount), 2) AS total_amount FROM clean GROUP BY 1"
)


def _spending(profiles: str, txns: str) -> str:
    return f"""
    SELECT p.customer_id, p.first_name, p.last_name, p.email, p.signup_date, p.year, p.month,
           p.day, round(sum(t.amount), 2) AS total_spending
    FROM {profiles} p LEFT JOIN {txns} t ON p.customer_id = t.customer_id
    GROUP BY ALL ORDER BY total_spending DESC NULLS LAST, customer_id"""


CUSTOMER_SPENDING_HISTORY_SQL = f"{CLEAN_TXN_CTE}, {CLEAN_PROFILE_CTE[5:]} {_spending('cp', 'clean')}"

PROFILE_TRANSACTION_JOIN_SQL = f"""{CLEAN_TXN_CTE}, {CLEAN_PROFILE_CTE[5:]}
SELECT cp.customer_id, clean.transaction_id, clean.amount
FROM cp LEFT JOIN clean ON cp.customer_id = clean.customer_id"""


def _totals(keys: str) -> str:
    return (
        f"{CLEAN_TXN_CTE} SELECT {keys}, round(sum(amount), 2) AS total_amount, "
        f"count(*) AS transactions FROM clean GROUP BY ALL"
    )


DAILY_TOTALS_SQL = _totals("year, month, day")
MONTHLY_TOTALS_SQL = _totals("year, month")
CATEGORY_MONTH_TOTALS_SQL = _totals("category, year, month")
CUSTOMER_CATEGORY_TOTALS_SQL = _totals("customer_id, category")

LARGE_TRANSACTION_TOTALS_SQL = f"""{CLEAN_TXN_CTE}
SELECT customer_id, count(*) AS large_count, round(sum(amount), 2) AS large_amount
FROM clean WHERE is_large_transaction GROUP BY 1"""

# --- landed lines --------------------------------------------------------------------------------

PROFILE_SCAN_SQL = f"""
SELECT file_path, line_no, customer_id, first_name, last_name, email, signup_date
FROM ({_scan('profile_lines', PROFILE_NAMES)})"""

TRANSACTION_SCAN_SQL = f"""
SELECT file_path, line_no, transaction_id, customer_id, transaction_date, amount, category
FROM ({_scan('txn_lines', TXN_NAMES)})"""

SILVER_TRANSACTIONS_SQL = f"{SILVER_TXN_CTE} SELECT * FROM st"
SILVER_TRANSACTIONS_BY_DATE_SQL = (
    f"WITH {TXN_SCAN_CTE}, sk AS ({_kept_txn('ts', BY_DATE)}), st AS ({_enriched('sk')}) "
    "SELECT * FROM st"
)
SILVER_PROFILE_SQL = f"{SILVER_BOTH_CTE} SELECT * FROM sp"
TRANSACTIONS_WITHOUT_DEDUP_SQL = f"WITH {TXN_SCAN_CTE} {_enriched('ts')}"

CUSTOMER_TOTALS_SQL = (
    f"{SILVER_TXN_CTE} SELECT customer_id, round(sum(amount), 2) AS total_amount FROM st GROUP BY 1"
)
CATEGORY_TOTALS_SQL = (
    f"{SILVER_TXN_CTE} SELECT category, round(sum(amount), 2) AS total_amount FROM st GROUP BY 1"
)
CUSTOMER_SPENDING_SQL = f"{SILVER_BOTH_CTE} {_spending('sp', 'st')}"

ORPHAN_TRANSACTIONS_SQL = f"""{SILVER_BOTH_CTE}
SELECT {SILVER_TXN_COLS} FROM st WHERE customer_id NOT IN (SELECT customer_id FROM sp)"""

CUSTOMERS_WITHOUT_TRANSACTIONS_SQL = f"""{SILVER_BOTH_CTE}
SELECT {SILVER_PROFILE_COLS} FROM sp
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.customer_id = sp.customer_id)"""

SPENDING_BY_SIGNUP_MONTH_SQL = f"""{SILVER_BOTH_CTE}, rep AS ({_spending('sp', 'st')})
SELECT year, month, count(*) AS customers, count(total_spending) AS spenders,
  round(sum(total_spending), 2) AS total_spending
FROM rep GROUP BY year, month"""

TOP_SPENDERS_SQL = f"""{SILVER_BOTH_CTE}, rep AS ({_spending('sp', 'st')})
SELECT customer_id, email, total_spending,
  CAST(ROW_NUMBER() OVER (ORDER BY total_spending DESC, customer_id) AS INTEGER) AS spend_rank
FROM rep WHERE total_spending IS NOT NULL
ORDER BY total_spending DESC, customer_id LIMIT 100"""

SPENDING_AFTER_PROFILE_RERUN_SQL = f"""{SILVER_BOTH_CTE},
twice AS (SELECT * FROM sp UNION ALL SELECT * FROM sp)
{_spending('twice', 'st')}"""

TABLE_APPEND_SQL = f"{SILVER_BOTH_CTE} SELECT * FROM sp UNION ALL SELECT * FROM sp"

RAW_LANDING_SQL = """
SELECT 'profiles' AS source, file_path, line_no, line FROM profile_lines
UNION ALL
SELECT 'transactions' AS source, file_path, line_no, line FROM txn_lines"""


def _audit(src: str, source: str) -> str:
    n = "len(string_split(line, ','))"
    return f"""
    SELECT '{source}' AS source, file_path, max(arrived_at) AS arrived_at, count(*) AS line_count,
      count(*) FILTER (WHERE line_no > 1) AS data_lines,
      count(*) FILTER (WHERE line_no > 1 AND line = '') AS blank_lines,
      count(*) FILTER (WHERE line_no > 1 AND {n} < 5) AS short_lines,
      count(*) FILTER (WHERE line_no > 1 AND {n} > 5) AS long_lines
    FROM {src} GROUP BY file_path"""


LANDING_AUDIT_SQL = f"{_audit('profile_lines', 'profiles')} UNION ALL {_audit('txn_lines', 'transactions')}"

LATE_TRANSACTIONS_SQL = f"""WITH {TXN_SCAN_CTE}
SELECT file_path, line_no, transaction_id, transaction_date, days_late FROM (
  SELECT *, CAST(date_diff('day',
      TRY_CAST(CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               THEN substr(transaction_date, 1, 10) END AS DATE),
      TRY_CAST(split_part(file_path, '/', 3) AS DATE)) AS INTEGER) AS days_late
  FROM ts
) WHERE days_late >= 2"""


def _quarantine(lines: str, scan_cte: str, scan: str, kept: str, names: list[str], reason: str) -> str:
    on = " AND ".join(f"s.{n} = k.{n}" for n in names)
    return f"""WITH {scan_cte}, k AS (SELECT *, {reason} AS reason FROM ({kept}))
    SELECT file_path, line_no, line, 'short_row' AS reason FROM {lines}
      WHERE line_no > 1 AND len(string_split(line, ',')) < {len(names)}
    UNION ALL
    SELECT s.file_path, s.line_no, s.line, k.reason FROM {scan} s JOIN k ON {on}
      WHERE k.reason IS NOT NULL"""


PROFILE_REASON = (
    f"CASE WHEN coalesce(email, 'null') = 'null' THEN 'null_email' "
    f"WHEN len(string_split(coalesce(signup_date, '2099-12-01'), '-')) <> 3 THEN 'bad_date' END"
)
TXN_REASON = (
    f"CASE WHEN {_value('amount')} IS NULL THEN 'bad_amount' "
    f"WHEN NOT ({_value('amount')} BETWEEN 0 AND 1000000) THEN 'out_of_range' "
    f"WHEN transaction_date IS NULL OR len({_txn_parts('transaction_date')}) < 3 THEN 'bad_date' END"
)
PROFILE_QUARANTINE_SQL = _quarantine(
    "profile_lines", PROFILE_SCAN_CTE, "ps", _kept_profile("ps"), PROFILE_NAMES, PROFILE_REASON
)
TRANSACTION_QUARANTINE_SQL = _quarantine(
    "txn_lines", TXN_SCAN_CTE, "ts", _kept_txn("ts"), TXN_NAMES, TXN_REASON
)
QUARANTINE_SUMMARY_SQL = f"""
SELECT 'profiles' AS source, reason, count(*) AS line_count FROM ({PROFILE_QUARANTINE_SQL}) GROUP BY reason
UNION ALL
SELECT 'transactions' AS source, reason, count(*) AS line_count FROM ({TRANSACTION_QUARANTINE_SQL}) GROUP BY reason"""

TRANSACTIONS_MERGE_SQL = f"""WITH {TXN_SCAN_CTE},
allrows AS (SELECT {', '.join(TXN_NAMES)} FROM txn_fields UNION ALL SELECT {', '.join(TXN_NAMES)} FROM ts),
k AS ({_kept_txn('allrows')})
{_enriched('k')}"""

PROFILE_MERGE_SQL = f"""WITH {PROFILE_SCAN_CTE},
allrows AS (SELECT {', '.join(PROFILE_NAMES)} FROM profile_fields
            UNION ALL SELECT {', '.join(PROFILE_NAMES)} FROM ps),
k AS ({_kept_profile('allrows')})
{_profile_enriched('k')}"""

FULL_REFRESH_SQL = f"""{SILVER_BOTH_CTE}
SELECT 'raw_lines' AS table_name, (SELECT count(*) FROM profile_lines) + (SELECT count(*) FROM txn_lines) AS row_count
UNION ALL SELECT 'silver_profile', count(*) FROM sp
UNION ALL SELECT 'silver_transactions', count(*) FROM st
UNION ALL SELECT 'customer_totals', count(DISTINCT customer_id) FROM st
UNION ALL SELECT 'category_totals', count(DISTINCT category) FROM st
UNION ALL SELECT 'customer_spending', count(*) FROM sp"""

MONTH_RESTATEMENTS_SQL = f"""
WITH ts AS ({_scan('(SELECT *, line_id AS _id FROM txn_lines)', TXN_NAMES)}),
arrived AS (SELECT DISTINCT file_path, arrived_at::DATE AS day FROM txn_lines),
days AS (SELECT row_number() OVER (ORDER BY day) AS n, day FROM (SELECT DISTINCT day FROM arrived)),
seen AS (SELECT days.n || '|' || transaction_id AS transaction_id, customer_id, transaction_date, amount, category
         FROM days JOIN arrived ON arrived.day <= days.day JOIN ts USING (file_path)),
k AS ({_kept_txn('seen')}), e AS ({_enriched('k')}),
run AS (SELECT split_part(transaction_id, '|', 1)::BIGINT AS n, * REPLACE (substr(transaction_id, instr(transaction_id, '|') + 1) AS transaction_id) FROM e),
added AS (SELECT * FROM run EXCEPT SELECT n + 1, * EXCLUDE n FROM run),
removed AS (SELECT n + 1 AS n, * EXCLUDE n FROM run WHERE n < (SELECT max(n) FROM days) EXCEPT SELECT * FROM run),
moved AS (SELECT n, year, month, 1 AS a, 0 AS r FROM added UNION ALL SELECT n, year, month, 0, 1 FROM removed),
months AS (SELECT n, year, month, sum(a)::BIGINT AS rows_added, sum(r)::BIGINT AS rows_removed FROM moved GROUP BY ALL),
totals AS (SELECT n, year, month, round(sum(amount), 2) AS total FROM run GROUP BY ALL)
SELECT day AS run_date, m.year, m.month, rows_added, rows_removed,
       coalesce(b.total, 0) AS total_before, coalesce(a.total, 0) AS total_after
FROM months m JOIN days USING (n)
LEFT JOIN totals b ON b.n = m.n - 1 AND b.year = m.year AND b.month = m.month
LEFT JOIN totals a ON a.n = m.n AND a.year = m.year AND a.month = m.month"""

SPENDING_REPORT_CHANGES_SQL = f"""
WITH o AS ({CUSTOMER_SPENDING_HISTORY_SQL}), mp AS ({PROFILE_MERGE_SQL}), mt AS ({TRANSACTIONS_MERGE_SQL}),
n AS ({_spending('mp', 'mt')})
SELECT 'removed' AS change, o.*, o.total_spending AS previous_spending FROM o WHERE customer_id NOT IN (SELECT customer_id FROM n)
UNION ALL SELECT 'added', n.*, NULL FROM n WHERE customer_id NOT IN (SELECT customer_id FROM o)
UNION ALL SELECT 'changed', d.*, o.total_spending FROM (SELECT * FROM n EXCEPT SELECT * FROM o) d JOIN o USING (customer_id)"""

DELIVERY_RECONCILIATION_SQL = f"""{SILVER_BOTH_CTE},
lined AS (SELECT ts.*, arrived_at FROM ts JOIN txn_lines USING (file_path, line_no)),
placed AS (SELECT l.file_path, l.transaction_id, l.customer_id,
             (l.customer_id, l.transaction_date, l.amount, l.category) = (sk.customer_id, sk.transaction_date, sk.amount, sk.category) AS kept,
             row_number() OVER (PARTITION BY l.transaction_id, l.customer_id, l.transaction_date, l.amount, l.category
                                ORDER BY arrived_at, l.file_path, l.line_no) AS copy
           FROM lined l JOIN sk USING (transaction_id)),
fates AS (SELECT p.file_path, CASE WHEN NOT kept THEN 'superseded' WHEN copy > 1 THEN 'repeated'
                                   WHEN st.transaction_id IS NULL THEN 'rejected' ELSE 'silver' END AS fate,
                 st.amount, p.customer_id IN (SELECT customer_id FROM sp) AS reported
          FROM placed p LEFT JOIN st USING (transaction_id)),
counts AS (SELECT file_path, count(*) FILTER (fate = 'superseded') AS a, count(*) FILTER (fate = 'repeated') AS b,
                  count(*) FILTER (fate = 'rejected') AS c, count(*) FILTER (fate = 'silver') AS d,
                  round(sum(amount) FILTER (fate = 'silver'), 2) AS e, round(sum(amount) FILTER (fate = 'silver' AND reported), 2) AS f
           FROM fates GROUP BY 1)
SELECT file_path, data_lines, short_lines, coalesce(a, 0) AS superseded_lines, coalesce(b, 0) AS repeated_lines, coalesce(c, 0) AS rejected_lines,
       coalesce(d, 0) AS silver_lines, coalesce(e, 0) AS silver_amount, coalesce(f, 0) AS reported_amount
FROM ({_audit('txn_lines', 'transactions')}) LEFT JOIN counts USING (file_path)"""

COHORT_RETENTION_SQL = f"""{CLEAN_TXN_CTE}, {CLEAN_PROFILE_CTE[5:]},
s AS (SELECT customer_id, make_date(year::INT, month::INT, 1) AS signup FROM cp
      WHERE signup_date IS NOT NULL AND regexp_full_match(year, '[0-9]{{4}}') AND regexp_full_match(month, '0?[1-9]|1[0-2]')),
t AS (SELECT customer_id, amount, make_date(year::INT, month::INT, 1) AS bought FROM clean
      WHERE regexp_full_match(year, '[0-9]{{4}}') AND regexp_full_match(month, '0?[1-9]|1[0-2]'))
SELECT strftime(signup, '%Y-%m') AS signup_month, datediff('month', signup, bought)::INT AS months_since_signup,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers, round(sum(amount), 2) AS total_spending
FROM s JOIN t USING (customer_id) JOIN (SELECT signup, count(*) AS cohort_size FROM s GROUP BY 1) USING (signup) GROUP BY 1, 2"""


def _described(table: str, source: str, columns: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i} AS position, '{kind}' AS data_type, count(*) AS row_count, "
        f"count(*) FILTER ({c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {source}"
        for i, c in enumerate(columns.split(", "), start=1)
        for kind in [{"is_large_transaction": "boolean", "amount": "double"}.get(c, "double" if c.startswith("total_") else "string")]
    ]
    return " UNION ALL ".join(parts)


DATABASE_REFRESH_SQL = f"""{SILVER_BOTH_CTE}, rep AS ({_spending('sp', 'st')}),
ct AS (SELECT customer_id, round(sum(amount), 2) AS total_amount FROM st GROUP BY 1),
gt AS (SELECT category, round(sum(amount), 2) AS total_amount FROM st GROUP BY 1)
""" + " UNION ALL ".join([
    _described("silver_profile", "sp", SILVER_PROFILE_COLS), _described("silver_transactions", "st", SILVER_TXN_COLS),
    _described("customer_totals", "ct", "customer_id, total_amount"), _described("category_totals", "gt", "category, total_amount"),
    _described("customer_spending", "rep", f"{SILVER_PROFILE_COLS}, total_spending"),
])

ORACLE_SQL: dict[str, str] = {
    "month_restatements": MONTH_RESTATEMENTS_SQL,
    "spending_report_changes": SPENDING_REPORT_CHANGES_SQL,
    "delivery_reconciliation": DELIVERY_RECONCILIATION_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "database_refresh": DATABASE_REFRESH_SQL,
    "parse_amount": PARSE_AMOUNT_SQL,
    "amount_range": AMOUNT_RANGE_SQL,
    "large_flag": LARGE_FLAG_SQL,
    "clean_category": CLEAN_CATEGORY_SQL,
    "profile_date_parts": PROFILE_DATE_PARTS_SQL,
    "transaction_date_parts": TRANSACTION_DATE_PARTS_SQL,
    "parse_timestamp": PARSE_TIMESTAMP_SQL,
    "valid_profiles": VALID_PROFILES_SQL,
    "enrich_transactions": ENRICH_TRANSACTIONS_SQL,
    "dedup_profiles": DEDUP_PROFILES_SQL,
    "dedup_transactions": DEDUP_TRANSACTIONS_SQL,
    "dedup_transactions_by_date": DEDUP_TRANSACTIONS_BY_DATE_SQL,
    "latest_transaction": LATEST_TRANSACTION_SQL,
    "dedup_order_audit": DEDUP_ORDER_AUDIT_SQL,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS_SQL,
    "repeated_rows": REPEATED_ROWS_SQL,
    "clean_profiles": CLEAN_PROFILES_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "vanished_profiles": VANISHED_PROFILES_SQL,
    "vanished_transactions": VANISHED_TRANSACTIONS_SQL,
    "customer_totals_history": CUSTOMER_TOTALS_HISTORY_SQL,
    "category_totals_history": CATEGORY_TOTALS_HISTORY_SQL,
    "customer_spending_history": CUSTOMER_SPENDING_HISTORY_SQL,
    "profile_transaction_join": PROFILE_TRANSACTION_JOIN_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "category_month_totals": CATEGORY_MONTH_TOTALS_SQL,
    "customer_category_totals": CUSTOMER_CATEGORY_TOTALS_SQL,
    "large_transaction_totals": LARGE_TRANSACTION_TOTALS_SQL,
    "profile_scan": PROFILE_SCAN_SQL,
    "transaction_scan": TRANSACTION_SCAN_SQL,
    "landing_audit": LANDING_AUDIT_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "raw_landing": RAW_LANDING_SQL,
    "raw_text_landing": RAW_LANDING_SQL,
    "silver_profile": SILVER_PROFILE_SQL,
    "silver_transactions": SILVER_TRANSACTIONS_SQL,
    "silver_transactions_by_date": SILVER_TRANSACTIONS_BY_DATE_SQL,
    "transactions_without_dedup": TRANSACTIONS_WITHOUT_DEDUP_SQL,
    "table_overwrite": SILVER_TRANSACTIONS_SQL,
    "table_append": TABLE_APPEND_SQL,
    "silver_transactions_partitioned": SILVER_TRANSACTIONS_SQL,
    "customer_totals": CUSTOMER_TOTALS_SQL,
    "category_totals": CATEGORY_TOTALS_SQL,
    "customer_spending": CUSTOMER_SPENDING_SQL,
    "customer_spending_sql": CUSTOMER_SPENDING_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "customers_without_transactions": CUSTOMERS_WITHOUT_TRANSACTIONS_SQL,
    "spending_by_signup_month": SPENDING_BY_SIGNUP_MONTH_SQL,
    "top_spenders": TOP_SPENDERS_SQL,
    "spending_after_profile_rerun": SPENDING_AFTER_PROFILE_RERUN_SQL,
    "profile_quarantine": PROFILE_QUARANTINE_SQL,
    "transaction_quarantine": TRANSACTION_QUARANTINE_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "transactions_merge": TRANSACTIONS_MERGE_SQL,
    "profile_merge": PROFILE_MERGE_SQL,
    "full_refresh": FULL_REFRESH_SQL,
    "transactions_stream": SILVER_TRANSACTIONS_SQL,
    "profile_stream": SILVER_PROFILE_SQL,
    "customer_totals_stream": CUSTOMER_TOTALS_SQL,
    "category_totals_stream": CATEGORY_TOTALS_SQL,
    "landing_stream": RAW_LANDING_SQL,
}
