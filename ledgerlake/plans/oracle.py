"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each statement reads the landed tables as views named after them. Shared pieces (the date
test, the money conversion, the validation rules) are written once as SQL fragments.
"""

from __future__ import annotations


def _is_dt(x: str) -> str:
    """DuckDB expression: the datetime value of text ``x`` under the accepted layouts."""
    t = f"trim({x})"
    return (
        "(CASE "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y') "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '\\d{{8}}') THEN try_strptime({t}, '%Y%m%d') "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)"
    )


def parsed_datetime(x: str) -> str:
    v = _is_dt(x)
    return f"(CASE WHEN year({v}) BETWEEN 1753 AND 9999 THEN {v} END)"


def money(x: str) -> str:
    cleaned = f"replace(replace(trim({x}), '$', ''), ',', '')"
    return f"(CASE WHEN {cleaned} <> '' THEN try_cast({cleaned} AS DECIMAL(19,4)) END)"


def money_bad(x: str) -> str:
    return f"({x} IS NOT NULL AND trim({x}) <> '' AND {money(x)} IS NULL)"


def _audit(feed: str, key: str, discard_sql: str) -> str:
    return f"""
WITH landing AS (SELECT * FROM {feed}),
discard AS ({discard_sql}),
bad AS (SELECT DISTINCT src_file, rtrim({key}) AS k FROM discard WHERE {key} IS NOT NULL),
success AS (
  SELECT l.* FROM landing l
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.src_file = l.src_file AND b.k = rtrim(l.{key}))
),
t AS (SELECT src_file, count(*) AS n FROM landing GROUP BY 1),
d AS (SELECT src_file, count(*) AS n FROM discard GROUP BY 1),
s AS (SELECT src_file, count(*) AS n FROM success GROUP BY 1)
SELECT t.src_file AS file_name, CAST(t.n AS BIGINT) AS total_records,
       CAST(coalesce(s.n, 0) AS BIGINT) AS new_records, CAST(0 AS BIGINT) AS existing_records,
       CAST(coalesce(d.n, 0) AS BIGINT) AS error_records, CAST(coalesce(s.n, 0) AS BIGINT) AS loaded_records
FROM t LEFT JOIN d USING (src_file) LEFT JOIN s USING (src_file)
"""


CUSTOMER_DISCARD = f"""
  SELECT src_file, client_id, 'INVALID DATE OF BIRTH' AS r FROM landing WHERE {parsed_datetime('full_date')} IS NULL
  UNION ALL SELECT src_file, client_id, 'INVALID GENDER' FROM landing WHERE NOT (upper(rtrim(sex)) IN ('MALE', 'FEMALE'))
  UNION ALL SELECT src_file, client_id, 'INVALID SSN' FROM landing WHERE length(rtrim(replace(social, '-', ''))) <> 9
  UNION ALL SELECT src_file, client_id, 'INVALID EMAIL' FROM landing
    WHERE NOT (lower(email) LIKE '%@gmail.%' OR lower(email) LIKE '%@outlook.%'
               OR lower(email) LIKE '%@yahoo.%' OR lower(email) LIKE '%@hotmail.%')
"""

BRANCH_DISCARD = f"""
  SELECT src_file, branch_id, 'INVALID BANKCODE NUMBER' AS r FROM landing
    WHERE NOT coalesce(regexp_full_match(trim(bank_code), '[+-]?[$]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
  UNION ALL SELECT src_file, branch_id, 'INVALID DATE TYPE' FROM landing WHERE {parsed_datetime('branch_open_date')} IS NULL
"""

ACCOUNT_DISCARD = f"""
  SELECT src_file, account_id, 'INVALID ACCOUNT NUMBER' AS r FROM landing
    WHERE length(rtrim(substr(account_number, 1, 30))) <> 16
  UNION ALL SELECT src_file, account_id, 'INVALID ATM NUMBER' FROM landing
    WHERE length(rtrim(substr(atm_card_number, 1, 30))) <> 16
  UNION ALL SELECT src_file, account_id, 'INVALID ACCOUNT NUMBER' FROM landing l
    WHERE account_number IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM landing c WHERE c.src_file = l.src_file AND c.atm_card_number IS NULL)
      AND NOT EXISTS (SELECT 1 FROM landing c WHERE c.src_file = l.src_file
                      AND rtrim(c.atm_card_number) = rtrim(l.account_number))
  UNION ALL SELECT src_file, account_id, 'INVALID ACCOUNT OPEN DATE' FROM landing
    WHERE {parsed_datetime('account_open_date')} IS NULL
"""

CUSTOMER_FILE_AUDIT_SQL = _audit("customer_feed", "client_id", CUSTOMER_DISCARD)
BRANCH_FILE_AUDIT_SQL = _audit("branch_feed", "branch_id", BRANCH_DISCARD)
ACCOUNT_FILE_AUDIT_SQL = _audit("account_feed", "account_id", ACCOUNT_DISCARD)


def _master(feed: str, key: str, id_col: str, id_type: str, attrs: str) -> str:
    return f"""
WITH keyed AS (
  SELECT upper(trim({key})) AS nk, *,
         row_number() OVER (PARTITION BY upper(trim({key})) ORDER BY src_file, src_line) AS rn
  FROM {feed} WHERE {key} IS NOT NULL AND trim({key}) <> ''
)
SELECT CAST(row_number() OVER (ORDER BY nk) AS {id_type}) AS {id_col}, nk AS {key}, {attrs}
FROM keyed WHERE rn = 1
"""


BANK_MASTER_SQL = _master("bank_feed", "bank_code", "bank_id", "INTEGER", "trim(bank_name) AS bank_name")
PRODUCT_MASTER_SQL = _master(
    "product_feed", "product_type", "product_id", "INTEGER",
    "CASE WHEN trim(product_description) <> '' THEN trim(product_description) END AS product_description",
)
CHANNEL_MASTER_SQL = _master(
    "channel_feed", "channel_type", "channel_id", "INTEGER", "trim(channel_description) AS channel_description"
)
TXN_TYPE_MASTER_SQL = _master(
    "txn_type_feed", "txn_type_name", "txn_type_id", "SMALLINT", "trim(txn_type_description) AS txn_type_description"
)

TXN_FILE_CONTROL_TOTALS_SQL = f"""
WITH lines AS (
  SELECT src_file, src_line, count(*) AS copies, any_value(credit) AS credit, any_value(debit) AS debit,
         any_value(amount) AS amount, min(arrived_at) AS a0, max(arrived_at) AS a1
  FROM txn_feed GROUP BY 1, 2
)
SELECT src_file, CAST(sum(copies) AS BIGINT) AS landed_rows, CAST(count(*) AS BIGINT) AS distinct_lines,
       CAST(sum({money('credit')}) AS DECIMAL(29,4)) AS credit_total,
       CAST(sum({money('debit')}) AS DECIMAL(29,4)) AS debit_total,
       CAST(count(*) FILTER (WHERE {money_bad('credit')} OR {money_bad('debit')} OR {money_bad('amount')}) AS BIGINT) AS bad_amounts,
       min(a0) AS first_arrival, max(a1) AS last_arrival
FROM lines GROUP BY 1
"""

TRANSACTION_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM txn_feed"

CUSTOMER_FILE_CHANGE_COUNTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT src_file, rtrim(client_id) AS k FROM customer_feed
  WHERE client_id IS NOT NULL AND trim(client_id) <> ''
),
firsts AS (SELECT k, min(src_file) AS f0 FROM pairs GROUP BY 1),
counts AS (
  SELECT p.src_file, count(*) FILTER (WHERE p.src_file = f.f0) AS new_keys,
         count(*) FILTER (WHERE p.src_file <> f.f0) AS existing_keys
  FROM pairs p JOIN firsts f USING (k) GROUP BY 1
),
landed AS (SELECT src_file, count(*) AS landed_rows FROM customer_feed GROUP BY 1)
SELECT l.src_file, CAST(l.landed_rows AS BIGINT) AS landed_rows,
       CAST(coalesce(c.new_keys, 0) AS BIGINT) AS new_keys, CAST(coalesce(c.existing_keys, 0) AS BIGINT) AS existing_keys
FROM landed l LEFT JOIN counts c USING (src_file)
"""

LATE_ARRIVAL_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (src_file, src_line) * FROM txn_feed),
d AS (SELECT src_file, arrived_at, {parsed_datetime('transaction_date')} AS ts FROM lines)
SELECT src_file,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL) AS BIGINT) AS dated_lines,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS undated_lines,
       CAST(count(*) FILTER (WHERE arrived_at - ts > INTERVAL 48 HOUR) AS BIGINT) AS late_lines,
       max(epoch_us(arrived_at) - epoch_us(ts)) / 3600000000.0 AS max_lateness_hours
FROM d GROUP BY 1
"""

TXN_PK_SQL = """
WITH keyed AS (SELECT rtrim({key}) AS k, * EXCLUDE (src_file, src_line) FROM {feed}),
rows_per_key AS (SELECT k, count(*) AS row_count FROM keyed GROUP BY k),
distinct_per_key AS (SELECT k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM keyed) GROUP BY k),
per_key AS (SELECT * FROM rows_per_key JOIN distinct_per_key USING (k)
            UNION ALL SELECT NULL, r.row_count, d.distinct_rows
            FROM (SELECT count(*) AS row_count FROM keyed WHERE k IS NULL) r,
                 (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM keyed WHERE k IS NULL)) d
            WHERE r.row_count > 0)
SELECT '{feed}' AS feed, '{key}' AS key_column, k AS key_value, CAST(row_count AS BIGINT) AS row_count,
       CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM per_key WHERE k IS NULL OR row_count > 1
"""

FEED_PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + TXN_PK_SQL.format(feed=f, key=k) + ")"
    for f, k in (
        ("customer_feed", "client_id"), ("branch_feed", "branch_id"), ("account_feed", "account_id"),
        ("holder_feed", "customer_acc_id"), ("txn_feed", "trans_id"),
    )
)

ORACLE_SQL: dict[str, str] = {
    "customer_feed_validation": CUSTOMER_FILE_AUDIT_SQL,
    "branch_feed_validation": BRANCH_FILE_AUDIT_SQL,
    "account_feed_validation": ACCOUNT_FILE_AUDIT_SQL,
    "bank_master_load": BANK_MASTER_SQL,
    "product_master_load": PRODUCT_MASTER_SQL,
    "channel_master_load": CHANNEL_MASTER_SQL,
    "txn_type_master_load": TXN_TYPE_MASTER_SQL,
    "txn_file_control_totals": TXN_FILE_CONTROL_TOTALS_SQL,
    "transaction_exact_dedup": TRANSACTION_EXACT_DEDUP_SQL,
    "customer_file_change_counts": CUSTOMER_FILE_CHANGE_COUNTS_SQL,
    "late_arrival_report": LATE_ARRIVAL_SQL,
    "feed_primary_key_violations": FEED_PRIMARY_KEY_VIOLATIONS_SQL,
}


def _fact_ctes() -> str:
    """CTEs ending in ``fact``: the accepted, latest version of every transaction."""
    acct_discard = ACCOUNT_DISCARD.replace("FROM landing", "FROM account_feed")
    return f"""
bank AS ({BANK_MASTER_SQL}),
channel AS ({CHANNEL_MASTER_SQL}),
ttype AS ({TXN_TYPE_MASTER_SQL}),
branch_dim AS (
  SELECT branch_id, upper(trim(branch_code)) AS code FROM (
    SELECT rtrim(branch_id) AS branch_id, branch_code,
           row_number() OVER (PARTITION BY rtrim(branch_id) ORDER BY src_file DESC, src_line DESC) AS rn
    FROM branch_feed
    WHERE {parsed_datetime('branch_open_date')} IS NOT NULL AND branch_id IS NOT NULL AND trim(branch_id) <> ''
  ) WHERE rn = 1
),
acct_discard AS ({acct_discard}),
acct_bad AS (SELECT DISTINCT src_file, rtrim(account_id) AS k FROM acct_discard WHERE account_id IS NOT NULL),
acct_success AS (
  SELECT l.* FROM account_feed l
  WHERE NOT EXISTS (SELECT 1 FROM acct_bad b WHERE b.src_file = l.src_file AND b.k = rtrim(l.account_id))
),
acct_dim AS (
  SELECT account_id, branch_code FROM (
    SELECT rtrim(account_id) AS account_id, branch_code,
           row_number() OVER (PARTITION BY rtrim(account_id) ORDER BY src_file DESC, src_line DESC) AS rn
    FROM acct_success
    WHERE account_id IS NOT NULL AND trim(account_id) <> ''
      AND (balance IS NULL OR trim(balance) = '' OR {money('balance')} IS NOT NULL)
  ) WHERE rn = 1
),
holder_discard AS (
  SELECT * FROM holder_feed h
  WHERE (customer_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM customer_feed c WHERE rtrim(c.client_id) = rtrim(h.customer_id)))
     OR (account_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM account_feed a WHERE rtrim(a.account_id) = rtrim(h.account_id)))
),
bridge AS (
  SELECT h.* FROM holder_feed h
  WHERE NOT EXISTS (SELECT 1 FROM holder_discard d WHERE rtrim(d.customer_acc_id) = rtrim(h.customer_acc_id))
),
links AS (
  SELECT upper(trim(account_id)) AS ak, min(try_cast(trim(customer_acc_id) AS BIGINT)) AS link
  FROM bridge
  WHERE account_id IS NOT NULL AND regexp_full_match(trim(customer_acc_id), '[0-9]+')
  GROUP BY 1
),
branch_by_code AS (
  SELECT code, min(try_cast(branch_id AS BIGINT)) AS bid FROM branch_dim
  WHERE code IS NOT NULL AND try_cast(branch_id AS BIGINT) IS NOT NULL GROUP BY 1
),
acct_branch AS (
  SELECT upper(trim(a.account_id)) AS ak, min(b.bid) AS bid
  FROM acct_dim a JOIN branch_by_code b ON upper(trim(a.branch_code)) = b.code GROUP BY 1
),
staged AS (
  SELECT t.*, {parsed_datetime('t.transaction_date')} AS ts, ch.channel_id, tt.txn_type_id,
         bk.bank_id AS bank_ref, l.link, ab.bid
  FROM txn_feed t
  LEFT JOIN channel ch ON upper(trim(t.channel)) = ch.channel_type
  LEFT JOIN ttype tt ON upper(trim(t.txn_type)) = tt.txn_type_name
  LEFT JOIN bank bk ON upper(trim(t.bank_id)) = CAST(bk.bank_id AS VARCHAR)
  LEFT JOIN links l ON upper(trim(t.account_id)) = l.ak
  LEFT JOIN acct_branch ab ON upper(trim(t.account_id)) = ab.ak
),
accepted AS (
  SELECT * FROM staged
  WHERE trans_id IS NOT NULL AND trim(trans_id) <> '' AND ts IS NOT NULL
    AND NOT {money_bad('credit')} AND NOT {money_bad('debit')} AND NOT {money_bad('balance')}
    AND channel_id IS NOT NULL AND txn_type_id IS NOT NULL AND bank_ref IS NOT NULL
    AND link IS NOT NULL AND bid IS NOT NULL
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY rtrim(trans_id) ORDER BY arrived_at DESC, src_file DESC, src_line DESC) AS rn
  FROM accepted
),
fact AS (
  SELECT rtrim(trans_id) AS trans_id, CAST(row_number() OVER (ORDER BY rtrim(trans_id)) AS BIGINT) AS fact_id,
         link AS customer_acc_id, CAST(channel_id AS INTEGER) AS channel_id,
         CAST(txn_type_id AS SMALLINT) AS txn_type_id, CAST(bank_ref AS INTEGER) AS bank_id, bid AS branch_id,
         ts AS transaction_date, {money('balance')} AS balance, {money('credit')} AS credit, {money('debit')} AS debit
  FROM latest WHERE rn = 1
)"""


TRANSACTION_FACT_SQL = f"WITH {_fact_ctes()}\nSELECT * FROM fact"

MONTHLY_STAR_REPORT_SQL = f"""WITH {_fact_ctes()}
SELECT strftime(f.transaction_date, '%Y-%m') AS txn_month, c.channel_type, t.txn_type_name, b.bank_name,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(f.credit) AS DECIMAL(29,4)) AS credit_total,
       CAST(sum(f.debit) AS DECIMAL(29,4)) AS debit_total
FROM fact f JOIN channel c USING (channel_id) JOIN ttype t USING (txn_type_id) JOIN bank b USING (bank_id)
GROUP BY 1, 2, 3, 4
"""

ORACLE_SQL["transaction_fact_upsert"] = TRANSACTION_FACT_SQL
ORACLE_SQL["monthly_star_report"] = MONTHLY_STAR_REPORT_SQL

ACCOUNT_SURROGATE_KEYS_SQL = """
SELECT k AS account_id, CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS account_sk
FROM (SELECT DISTINCT rtrim(account_id) AS k FROM account_feed WHERE account_id IS NOT NULL AND trim(account_id) <> '')
"""

ORACLE_SQL["account_surrogate_keys"] = ACCOUNT_SURROGATE_KEYS_SQL
