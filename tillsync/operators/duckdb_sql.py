"""DuckDB statements of what the voucher, invoice, state and request queries return.

Each constant is a single SELECT over the source tables registered as views
under their own names. They state each result independently of the Spark
plans and are used by the tests to compare the two.
"""

# Edge white space: space, tab, newline, vertical tab, form feed, carriage return.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _trim(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _seq(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS BIGINT) END")


_SERIES = ("CASE WHEN strpos(receipt_no, '/') > 0 THEN "
           "regexp_extract(receipt_no, '^(.*/)', 1) END")
_SEQ_TEXT = "regexp_extract(receipt_no, '([^/]*)$', 1)"

# Representative header per trimmed receipt number.
_REP = f"""
hdr AS (
  SELECT DISTINCT {_trim('voucherno')} AS receipt_no, qbguid, dateinsert, vchnetamount, partyguid
  FROM voucher_headers
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY receipt_no) AS header_count,
         row_number() OVER (PARTITION BY receipt_no
                            ORDER BY dateinsert DESC NULLS LAST, qbguid DESC) AS rn
  FROM hdr WHERE receipt_no IS NOT NULL AND receipt_no <> ''
),
rep AS (
  SELECT receipt_no, qbguid AS receipt_id, dateinsert AS receipt_ts,
         vchnetamount AS total_amount, partyguid AS party_id, header_count,
         {_SERIES} AS series, {_SEQ_TEXT} AS seq_text,
         {_seq(_SEQ_TEXT)} AS seq
  FROM ranked WHERE rn = 1
)"""

REPRESENTATIVE_HEADERS = f"""
WITH {_REP}
SELECT receipt_no, receipt_id, receipt_ts, total_amount, party_id,
       CAST(header_count AS INTEGER) AS header_count
FROM rep
"""

RECEIPT_NUMBER_PARTS = f"""
WITH {_REP}
SELECT receipt_no, series, seq_text, seq, seq IS NULL AS bad_sequence FROM rep
"""

# Destination side of the cursor.
_DHW = f"""
dl AS (
  SELECT DISTINCT {_trim('receipt_no')} AS receipt_no, received_at FROM delivered_receipts
),
dparts AS (
  SELECT receipt_no, received_at,
         CASE WHEN strpos(receipt_no, '/') > 0 THEN regexp_extract(receipt_no, '^(.*/)', 1) END
           AS series,
         {_seq("regexp_extract(receipt_no, '([^/]*)$', 1)")} AS seq
  FROM dl
),
dusable AS (SELECT * FROM dparts WHERE series IS NOT NULL AND seq IS NOT NULL),
dtop AS (
  SELECT series, max(seq) AS cursor_seq, count(DISTINCT receipt_no) AS delivered_count
  FROM dusable GROUP BY series
),
dpick AS (
  SELECT d.series, min(d.receipt_no) AS cursor_receipt_no
  FROM dusable d JOIN dtop t ON d.series = t.series AND d.seq = t.cursor_seq
  GROUP BY d.series
),
dhw AS (
  SELECT t.series, t.cursor_seq, p.cursor_receipt_no,
         (SELECT max(received_at) FROM dusable u WHERE u.receipt_no = p.cursor_receipt_no)
           AS received_at,
         t.delivered_count
  FROM dtop t JOIN dpick p USING (series)
)"""

DESTINATION_HIGH_WATER = f"""
WITH {_DHW}
SELECT series, cursor_seq, cursor_receipt_no, received_at,
       CAST(delivered_count AS BIGINT) AS delivered_count
FROM dhw
"""

_FLAGS = f"""
delivered AS (SELECT DISTINCT {_trim('receipt_no')} AS receipt_no FROM delivered_receipts),
with_addr AS (
  SELECT DISTINCT l.qbguid AS party_id FROM ledgers l
  WHERE EXISTS (SELECT 1 FROM mailing_addresses a WHERE a.linkguid = l.qbguid)
),
with_tender AS (
  SELECT DISTINCT t.vchhdrguid AS receipt_id FROM tender_details t
  WHERE EXISTS (SELECT 1 FROM pay_modes p WHERE p.qbguid = t.paymodeguid)
),
flags AS (
  SELECT r.*,
    r.party_id IN (SELECT qbguid FROM ledgers) AS party_known,
    r.party_id IN (SELECT party_id FROM with_addr) AS has_address,
    r.receipt_id IN (SELECT receipt_id FROM with_tender) AS has_tender,
    r.receipt_no IN (SELECT receipt_no FROM delivered) AS is_delivered
  FROM rep r
),
val AS (
  SELECT *,
    CASE
      WHEN NOT (starts_with(receipt_no, 'FYR/S/') OR starts_with(receipt_no, 'RRG/S/')
                OR starts_with(receipt_no, 'DJV/S/') OR starts_with(receipt_no, 'PCK/S/')
                OR starts_with(receipt_no, 'AUZ/S/')) THEN 'bad_prefix'
      WHEN receipt_ts IS NULL OR receipt_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        THEN 'before_cutoff'
      WHEN is_delivered THEN 'already_delivered'
      WHEN NOT (coalesce(party_known, false) AND coalesce(has_address, false)
                AND coalesce(has_tender, false)) THEN 'incomplete'
    END AS reject_reason
  FROM flags
)"""

RECEIPT_VALIDATION = f"""
WITH {_REP}, {_FLAGS}
SELECT receipt_no, receipt_id, receipt_ts, reject_reason IS NULL AS accepted, reject_reason
FROM val
"""

UNDELIVERED_RECEIPTS = f"""
WITH {_REP}
SELECT receipt_no, receipt_id, receipt_ts FROM rep
WHERE receipt_no NOT IN (SELECT {_trim('receipt_no')} FROM delivered_receipts
                         WHERE receipt_no IS NOT NULL)
"""

INCOMPLETE_RECEIPTS = f"""
WITH {_REP}, {_FLAGS}
SELECT * FROM (
  SELECT receipt_no, receipt_id,
         (party_id IS NULL OR NOT coalesce(party_known, false)) AS missing_party,
         (NOT (party_id IS NULL OR NOT coalesce(party_known, false))
          AND NOT coalesce(has_address, false)) AS missing_address,
         NOT coalesce(has_tender, false) AS missing_tender
  FROM flags)
WHERE missing_party OR missing_address OR missing_tender
"""

_LINES = """
lines AS (
  SELECT i.vchhdrguid AS receipt_id, i.serialno AS serial_no, m.itemdescription AS name,
         i.noofcount AS quantity, i.itemrate AS unit_price, i.itemlvldiscamt AS discount,
         i.itemlvldiscperc AS discount_pct, i.doclvldiscamt AS bill_discount,
         i.itemnetamount AS net_amount, m.class1guid AS category, m.class2guid AS brand,
         i.itembasevalue AS taxable_amount, i.taxamount AS tax_amount, i.taxperc AS tax_rate,
         i.salemanguid AS salesperson, i.itemguid AS item_id
  FROM voucher_items i JOIN item_master m ON i.itemguid = m.qbguid
)"""

VOUCHER_LINES = f"""
WITH {_LINES}
SELECT receipt_id, serial_no, name, quantity, unit_price, discount, discount_pct,
       bill_discount, net_amount, category, brand, taxable_amount, tax_amount, tax_rate,
       salesperson
FROM lines
"""

_BUCKETS = f"""
{_LINES},
rl AS (SELECT r.receipt_no, l.* FROM lines l JOIN rep r USING (receipt_id)),
buckets AS (
  SELECT receipt_no, CAST(coalesce(tax_rate, 0) AS DECIMAL(19,4)) AS percentage,
         sum(coalesce(tax_amount, 0)) AS t, sum(coalesce(taxable_amount, 0)) AS b,
         count(*) AS n, sum(coalesce(quantity, 0)) AS qty, sum(coalesce(unit_price, 0)) AS price
  FROM rl GROUP BY 1, 2
)"""

TAX_BY_RATE = f"""
WITH {_REP}, {_BUCKETS}
SELECT receipt_no, percentage,
       CAST(round(t, 2) AS DECIMAL(19,2)) AS gst,
       CAST(round(t * 0.5, 2) AS DECIMAL(19,2)) AS cgst,
       CAST(round(t * 0.5, 2) AS DECIMAL(19,2)) AS sgst,
       CAST(round(b, 2) AS DECIMAL(19,2)) AS taxable_amount
FROM buckets
"""

RECEIPT_TOTALS = f"""
WITH {_REP}, {_BUCKETS},
tot AS (
  SELECT receipt_no, sum(n) AS n, sum(qty) AS qty, sum(price) AS price,
         sum(round(t, 2)) AS tax
  FROM buckets GROUP BY 1
)
SELECT r.receipt_no, CAST(coalesce(n, 0) AS INTEGER) AS total_item,
       CAST(coalesce(qty, 0) AS DECIMAL(29,4)) AS total_quantity,
       CAST(coalesce(price, 0) AS DECIMAL(29,4)) AS pre_discount_total,
       CAST(coalesce(tax, 0) AS DECIMAL(29,2)) AS total_tax
FROM rep r LEFT JOIN tot USING (receipt_no)
"""

DOCUMENT_ITEMS = f"""
WITH {_REP}, {_LINES},
rl AS (SELECT r.receipt_no, l.* FROM lines l JOIN rep r USING (receipt_id))
SELECT receipt_no,
       CAST(row_number() OVER (PARTITION BY receipt_no ORDER BY
         serial_no NULLS LAST, name NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST,
         discount NULLS LAST, discount_pct NULLS LAST, bill_discount NULLS LAST,
         net_amount NULLS LAST, brand NULLS LAST, category NULLS LAST,
         taxable_amount NULLS LAST, tax_amount NULLS LAST) AS INTEGER) AS position,
       serial_no, name, quantity, unit_price, discount, discount_pct, bill_discount,
       net_amount, brand, category, taxable_amount, tax_amount AS gst_amount
FROM rl
"""

CUSTOMER_BLOCKS = f"""
WITH {_REP},
pm AS (
  SELECT linkguid AS party_id,
         min(CASE WHEN {_trim('mobileno')} <> '' THEN {_trim('mobileno')} END) AS mobile_number
  FROM mailing_addresses GROUP BY 1
)
SELECT r.receipt_no, l.ledgername AS name, '91' AS country_code, pm.mobile_number,
       pm.mobile_number IS NOT NULL AS whatsapp_opt_in
FROM rep r JOIN ledgers l ON l.qbguid = r.party_id JOIN pm ON pm.party_id = r.party_id
"""

_TENDERS = f"""
tend AS (
  SELECT r.receipt_no, p.paymodename AS method, t.receiptamt AS amount
  FROM tender_details t JOIN pay_modes p ON p.qbguid = t.paymodeguid
  JOIN rep r ON r.receipt_id = t.vchhdrguid
),
tcount AS (SELECT receipt_no, count(*) AS tender_count FROM tend GROUP BY 1),
tord AS (
  SELECT t.*, c.tender_count,
         row_number() OVER (PARTITION BY t.receipt_no ORDER BY method NULLS FIRST,
                            amount NULLS FIRST) AS pos,
         (method IS NOT NULL AND method <> '' AND amount IS NOT NULL AND amount <> 0) AS usable
  FROM tend t JOIN tcount c USING (receipt_no)
)"""

LOYALTY_REDEMPTIONS = f"""
WITH {_REP}, {_TENDERS},
firstpts AS (
  SELECT receipt_no, amount, row_number() OVER (PARTITION BY receipt_no ORDER BY pos) AS k
  FROM tord WHERE tender_count > 1 AND usable AND upper(method) = 'POINTS'
)
SELECT c.receipt_no, f.amount AS loyalty_redemptions
FROM tcount c LEFT JOIN firstpts f ON f.receipt_no = c.receipt_no AND f.k = 1
"""

VOUCHER_ROWS = f"""
WITH h AS (SELECT DISTINCT * FROM voucher_headers)
SELECT h.qbguid AS receipt_id, {_trim('h.voucherno')} AS receipt_no, h.dateinsert AS receipt_ts,
       h.vchnetamount AS total_amount, l.ledgername AS full_name, a.mobileno AS mobile,
       p.paymodename AS method, t.receiptamt AS amount, CAST(NULL AS VARCHAR) AS created_by
FROM h JOIN ledgers l ON h.partyguid = l.qbguid
JOIN mailing_addresses a ON a.linkguid = l.qbguid
JOIN tender_details t ON t.vchhdrguid = h.qbguid
JOIN pay_modes p ON p.qbguid = t.paymodeguid
"""

VOUCHER_AFTER_CURSOR = f"""
WITH {_REP}, {_DHW},
j AS (
  SELECT r.receipt_no, r.receipt_id, r.series, r.seq, d.cursor_seq,
         d.series IS NOT NULL AS has_cursor
  FROM rep r LEFT JOIN dhw d ON r.series = d.series
)
SELECT receipt_no, receipt_id, series, seq, CASE WHEN has_cursor THEN cursor_seq END AS cursor_seq,
       CASE WHEN series IS NULL OR NOT has_cursor THEN 'no_cursor'
            WHEN seq IS NULL THEN 'bad_sequence' ELSE 'new' END AS status
FROM j
WHERE series IS NULL OR NOT has_cursor OR seq IS NULL OR seq > cursor_seq
"""

SERIES_WITHOUT_CURSOR = f"""
WITH {_REP}, {_DHW}
SELECT series, count(*) AS receipt_count, min(seq) AS min_seq, max(seq) AS max_seq,
       min(receipt_ts) AS first_ts, max(receipt_ts) AS last_ts
FROM rep WHERE series IS NOT NULL AND series NOT IN (SELECT series FROM dhw)
GROUP BY series
"""

LATE_RECEIPTS = f"""
WITH {_REP}, {_DHW}
SELECT r.receipt_no, r.series, r.seq, d.cursor_seq, r.receipt_ts
FROM rep r JOIN dhw d ON r.series = d.series
WHERE r.seq IS NOT NULL AND r.seq <= d.cursor_seq
  AND r.receipt_no NOT IN (SELECT {_trim('receipt_no')} FROM delivered_receipts)
"""

STORE_DAILY_SALES = f"""
WITH {_REP}
SELECT series, CAST(timezone('UTC', receipt_ts) AS DATE) AS day, count(*) AS receipts,
       CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(29,4)) AS total_amount,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_totals
FROM rep WHERE receipt_ts IS NOT NULL GROUP BY 1, 2
"""

SERIES_SEQUENCE_GAPS = f"""
WITH {_REP},
s AS (SELECT DISTINCT series, seq FROM rep WHERE seq IS NOT NULL),
n AS (SELECT series, seq, lead(seq) OVER (PARTITION BY series ORDER BY seq) AS nxt FROM s)
SELECT series, seq + 1 AS gap_start, nxt - 1 AS gap_end, nxt - seq - 1 AS missing
FROM n WHERE nxt > seq + 1
"""

DUPLICATE_HEADER_ROWS = f"""
SELECT qbguid AS receipt_id, max({_trim('voucherno')}) AS receipt_no, count(*) AS row_count
FROM voucher_headers GROUP BY qbguid HAVING count(*) > 1
"""

RESAVED_RECEIPT_NUMBERS = f"""
WITH {_REP},
agg AS (SELECT receipt_no, min(dateinsert) AS first_ts, max(dateinsert) AS last_ts
        FROM hdr GROUP BY 1)
SELECT r.receipt_no, CAST(r.header_count AS BIGINT) AS header_count,
       r.receipt_id AS kept_receipt_id, a.first_ts, a.last_ts
FROM rep r JOIN agg a USING (receipt_no) WHERE r.header_count > 1
"""

MOBILE_VALIDATION = f"""
SELECT qbguid AS address_id, linkguid AS party_id, mobileno AS mobile_raw,
       CASE WHEN {_trim('mobileno')} <> '' THEN {_trim('mobileno')} END AS mobile_trimmed,
       coalesce(regexp_full_match({_trim('mobileno')}, '[0-9]{{10}}'), false) AS valid
FROM mailing_addresses
"""

UNKNOWN_PAY_MODE_TENDERS = """
SELECT paymodeguid, count(*) AS tender_rows, count(DISTINCT vchhdrguid) AS receipts,
       CAST(sum(coalesce(receiptamt, 0)) AS DECIMAL(29,4)) AS amount
FROM tender_details WHERE paymodeguid NOT IN (SELECT qbguid FROM pay_modes)
GROUP BY 1
"""

UNKNOWN_ITEM_LINES = """
WITH v AS (
  SELECT vchhdrguid, itemnetamount,
         (itemguid IS NULL OR itemguid NOT IN (SELECT qbguid FROM item_master)) AS lost
  FROM voucher_items)
SELECT vchhdrguid AS receipt_id, count(*) FILTER (WHERE lost) AS lost_lines,
       CAST(sum(CASE WHEN lost THEN coalesce(itemnetamount, 0) ELSE 0 END) AS DECIMAL(29,4))
         AS lost_net_amount,
       count(*) AS all_lines
FROM v GROUP BY 1 HAVING count(*) FILTER (WHERE lost) > 0
"""

HEADER_LINE_TOTAL_MISMATCH = f"""
WITH {_REP},
ln AS (SELECT vchhdrguid AS receipt_id, sum(coalesce(itemnetamount, 0)) AS lines_net,
              count(*) AS line_count FROM voucher_items GROUP BY 1),
j AS (SELECT r.receipt_no, r.total_amount,
             CAST(coalesce(ln.lines_net, 0) AS DECIMAL(29,4)) AS lines_net,
             CAST(coalesce(ln.line_count, 0) AS BIGINT) AS line_count
      FROM rep r LEFT JOIN ln USING (receipt_id))
SELECT receipt_no, total_amount, lines_net,
       CAST(total_amount - lines_net AS DECIMAL(29,4)) AS difference, line_count
FROM j WHERE total_amount IS NULL OR abs(total_amount - lines_net) > 1.00
"""

ITEM_SALES_BY_CATEGORY = f"""
WITH {_REP}, {_LINES},
rl AS (SELECT r.receipt_no, l.* FROM lines l JOIN rep r USING (receipt_id))
SELECT category, count(*) AS lines, count(DISTINCT receipt_id) AS receipts,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(29,4)) AS quantity,
       CAST(sum(coalesce(net_amount, 0)) AS DECIMAL(29,4)) AS net_amount,
       CAST(sum(coalesce(tax_amount, 0)) AS DECIMAL(29,4)) AS tax_amount,
       CAST(sum(coalesce(taxable_amount, 0)) AS DECIMAL(29,4)) AS taxable_amount
FROM rl GROUP BY 1
"""

GST_SUMMARY_BY_STORE_MONTH = f"""
WITH {_REP}, {_FLAGS}, {_BUCKETS},
acc AS (SELECT receipt_no, receipt_ts FROM val WHERE reject_reason IS NULL),
rb AS (
  SELECT split_part(b.receipt_no, '/', 1) AS store,
         strftime(timezone('UTC', a.receipt_ts), '%Y-%m') AS month, b.percentage,
         round(t, 2) AS gst, round(t * 0.5, 2) AS half, round(b, 2) AS taxable
  FROM buckets b JOIN acc a USING (receipt_no)
)
SELECT store, month, percentage, count(*) AS receipts,
       CAST(sum(gst) AS DECIMAL(29,2)) AS gst, CAST(sum(half) AS DECIMAL(29,2)) AS cgst,
       CAST(sum(half) AS DECIMAL(29,2)) AS sgst,
       CAST(sum(taxable) AS DECIMAL(29,2)) AS taxable_amount
FROM rb GROUP BY 1, 2, 3
"""

DELIVERY_LAG_BY_SERIES = f"""
WITH {_REP},
first AS (SELECT {_trim('receipt_no')} AS receipt_no, min(received_at) AS received_at
          FROM delivered_receipts GROUP BY 1),
lag AS (
  SELECT r.series,
         (epoch_us(f.received_at) - epoch_us(r.receipt_ts)) / 1e6 AS lag_seconds
  FROM rep r JOIN first f USING (receipt_no) WHERE r.receipt_ts IS NOT NULL
)
SELECT series, count(*) AS receipts, avg(lag_seconds) AS mean_lag,
       min(lag_seconds) AS min_lag, max(lag_seconds) AS max_lag
FROM lag GROUP BY 1
"""

# ---------------------------------------------------------------- invoices

_INV = "inv AS (SELECT DISTINCT * FROM sales_invoices)"

INVOICE_MEASURES = f"""
WITH {_INV}
SELECT id AS invoice_id,
  CAST(coalesce(round(taxgrandtotal, 2), 0) AS DECIMAL(19,2)) AS tax_grand_total,
  CAST(coalesce(round(itemtotal - discounttotal, 2), 0) AS DECIMAL(19,2)) AS item_total_amt,
  CAST(coalesce(receivedamount - grandtotal, 0) AS DECIMAL(19,4)) AS change_due,
  CAST(coalesce(discounttotal, 0) - coalesce(spotdiscountamount, 0) AS DECIMAL(19,4))
    AS offer_discount,
  CAST(coalesce(grandtotal - taxgrandtotal, 0) AS DECIMAL(19,4)) AS basic_total,
  CAST(CASE WHEN grandtotal + discounttotal IS NULL OR grandtotal + discounttotal = 0 THEN 0
       ELSE round(CAST(discounttotal * 1000000 AS HUGEINT) * 100
                  / CAST((grandtotal + discounttotal) * 1000000 AS HUGEINT), 2)
       END AS DECIMAL(19,2)) AS discount_total_per
FROM inv
"""

_LINE_MEASURES = """
    name AS item_name, quantity, barcode,
    coalesce(CASE WHEN itemid IS NOT NULL THEN hsnsac END, '') AS hsn,
    CAST(coalesce(mrp, 0) AS DECIMAL(19,4)) AS mrp,
    CAST(round(price, 2) AS DECIMAL(19,2)) AS final_price,"""

_LINE_TAIL = """
    CAST(coalesce(round(discountedamount, 2), 0) AS DECIMAL(19,2)) AS discounted_amount,
    CAST(coalesce(round(totalamount, 2), 0) AS DECIMAL(19,2)) AS item_total_amount,
    CAST(coalesce(round(taxpercent + advancetax1percent + advancetax2percent
         + advancetax3percent + advancetax4percent + advancetax5percent, 1), 0)
         AS DECIMAL(19,1)) AS tax_percentage"""

INVOICE_LINES_OUTER = f"""
WITH ids AS (SELECT DISTINCT id AS invoice_id FROM sales_invoices)
SELECT i.invoice_id,
  CAST(row_number() OVER (PARTITION BY i.invoice_id ORDER BY l.id NULLS LAST) AS INTEGER)
    AS serial_number,
  l.id AS line_id, {_LINE_MEASURES} {_LINE_TAIL}
FROM ids i LEFT JOIN invoice_lines l ON l.salesinvoiceid = i.invoice_id
"""

INVOICE_LINES_INNER = f"""
WITH ids AS (SELECT DISTINCT id AS invoice_id FROM sales_invoices)
SELECT l.salesinvoiceid AS invoice_id,
  CAST(row_number() OVER (PARTITION BY l.salesinvoiceid ORDER BY l.id) AS INTEGER)
    AS serial_number,
  l.id AS line_id, name AS item_name, name AS item_description, quantity, barcode,
  coalesce(CASE WHEN itemid IS NOT NULL THEN hsnsac END, '') AS hsn,
  CAST(coalesce(mrp, 0) AS DECIMAL(19,4)) AS mrp,
  CAST(round(price, 2) AS DECIMAL(19,2)) AS final_price,
  CAST(coalesce(round(basicprice, 2), 0) AS DECIMAL(19,2)) AS basic_price,
  CAST(coalesce(round(pricefromdb, 2), 0) AS DECIMAL(19,2)) AS price_from_db, {_LINE_TAIL}
FROM invoice_lines l WHERE l.salesinvoiceid IN (SELECT invoice_id FROM ids)
"""

INVOICES_SINCE = f"""
WITH {_INV},
page AS (
  SELECT * FROM inv WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00'
  ORDER BY date, id LIMIT 50
)
SELECT CAST(row_number() OVER (ORDER BY date, id) AS INTEGER) AS rank, id AS invoice_id,
       invnumber AS bill_number, date AS invoice_date, grandtotal AS grand_total,
       customername AS customer_name, customermobile AS customer_mobile, creator AS created_by
FROM page
"""

INVOICES_LAST_DAY = f"""
WITH {_INV}
SELECT id AS invoice_id, invnumber AS bill_number, date AS invoice_date,
       grandtotal AS grand_total, customername AS customer_name,
       customermobile AS customer_mobile, creator AS created_by
FROM inv WHERE date >= TIMESTAMPTZ '2026-04-14 00:00:00+00'
"""

INVOICES_AFTER_NUMBER = f"""
WITH {_INV}
SELECT id AS invoice_id, invnumber AS bill_number, date AS invoice_date,
       grandtotal AS grand_total, customername AS customer_name,
       customermobile AS customer_mobile, creator AS created_by
FROM inv WHERE invnumber > 'NYT/INV/000500'
"""

INVOICE_COUPON_USAGE = f"""
WITH {_INV}
SELECT locationname AS location_name, strftime(timezone('UTC', date), '%Y-%m') AS month,
       count(*) AS invoices,
       CAST(sum(coalesce(coupondiscount, 0)) AS DECIMAL(29,4)) AS coupon_discount,
       count(DISTINCT {_trim('couponnumber')}) AS distinct_coupons,
       count(*) FILTER (WHERE customername IS NULL) AS anonymous
FROM inv WHERE couponnumber IS NOT NULL GROUP BY 1, 2
"""

# ---------------------------------------------------------------- attempt log

ATTEMPT_LOG_DEDUP = "SELECT DISTINCT * FROM delivery_attempts"

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_no
      ORDER BY attempted_at DESC, attempt DESC, run_id DESC, outcome DESC,
               error_class DESC NULLS LAST, error DESC NULLS LAST,
               record_id DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM delivery_attempts)) WHERE rn = 1
)"""

RETRY_QUEUE = f"""
WITH {_LATEST}
SELECT receipt_no, receipt_ts, attempt + 1 AS next_attempt, error_class AS last_error_class,
       error AS last_error, attempted_at AS last_attempted_at
FROM latest WHERE outcome = 'failed' AND attempt < 3
"""

DEAD_LETTERS = f"""
WITH {_LATEST},
fails AS (SELECT receipt_no, count(*) AS failures
          FROM (SELECT DISTINCT * FROM delivery_attempts) WHERE outcome = 'failed' GROUP BY 1)
SELECT l.receipt_no, l.receipt_ts, l.attempt AS attempts, f.failures, l.error AS last_error,
       l.attempted_at AS last_attempted_at
FROM latest l JOIN fails f USING (receipt_no)
WHERE l.outcome = 'failed' AND l.attempt >= 3
"""

RUN_OUTCOMES = """
SELECT run_id,
  count(DISTINCT CASE WHEN outcome = 'delivered' AND attempt = 1 THEN receipt_no END)
    AS succeeded,
  count(DISTINCT CASE WHEN outcome = 'failed' AND attempt = 1 THEN receipt_no END) AS failed,
  count(DISTINCT CASE WHEN outcome = 'delivered' AND attempt > 1 THEN receipt_no END)
    AS recovered,
  count(DISTINCT CASE WHEN outcome = 'failed' AND attempt > 1 THEN receipt_no END)
    AS retry_failed,
  count(DISTINCT CASE WHEN outcome = 'already_exists' THEN receipt_no END) AS already_exists,
  min(attempted_at) AS started_at, max(attempted_at) AS ended_at
FROM delivery_attempts GROUP BY run_id
"""

LAST_SYNCED_RECEIPT = """
SELECT receipt_no AS last_receipt_no, receipt_ts AS last_receipt_ts, run_id
FROM delivery_attempts WHERE outcome IN ('delivered', 'already_exists')
ORDER BY receipt_ts DESC, run_id ASC, receipt_no DESC LIMIT 1
"""

CURSOR_RESOLUTION = f"""
WITH {_DHW},
st AS (
  SELECT series, max(seq) AS stored_seq FROM (
    SELECT CASE WHEN strpos(n, '/') > 0 THEN regexp_extract(n, '^(.*/)', 1) END AS series,
           {_seq("regexp_extract(n, '([^/]*)$', 1)")} AS seq
    FROM (SELECT {_trim('receipt_no')} AS n FROM delivery_attempts))
  WHERE series IS NOT NULL AND seq IS NOT NULL GROUP BY 1
)
SELECT coalesce(d.series, s.series) AS series, d.cursor_seq AS destination_seq, s.stored_seq,
       CASE WHEN d.cursor_seq IS NULL THEN s.stored_seq WHEN s.stored_seq IS NULL THEN d.cursor_seq
            ELSE least(d.cursor_seq, s.stored_seq) END AS cursor_seq,
       CASE WHEN d.cursor_seq IS NOT NULL AND s.stored_seq IS NOT NULL THEN 'both'
            WHEN d.cursor_seq IS NOT NULL THEN 'destination' ELSE 'stored' END AS origin
FROM dhw d FULL OUTER JOIN st s ON d.series = s.series
"""

# ---------------------------------------------------------------- requests

_REQ = f"""
req AS (
  SELECT CASE WHEN {_trim('request_id')} <> '' THEN {_trim('request_id')} END AS request_id,
         requested_at,
         CASE WHEN {_trim('kind')} <> '' THEN {_trim('kind')} END AS kind,
         upper(CASE WHEN {_trim('coupon_code')} <> '' THEN {_trim('coupon_code')} END)
           AS coupon_code,
         CASE WHEN {_trim('mobile')} <> '' THEN {_trim('mobile')} END AS mobile,
         CASE WHEN {_trim('purchase_amount')} <> '' THEN {_trim('purchase_amount')} END
           AS purchase_amount,
         CASE WHEN {_trim('otp')} <> '' THEN {_trim('otp')} END AS otp,
         CASE WHEN {_trim('reference_number')} <> '' THEN {_trim('reference_number')} END
           AS reference_number
  FROM portal_requests
),
scr AS (
  SELECT *, CASE
    WHEN kind IN ('customer_lookup', 'loyalty_check', 'loyalty_redeem') THEN
      CASE WHEN NOT coalesce(regexp_full_match(mobile, '[0-9]{{10}}'), false)
           THEN 'invalid_mobile' END
    WHEN kind = 'coupon_check' THEN
      CASE WHEN coupon_code IS NULL THEN 'missing_coupon'
           WHEN mobile IS NOT NULL AND NOT regexp_full_match(mobile, '[0-9]{{10}}')
             THEN 'invalid_mobile'
           WHEN purchase_amount IS NULL THEN 'missing_amount' END
    WHEN kind = 'otp_send' THEN
      CASE WHEN coupon_code IS NULL THEN 'missing_coupon'
           WHEN mobile IS NOT NULL AND NOT regexp_full_match(mobile, '[0-9]{{10}}')
             THEN 'invalid_mobile' END
    WHEN kind = 'otp_verify' THEN
      CASE WHEN coupon_code IS NULL THEN 'missing_coupon' WHEN otp IS NULL THEN 'missing_otp'
           WHEN reference_number IS NULL THEN 'missing_reference' END
    WHEN kind = 'coupon_redeem' THEN
      CASE WHEN coupon_code IS NULL THEN 'missing_coupon' WHEN mobile IS NULL
             THEN 'missing_mobile'
           WHEN purchase_amount IS NULL THEN 'missing_amount' END
    ELSE 'unknown_kind' END AS reason
  FROM req
)"""

REQUEST_SCREENING = f"""
WITH {_REQ}
SELECT request_id, requested_at, kind, coupon_code, mobile, purchase_amount,
       reason IS NULL AS accepted, reason
FROM scr
"""

REQUESTS_BY_KIND_DAY = f"""
WITH {_REQ}
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, kind, count(*) AS requests,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT request_id) AS distinct_ids
FROM scr GROUP BY 1, 2
"""

TOP_REQUESTING_MOBILES = f"""
WITH {_REQ},
c AS (SELECT mobile, count(*) AS requests, count(DISTINCT kind) AS kinds FROM req
      WHERE regexp_full_match(mobile, '[0-9]{{10}}') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, mobile) AS INTEGER) AS rank,
       mobile, requests, kinds
FROM c ORDER BY requests DESC, mobile LIMIT 10
"""

REQUEST_RESUBMISSION_DEDUP = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY request_id) AS submissions,
         row_number() OVER (PARTITION BY request_id ORDER BY requested_at, kind NULLS FIRST,
           coupon_code NULLS FIRST, mobile NULLS FIRST, purchase_amount NULLS FIRST,
           receipt_no NULLS FIRST, points NULLS FIRST, otp NULLS FIRST,
           reference_number NULLS FIRST) AS rn
  FROM portal_requests) WHERE rn = 1
"""

HSN_TAX_SUMMARY = f"""
WITH ids AS (SELECT id AS invoice_id, any_value(date) AS date FROM sales_invoices GROUP BY id),
l AS (
  SELECT l.salesinvoiceid AS invoice_id,
    coalesce(CASE WHEN itemid IS NOT NULL THEN hsnsac END, '') AS hsn, quantity,
    CAST(coalesce(round(totalamount, 2), 0) AS DECIMAL(19,2)) AS net,
    CAST(coalesce(round(taxpercent + advancetax1percent + advancetax2percent
         + advancetax3percent + advancetax4percent + advancetax5percent, 1), 0)
         AS DECIMAL(19,1)) AS tax_percentage
  FROM invoice_lines l WHERE l.salesinvoiceid IN (SELECT invoice_id FROM ids)
),
t AS (
  SELECT l.*, i.date,
    CAST(CASE WHEN 100 + tax_percentage <> 0 THEN
      round(CAST(net AS DECIMAL(38,10)) * 100 / (100 + tax_percentage), 2) END
      AS DECIMAL(19,2)) AS taxable
  FROM l JOIN ids i USING (invoice_id)
)
SELECT hsn, strftime(timezone('UTC', date), '%Y-%m') AS month, tax_percentage,
       count(DISTINCT invoice_id) AS invoices, count(*) AS lines,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(29,4)) AS quantity,
       CAST(sum(coalesce(taxable, 0)) AS DECIMAL(29,2)) AS taxable_value,
       CAST(sum(coalesce(net - taxable, 0)) AS DECIMAL(29,2)) AS tax
FROM t GROUP BY 1, 2, 3
"""

DELIVERY_FAILURE_RATES_BY_DAY = """
WITH d AS (SELECT DISTINCT * FROM delivery_attempts)
SELECT CAST(timezone('UTC', attempted_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'delivered') AS delivered,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'already_exists') AS already_exists,
       count(*) FILTER (WHERE outcome = 'failed' AND error_class = 'api') AS api_failures,
       count(*) FILTER (WHERE outcome = 'failed' AND error_class = 'network')
         AS network_failures,
       count(*) FILTER (WHERE outcome = 'failed' AND error_class = 'request')
         AS request_failures,
       (count(*) FILTER (WHERE outcome = 'failed'))::DOUBLE / count(*) AS failure_rate
FROM d GROUP BY 1
"""

UNDELIVERED_BACKLOG_BY_STORE = f"""
WITH {_REP}, {_FLAGS}
SELECT split_part(receipt_no, '/', 1) AS store, count(*) AS receipts,
       CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(29,4)) AS total_amount,
       min(receipt_ts) AS oldest_receipt_ts, max(receipt_ts) AS newest_receipt_ts
FROM val WHERE reject_reason IS NULL GROUP BY 1
"""

RETURNS_BY_STORE_MONTH = f"""
WITH {_REP},
r AS (SELECT split_part(receipt_no, '/', 1) AS store,
             strftime(timezone('UTC', receipt_ts), '%Y-%m') AS month,
             split_part(receipt_no, '/', 2) AS kind, coalesce(total_amount, 0) AS amount
      FROM rep WHERE receipt_ts IS NOT NULL),
g AS (SELECT store, month, count(*) FILTER (WHERE kind = 'S') AS sale_receipts,
             count(*) FILTER (WHERE kind = 'SR') AS return_receipts,
             CAST(sum(CASE WHEN kind = 'S' THEN amount ELSE 0 END) AS DECIMAL(29,4))
               AS sales_amount,
             CAST(sum(CASE WHEN kind = 'SR' THEN amount ELSE 0 END) AS DECIMAL(29,4))
               AS returns_amount
      FROM r GROUP BY 1, 2)
SELECT *, CASE WHEN sales_amount <> 0 THEN abs(returns_amount)::DOUBLE / abs(sales_amount)::DOUBLE
          END AS return_share
FROM g WHERE sale_receipts > 0 OR return_receipts > 0
"""

_ACC_TENDERS = f"""
{_REP}, {_FLAGS},
acc AS (SELECT receipt_no, receipt_id, receipt_ts, series FROM val WHERE reject_reason IS NULL),
acc_t AS (
  SELECT a.receipt_no, a.receipt_id, a.receipt_ts, a.series, p.paymodename AS method,
         t.receiptamt AS amount
  FROM acc a JOIN tender_details t ON t.vchhdrguid = a.receipt_id
  JOIN pay_modes p ON p.qbguid = t.paymodeguid
)"""

PAYMENT_MIX_BY_STORE_DAY = f"""
WITH {_ACC_TENDERS}
SELECT series, CAST(timezone('UTC', receipt_ts) AS DATE) AS day,
       upper({_trim('method')}) AS method, count(*) AS tenders,
       count(DISTINCT receipt_id) AS receipts,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(29,4)) AS amount
FROM acc_t GROUP BY 1, 2, 3
"""

TENDER_SPLIT_PATTERNS = f"""
WITH {_ACC_TENDERS},
per AS (
  SELECT receipt_id,
         array_to_string(list_sort(list_distinct(list(coalesce(upper({_trim('method')}), 'NULL')))),
                         '+') AS pattern,
         sum(coalesce(amount, 0)) AS amount,
         bool_or(coalesce(amount = 0, false)) AS has_zero
  FROM acc_t GROUP BY receipt_id
)
SELECT pattern, count(*) AS receipts, CAST(sum(amount) AS DECIMAL(29,4)) AS amount,
       count(*) FILTER (WHERE has_zero) AS with_zero
FROM per GROUP BY 1
"""

TOP_ITEMS_BY_STORE = f"""
WITH {_REP}, {_FLAGS}, {_LINES},
acc AS (SELECT receipt_no, receipt_id FROM val WHERE reject_reason IS NULL),
per AS (
  SELECT split_part(a.receipt_no, '/', 1) AS store, l.item_id,
         CAST(sum(coalesce(l.net_amount, 0)) AS DECIMAL(29,4)) AS net_amount,
         CAST(sum(coalesce(l.quantity, 0)) AS DECIMAL(29,4)) AS quantity, count(*) AS lines
  FROM lines l JOIN acc a USING (receipt_id) GROUP BY 1, 2
),
item_rank AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store ORDER BY net_amount DESC, item_id)
                 AS INTEGER) AS rank
  FROM per
)
SELECT store, rank, item_id, net_amount, quantity, lines FROM item_rank WHERE rank <= 10
"""

LOYALTY_REDEMPTION_BY_STORE_MONTH = f"""
WITH {_REP}, {_TENDERS},
firstpts AS (
  SELECT receipt_no, amount, row_number() OVER (PARTITION BY receipt_no ORDER BY pos) AS k
  FROM tord WHERE tender_count > 1 AND usable AND upper(method) = 'POINTS'
),
per AS (
  SELECT c.receipt_no, f.amount AS points,
         (SELECT bool_and(coalesce(upper(t.method) = 'POINTS', false)) FROM tend t
          WHERE t.receipt_no = c.receipt_no) AS points_only
  FROM tcount c LEFT JOIN firstpts f ON f.receipt_no = c.receipt_no AND f.k = 1
)
SELECT split_part(p.receipt_no, '/', 1) AS store,
       strftime(timezone('UTC', r.receipt_ts), '%Y-%m') AS month,
       count(*) FILTER (WHERE points IS NOT NULL) AS receipts,
       CAST(sum(points) AS DECIMAL(29,4)) AS points,
       count(*) FILTER (WHERE points_only) AS points_only_receipts
FROM per p JOIN rep r USING (receipt_no)
WHERE points IS NOT NULL OR points_only
GROUP BY 1, 2
"""

RECEIPT_REJECTIONS_BY_STORE_DAY = f"""
WITH {_REP}, {_FLAGS}
SELECT series, CAST(timezone('UTC', receipt_ts) AS DATE) AS day, reject_reason,
       count(*) AS receipts, CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(29,4)) AS amount
FROM val WHERE reject_reason IS NOT NULL GROUP BY 1, 2, 3
"""

PARTY_ADDRESS_FANOUT = f"""
WITH c AS (SELECT linkguid AS party_id, count(*) AS address_count FROM mailing_addresses
           GROUP BY 1 HAVING count(*) >= 2),
m AS (SELECT linkguid AS party_id,
             list_sort(list(DISTINCT {_trim('mobileno')})
                       FILTER (WHERE {_trim('mobileno')} <> '')) AS mobiles
      FROM mailing_addresses GROUP BY 1)
SELECT c.party_id, c.address_count, coalesce(m.mobiles, []) AS mobiles,
       coalesce(m.mobiles, [])[1] AS chosen_mobile
FROM c JOIN (SELECT DISTINCT qbguid FROM ledgers) l ON l.qbguid = c.party_id
LEFT JOIN m USING (party_id)
"""

INVOICE_ATTRIBUTES = f"""
WITH {_INV}
SELECT id AS invoice_id, invnumber AS bill_number, date AS invoice_date, creator,
  salestype AS payment_type,
  CAST(coalesce(discounttotal, 0) AS DECIMAL(19,4)) AS discount_total,
  CAST(coalesce(grandtotal, 0) AS DECIMAL(19,4)) AS grand_total,
  CAST(coalesce(invoiceleveltax, 0) AS DECIMAL(19,4)) AS invoice_level_tax,
  CAST(coalesce(receivedamount, 0) AS DECIMAL(19,4)) AS received_amount,
  CAST(coalesce(roundoffamount, 0) AS DECIMAL(19,4)) AS round_off_amount,
  CAST(coalesce(earnedloyaltypoints, 0) AS DECIMAL(19,4)) AS points_earned,
  CAST(coalesce(currentloyaltypoints, 0) AS DECIMAL(19,4)) AS current_points,
  coalesce(couponnumber, '0') AS coupon_number,
  CAST(coalesce(coupondiscount, 0) AS DECIMAL(19,4)) AS coupon_discount,
  CAST(coalesce(storecreditused, 0) AS DECIMAL(19,4)) AS store_credit_used,
  coalesce(taxdetailstring, '') AS tax_detail_string,
  coalesce(paymentdetailstring, '') AS payment_detail_string,
  freightamount AS delivery_charge, packingamount AS packaging_charge,
  totalitemqty AS total_item_qty, numberofitems AS number_of_items,
  locationname AS location_name, documentprefix AS document_prefix,
  registernumber AS register_number, customername AS customer_name,
  customermobile AS customer_mobile, loyaltyexpirydate AS expiry_date
FROM inv
"""

UNIFIED_RECEIPTS = f"""
WITH {_REP},
pm AS (
  SELECT linkguid AS party_id,
         min(CASE WHEN {_trim('mobileno')} <> '' THEN {_trim('mobileno')} END) AS mobile_number
  FROM mailing_addresses GROUP BY 1
),
v AS (
  SELECT 'voucher' AS source, r.receipt_id, r.receipt_no, r.receipt_ts, r.total_amount,
         CASE WHEN pm.party_id IS NOT NULL THEN l.ledgername END AS customer_name,
         pm.mobile_number AS mobile
  FROM rep r LEFT JOIN ledgers l ON l.qbguid = r.party_id
  LEFT JOIN pm ON pm.party_id = l.qbguid
),
i AS (
  SELECT DISTINCT 'invoice' AS source, CAST(id AS VARCHAR) AS receipt_id,
         {_trim('invnumber')} AS receipt_no, date AS receipt_ts, grandtotal AS total_amount,
         customername AS customer_name,
         CASE WHEN {_trim('customermobile')} <> '' THEN {_trim('customermobile')} END AS mobile
  FROM sales_invoices WHERE invnumber IS NOT NULL
),
u AS (SELECT * FROM v UNION ALL SELECT * FROM i)
SELECT source, receipt_id, receipt_no,
       CASE WHEN strpos(receipt_no, '/') > 0 THEN regexp_extract(receipt_no, '^(.*/)', 1) END
         AS series,
       {_seq("regexp_extract(receipt_no, '([^/]*)$', 1)")} AS seq,
       receipt_ts, total_amount, customer_name, mobile
FROM u
"""

RECEIPT_TENDERS = f"""
WITH {_REP}, {_TENDERS}
SELECT receipt_no, CAST(max(tender_count) AS INTEGER) AS tender_count,
       list({{'method': method, 'amount': amount}} ORDER BY pos) AS tenders
FROM tord GROUP BY receipt_no
"""

SPLIT_PAYMENTS = f"""
WITH {_REP}, {_TENDERS},
g AS (
  SELECT receipt_no, max(tender_count) AS tender_count,
         coalesce(list({{'method': method, 'amount': amount}} ORDER BY pos)
                  FILTER (WHERE usable AND tender_count > 1), []) AS split_payments,
         arg_min(method, pos) AS first_method
  FROM tord GROUP BY receipt_no
)
SELECT receipt_no, CAST(tender_count AS INTEGER) AS tender_count, split_payments,
       CASE WHEN len(split_payments) = 0 THEN first_method END AS mode
FROM g
"""

VOUCHER_BY_NUMBER = f"""
WITH k AS (SELECT DISTINCT trim(x, {_WS}) AS key
           FROM (SELECT unnest(['FYR/S/25/1000', 'RRG/S/25/700', 'DJV/S/25/681A', 'NOPE/1']) AS x)
           WHERE trim(x, {_WS}) <> ''),
v AS ({VOUCHER_ROWS})
SELECT k.key, v.receipt_id, v.receipt_no, v.receipt_ts, v.total_amount, v.full_name, v.mobile,
       v.method, v.amount
FROM v JOIN k ON v.receipt_no = k.key
"""

INVOICE_DETAIL_FULL = f"""
WITH {_INV},
o AS ({INVOICE_LINES_OUTER}),
h AS (
  SELECT id AS invoice_id, invnumber AS bill_number,
         CAST(coalesce(grandtotal, 0) AS DECIMAL(19,4)) AS grand_total,
         CAST(coalesce(round(taxgrandtotal, 2), 0) AS DECIMAL(19,2)) AS tax_grand_total,
         CAST(coalesce(receivedamount - grandtotal, 0) AS DECIMAL(19,4)) AS change_due,
         CAST(CASE WHEN grandtotal + discounttotal IS NULL OR grandtotal + discounttotal = 0
              THEN 0 ELSE round(CAST(discounttotal * 1000000 AS HUGEINT) * 100
                   / CAST((grandtotal + discounttotal) * 1000000 AS HUGEINT), 2)
              END AS DECIMAL(19,2)) AS discount_total_per
  FROM inv
)
SELECT o.invoice_id, o.serial_number, h.bill_number, h.grand_total, h.tax_grand_total,
       h.change_due, h.discount_total_per,
       CAST(count(*) OVER (PARTITION BY o.invoice_id) AS INTEGER) AS item_count,
       o.item_name, o.quantity, o.barcode, o.hsn, o.mrp, o.final_price, o.discounted_amount,
       o.item_total_amount, o.tax_percentage
FROM o JOIN h USING (invoice_id)
"""

CURSOR_ADVANCE = f"""
WITH ac AS ({VOUCHER_AFTER_CURSOR}),
{_DHW.strip()},
top AS (
  SELECT series, max(seq) AS seq FROM ac WHERE status = 'new' GROUP BY series
),
topno AS (
  SELECT a.series, min(a.receipt_no) AS receipt_no FROM ac a JOIN top t
    ON a.series = t.series AND a.seq = t.seq WHERE a.status = 'new' GROUP BY a.series
)
SELECT d.series, d.cursor_seq AS previous_seq,
       greatest(d.cursor_seq, coalesce(t.seq, d.cursor_seq)) AS new_seq,
       CASE WHEN t.seq > d.cursor_seq THEN n.receipt_no ELSE d.cursor_receipt_no END
         AS new_receipt_no,
       coalesce(t.seq > d.cursor_seq, false) AS moved
FROM dhw d LEFT JOIN top t USING (series) LEFT JOIN topno n USING (series)
"""

SYNC_STATISTICS = f"""
WITH ro AS ({RUN_OUTCOMES}),
{_LATEST.strip()},
ls AS ({LAST_SYNCED_RECEIPT})
SELECT CAST(coalesce((SELECT sum(succeeded) FROM ro), 0) AS BIGINT) AS total_synced,
       CAST(coalesce((SELECT sum(failed) FROM ro), 0) AS BIGINT) AS total_failed,
       CAST(coalesce((SELECT sum(recovered) FROM ro), 0) AS BIGINT) AS total_recovered,
       (SELECT count(*) FROM latest WHERE outcome = 'failed') AS queue_size,
       (SELECT count(*) FROM latest WHERE outcome = 'failed' AND attempt >= 3) AS dead_letters,
       (SELECT error FROM delivery_attempts WHERE outcome = 'failed'
        ORDER BY attempted_at DESC, run_id DESC, receipt_no DESC LIMIT 1) AS last_error,
       (SELECT max(attempted_at) FROM delivery_attempts) AS last_run_at,
       (SELECT last_receipt_no FROM ls) AS last_synced_receipt_no
"""

_ISO = "strftime(timezone('UTC', {ts}), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'"

RECEIPT_DOCUMENTS = f"""
WITH {_REP}, {_FLAGS}, {_BUCKETS}, {_TENDERS.strip()},
acc AS (SELECT * FROM val WHERE reject_reason IS NULL),
tot AS (
  SELECT receipt_no, sum(n) AS n, sum(qty) AS qty, sum(price) AS price, sum(round(t, 2)) AS tax,
         list({{'percentage': percentage,
                'cgst': CAST(round(t * 0.5, 2) AS DECIMAL(19,2)),
                'sgst': CAST(round(t * 0.5, 2) AS DECIMAL(19,2)),
                'gst': CAST(round(t, 2) AS DECIMAL(19,2)),
                'taxableAmount': CAST(round(b, 2) AS DECIMAL(19,2))}} ORDER BY percentage)
           AS gst_details
  FROM buckets GROUP BY 1
),
pay AS (
  SELECT receipt_no,
         coalesce(list({{'method': method, 'amount': amount}} ORDER BY pos)
                  FILTER (WHERE usable AND tender_count > 1), []) AS split_payments,
         arg_min(method, pos) AS first_method,
         (list(amount ORDER BY pos) FILTER (WHERE usable AND tender_count > 1
                                            AND upper(method) = 'POINTS'))[1] AS points
  FROM tord GROUP BY receipt_no
),
pm AS (
  SELECT linkguid AS party_id,
         min(CASE WHEN {_trim('mobileno')} <> '' THEN {_trim('mobileno')} END) AS mobile_number
  FROM mailing_addresses GROUP BY 1
)
SELECT a.receipt_no, {_ISO.format(ts='a.receipt_ts')} AS date, 'In-Store' AS type_of_order,
       'Sales' AS invoice_type, 'INR' AS currency, true AS is_gst_included, a.total_amount,
       CAST(coalesce(tot.n, 0) AS INTEGER) AS total_item,
       CAST(coalesce(tot.qty, 0) AS DECIMAL(29,4)) AS total_quantity,
       CAST(coalesce(tot.price, 0) AS DECIMAL(29,4)) AS pre_discount_total,
       CAST(coalesce(tot.tax, 0) AS DECIMAL(29,2)) AS total_tax,
       pay.points AS loyalty_redemptions,
       CASE WHEN len(pay.split_payments) = 0 THEN pay.first_method END AS mode,
       pay.split_payments, coalesce(tot.gst_details, []) AS gst_details,
       l.ledgername AS customer_name, pm.mobile_number,
       pm.mobile_number IS NOT NULL AS whatsapp_opt_in
FROM acc a LEFT JOIN tot USING (receipt_no) LEFT JOIN pay USING (receipt_no)
LEFT JOIN ledgers l ON l.qbguid = a.party_id LEFT JOIN pm ON pm.party_id = a.party_id
"""

INVOICE_DOCUMENTS = f"""
WITH {_INV},
il AS ({INVOICE_LINES_INNER}),
lt AS (
  SELECT invoice_id, tax_percentage, quantity, final_price, item_total_amount,
         CAST(CASE WHEN 100 + tax_percentage <> 0 THEN
           round(CAST(item_total_amount AS DECIMAL(38,10)) * 100 / (100 + tax_percentage), 2)
           END AS DECIMAL(19,2)) AS taxable
  FROM il
),
b AS (
  SELECT invoice_id, tax_percentage AS percentage,
         sum(coalesce(item_total_amount - taxable, 0)) AS t, sum(coalesce(taxable, 0)) AS bb,
         count(*) AS n, sum(coalesce(quantity, 0)) AS qty, sum(coalesce(final_price, 0)) AS price
  FROM lt GROUP BY 1, 2
),
tot AS (
  SELECT invoice_id, sum(n) AS n, sum(qty) AS qty, sum(price) AS price,
         sum(round(t, 2)) AS tax,
         list({{'percentage': percentage,
                'cgst': CAST(round(t * 0.5, 2) AS DECIMAL(19,2)),
                'sgst': CAST(round(t * 0.5, 2) AS DECIMAL(19,2)),
                'gst': CAST(round(t, 2) AS DECIMAL(19,2)),
                'taxableAmount': CAST(round(bb, 2) AS DECIMAL(19,2))}} ORDER BY percentage)
           AS gst_details
  FROM b GROUP BY 1
)
SELECT i.invnumber AS receipt_no, i.id AS invoice_id, {_ISO.format(ts='i.date')} AS date,
       i.grandtotal AS total_amount, CAST(coalesce(tot.n, 0) AS INTEGER) AS total_item,
       CAST(coalesce(tot.qty, 0) AS DECIMAL(29,4)) AS total_quantity,
       CAST(coalesce(tot.price, 0) AS DECIMAL(29,2)) AS pre_discount_total,
       CAST(coalesce(tot.tax, 0) AS DECIMAL(29,2)) AS total_tax, i.salestype AS mode,
       coalesce(tot.gst_details, []) AS gst_details,
       CAST(coalesce(i.roundoffamount, 0) AS DECIMAL(19,4)) AS adjustment,
       CAST(coalesce(i.discounttotal, 0) AS DECIMAL(19,4)) AS discount,
       CAST(coalesce(i.receivedamount, 0) AS DECIMAL(19,4)) AS received,
       CAST(coalesce(i.receivedamount - i.grandtotal, 0) AS DECIMAL(19,4)) AS balance,
       i.customername AS customer_name,
       CASE WHEN {_trim('i.customermobile')} <> '' THEN {_trim('i.customermobile')} END
         AS mobile_number
FROM inv i LEFT JOIN tot ON tot.invoice_id = i.id WHERE i.invnumber IS NOT NULL
"""

VOUCHER_TEXT_CURSOR = f"""
WITH {_REP}
SELECT receipt_no, receipt_id,
       CASE WHEN seq IS NULL THEN 'bad_sequence' ELSE 'new' END AS status
FROM rep
WHERE receipt_no > 'FYR/S/25/999' AND starts_with(receipt_no, 'FYR/S/25/')
  AND strpos(receipt_no, '/') > 0 AND (seq IS NULL OR seq > 999)
"""

REQUEST_SCREENING_STREAM = f"""
WITH ordered AS (
  SELECT *, lag(requested_at) OVER (PARTITION BY request_id ORDER BY requested_at NULLS FIRST,
           kind NULLS FIRST, coupon_code NULLS FIRST, mobile NULLS FIRST,
           purchase_amount NULLS FIRST, receipt_no NULLS FIRST, points NULLS FIRST,
           otp NULLS FIRST, reference_number NULLS FIRST) AS prev_ts
  FROM portal_requests
),
kept AS (
  SELECT * EXCLUDE (prev_ts) FROM ordered
  WHERE prev_ts IS NULL OR epoch_us(requested_at) - epoch_us(prev_ts) > 600000000
),
{_REQ.strip().replace("FROM portal_requests", "FROM kept")}
SELECT request_id, requested_at, kind, coupon_code, mobile, purchase_amount,
       reason IS NULL AS accepted, reason
FROM scr
"""

VOUCHER_HEADER_STREAM_DEDUP = "SELECT DISTINCT * FROM voucher_headers"

VOUCHER_SYNC_STREAM = f"""
WITH d AS ({RECEIPT_DOCUMENTS}),
p AS ({RECEIPT_NUMBER_PARTS})
SELECT d.receipt_no, p.series, p.seq, 'accepted' AS status, d.total_item, d.total_tax,
       d.loyalty_redemptions
FROM d JOIN p USING (receipt_no)
"""

INVOICE_DETAIL_REDUCED = f"""
WITH {_INV},
il AS ({INVOICE_LINES_INNER}),
h AS (
  SELECT id AS invoice_id, invnumber AS bill_number,
         CAST(coalesce(grandtotal, 0) AS DECIMAL(19,4)) AS grand_total,
         CAST(coalesce(round(taxgrandtotal, 2), 0) AS DECIMAL(19,2)) AS tax_grand_total,
         CAST(coalesce(receivedamount - grandtotal, 0) AS DECIMAL(19,4)) AS change_due,
         CAST(CASE WHEN grandtotal + discounttotal IS NULL OR grandtotal + discounttotal = 0
              THEN 0 ELSE round(CAST(discounttotal * 1000000 AS HUGEINT) * 100
                   / CAST((grandtotal + discounttotal) * 1000000 AS HUGEINT), 2)
              END AS DECIMAL(19,2)) AS discount_total_per
  FROM inv
),
c AS (SELECT invoice_id, CAST(count(*) AS INTEGER) AS item_count FROM il GROUP BY 1)
SELECT h.invoice_id, il.serial_number, h.bill_number, h.grand_total, h.tax_grand_total,
       h.change_due, h.discount_total_per, c.item_count, il.item_name, il.quantity, il.barcode,
       il.hsn, il.mrp, il.final_price, il.basic_price, il.price_from_db, il.discounted_amount,
       il.item_total_amount, il.tax_percentage
FROM h JOIN c USING (invoice_id) JOIN il USING (invoice_id)
UNION ALL
SELECT h.invoice_id, 0, h.bill_number, h.grand_total, h.tax_grand_total, h.change_due,
       h.discount_total_per, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM h WHERE h.invoice_id NOT IN (SELECT invoice_id FROM c)
"""

LANDED_SOURCE_COPY = """
SELECT 'voucher_headers' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE qbguid IS NULL) AS null_key_rows,
       count(DISTINCT CAST(timezone('UTC', dateinsert) AS DATE))
         + max(CASE WHEN dateinsert IS NULL THEN 1 ELSE 0 END) AS partitions
FROM voucher_headers
UNION ALL SELECT 'ledgers', count(*), count(*) FILTER (WHERE qbguid IS NULL), 1 FROM ledgers
UNION ALL SELECT 'mailing_addresses', count(*), count(*) FILTER (WHERE qbguid IS NULL), 1
  FROM mailing_addresses
UNION ALL SELECT 'tender_details', count(*), count(*) FILTER (WHERE vchhdrguid IS NULL), 1
  FROM tender_details
UNION ALL SELECT 'pay_modes', count(*), count(*) FILTER (WHERE qbguid IS NULL), 1 FROM pay_modes
UNION ALL SELECT 'voucher_items', count(*), count(*) FILTER (WHERE vchhdrguid IS NULL), 1
  FROM voucher_items
UNION ALL SELECT 'item_master', count(*), count(*) FILTER (WHERE qbguid IS NULL), 1
  FROM item_master
"""

INVOICE_SYNC_RUN = f"""
WITH {_INV},
d AS ({INVOICE_DOCUMENTS}),
held AS (SELECT DISTINCT {_trim('receipt_no')} AS n FROM delivered_receipts),
st AS (
  SELECT i.id AS invoice_id, i.invnumber AS receipt_no,
         CASE WHEN {_trim('i.invnumber')} IN (SELECT n FROM held) THEN 'already_delivered'
              WHEN i.date IS NULL OR i.date < TIMESTAMPTZ '2026-01-01 00:00:00+00'
                THEN 'before_cutoff'
              ELSE 'accepted' END AS status
  FROM inv i WHERE i.invnumber IS NOT NULL
)
SELECT st.invoice_id, st.receipt_no, st.status,
       CASE WHEN st.status = 'accepted' THEN d.total_item END AS total_item,
       CASE WHEN st.status = 'accepted' THEN d.total_tax END AS total_tax,
       CASE WHEN st.status = 'accepted' THEN d.mode END AS mode
FROM st LEFT JOIN d USING (invoice_id)
"""

RECEIPT_BACKFILL = f"""
WITH {_REP}, {_FLAGS},
k AS (SELECT DISTINCT trim(x, {_WS}) AS key
      FROM (SELECT unnest(['FYR/S/25/1000', 'RRG/S/25/700', 'DJV/S/25/681A', 'NOPE/1']) AS x)
      WHERE trim(x, {_WS}) <> ''),
docs AS ({RECEIPT_DOCUMENTS}),
s AS (
  SELECT k.key,
         CASE WHEN k.key IN (SELECT receipt_no FROM delivered) THEN 'already_delivered'
              WHEN v.receipt_id IS NULL THEN 'not_found'
              ELSE coalesce(v.reject_reason, 'sent') END AS status,
         v.receipt_id
  FROM k LEFT JOIN val v ON v.receipt_no = k.key
)
SELECT s.key, s.status, s.receipt_id,
       CASE WHEN s.status = 'sent' THEN d.total_tax END AS total_tax
FROM s LEFT JOIN docs d ON d.receipt_no = s.key
"""

_SYNC_EXTRACT = f"""
cr AS ({CURSOR_RESOLUTION}),
ext AS (
  SELECT v.receipt_no, v.receipt_id, v.series, v.seq,
         CASE WHEN v.seq IS NULL THEN 'bad_sequence'
              ELSE coalesce(v.reject_reason, 'accepted') END AS status
  FROM val v LEFT JOIN cr ON cr.series = v.series
  WHERE (cr.series IS NOT NULL AND (v.seq IS NULL OR v.seq > cr.cursor_seq))
     OR cr.series IS NULL
)"""

VOUCHER_SYNC_RUN = f"""
WITH {_REP}, {_FLAGS}, {_SYNC_EXTRACT},
d AS ({RECEIPT_DOCUMENTS})
SELECT e.receipt_no, e.series, e.seq, e.status,
       CASE WHEN e.status = 'accepted' THEN d.total_item END AS total_item,
       CASE WHEN e.status = 'accepted' THEN d.total_tax END AS total_tax,
       CASE WHEN e.status = 'accepted' THEN d.loyalty_redemptions END AS loyalty_redemptions
FROM ext e LEFT JOIN d USING (receipt_no)
"""

VOUCHER_SYNC_RESTART = f"""
WITH {_REP}, {_FLAGS}, {_SYNC_EXTRACT},
top AS (SELECT series, max(seq) AS seq FROM ext WHERE series IS NOT NULL GROUP BY 1),
cur AS (
  SELECT coalesce(cr.series, top.series) AS series,
         greatest(cr.cursor_seq, top.seq) AS cursor_seq
  FROM cr FULL OUTER JOIN top ON cr.series = top.series
)
SELECT e.receipt_no, CAST(1 AS BIGINT) AS outbox_rows, CAST(1 AS BIGINT) AS attempt_rows,
       cur.cursor_seq
FROM ext e LEFT JOIN cur ON cur.series = e.series WHERE e.status = 'accepted'
"""

FAILED_RECEIPT_RETRY_RUN = f"""
WITH q AS ({RETRY_QUEUE}),
t AS ({RECEIPT_TOTALS})
SELECT q.receipt_no, q.next_attempt, t.receipt_no IS NOT NULL AS found, t.total_item,
       t.total_tax
FROM q LEFT JOIN t USING (receipt_no)
"""

CUSTOMER_PROFILE_BUILD = f"""
WITH u AS (
  SELECT *, CASE WHEN source = 'invoice' THEN CAST(receipt_id AS BIGINT) END AS invoice_id
  FROM ({UNIFIED_RECEIPTS}) WHERE regexp_full_match(mobile, '[0-9]{{10}}')
),
named AS (
  SELECT mobile, customer_name, row_number() OVER (
           PARTITION BY mobile ORDER BY receipt_ts DESC NULLS LAST, source DESC,
           invoice_id DESC, receipt_id DESC) AS n
  FROM u WHERE customer_name <> ''
),
points AS (
  SELECT {_trim('customermobile')} AS mobile, currentloyaltypoints AS points,
         row_number() OVER (PARTITION BY {_trim('customermobile')}
                            ORDER BY date DESC NULLS LAST, id DESC) AS n
  FROM (SELECT DISTINCT * FROM sales_invoices) WHERE currentloyaltypoints IS NOT NULL
)
SELECT u.mobile, any_value(named.customer_name) AS full_name,
       CAST(coalesce(any_value(points.points), 0) AS DECIMAL(19,4)) AS current_points,
       CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(29,4)) AS total_spent,
       count(*) AS receipts, max(receipt_ts) AS last_purchase_at
FROM u LEFT JOIN named ON named.mobile = u.mobile AND named.n = 1
LEFT JOIN points ON points.mobile = u.mobile AND points.n = 1
GROUP BY u.mobile
"""

DELIVERY_RECONCILIATION = f"""
WITH held AS (
  SELECT {_trim('receipt_no')} AS receipt_no, count(DISTINCT record_id) AS records,
         min(received_at) AS first_at, list(record_id) AS ids
  FROM delivered_receipts WHERE {_trim('receipt_no')} <> '' GROUP BY 1
),
logged AS (
  SELECT {_trim('receipt_no')} AS receipt_no, count(DISTINCT record_id) AS records,
         max(attempted_at) AS last_at, list(record_id) FILTER (record_id IS NOT NULL) AS ids
  FROM delivery_attempts
  WHERE outcome IN ('delivered', 'already_exists') AND {_trim('receipt_no')} <> '' GROUP BY 1
)
SELECT receipt_no,
       CASE WHEN held.records IS NULL THEN 'missing_at_service'
            WHEN logged.records IS NULL THEN 'not_logged'
            WHEN logged.records > 0 AND NOT list_has_any(held.ids, logged.ids)
              THEN 'record_mismatch'
            ELSE 'matched' END AS status,
       coalesce(held.records, 0) AS service_records,
       coalesce(logged.records, 0) AS logged_records,
       first_at AS first_received_at, last_at AS last_logged_at
FROM held FULL OUTER JOIN logged USING (receipt_no)
"""

LOYALTY_REDEMPTION_RECONCILIATION = f"""
WITH {_REP},
asked AS (
  SELECT {_trim('receipt_no')} AS receipt_no, count(*) AS requests,
         sum(CASE WHEN regexp_full_match({_trim('points')}, '-?[0-9]+([.][0-9]{{1,4}})?')
                  THEN CAST({_trim('points')} AS DECIMAL(29,4)) ELSE 0 END) AS points
  FROM ({REQUEST_RESUBMISSION_DEDUP})
  WHERE {_trim('kind')} = 'loyalty_redeem' AND {_trim('receipt_no')} <> ''
    AND regexp_full_match({_trim('mobile')}, '[0-9]{{10}}')
  GROUP BY 1
),
paid AS (
  SELECT receipt_no, sum(coalesce(receiptamt, 0)) AS points
  FROM rep JOIN tender_details t ON t.vchhdrguid = rep.receipt_id
  JOIN pay_modes m ON m.qbguid = t.paymodeguid AND upper(m.paymodename) = 'POINTS'
  GROUP BY 1
)
SELECT receipt_no,
       CASE WHEN receipt_no NOT IN (SELECT receipt_no FROM rep) THEN 'unknown_receipt'
            WHEN paid.points IS NULL THEN 'not_paid'
            WHEN asked.requests IS NULL THEN 'not_requested' ELSE 'both' END AS status,
       coalesce(asked.requests, 0) AS requests,
       CAST(coalesce(asked.points, 0) AS DECIMAL(29,4)) AS points_requested,
       CAST(coalesce(paid.points, 0) AS DECIMAL(29,4)) AS points_paid
FROM asked FULL OUTER JOIN paid USING (receipt_no)
"""

# The receiving service's recorded answers as attempt outcomes.
_ANSWERS = """
answers AS (
  SELECT receipt_no, attempt,
         CASE WHEN NOT sent OR status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'failed'
              WHEN body LIKE '%"message":"Receipt Already Exist"%' THEN 'already_exists'
              ELSE 'delivered' END AS outcome,
         CASE WHEN NOT sent THEN 'request' WHEN status IS NULL THEN 'network'
              WHEN status NOT BETWEEN 200 AND 299 THEN 'api' END AS error_class,
         CASE WHEN status BETWEEN 200 AND 299
              THEN nullif(regexp_extract(body, '"recordId":"([0-9a-f]+)"', 1), '') END AS record_id
  FROM service_responses
)
"""

VOUCHER_SYNC_SECOND_RUN = f"""
WITH {_REP}, {_FLAGS}, {_SYNC_EXTRACT}, {_ANSWERS},
queued AS (SELECT receipt_no, next_attempt AS attempt FROM ({RETRY_QUEUE})
           WHERE receipt_no IN (SELECT receipt_no FROM rep)),
first_run AS (
  SELECT * FROM queued UNION ALL
  SELECT receipt_no, 1 FROM ext
  WHERE status = 'accepted' AND receipt_no NOT IN (SELECT receipt_no FROM queued)
),
due AS (
  SELECT f.receipt_no, f.attempt + 1 AS attempt
  FROM first_run f ASOF LEFT JOIN answers a
    ON a.receipt_no = f.receipt_no AND f.attempt >= a.attempt
  WHERE coalesce(a.outcome, 'failed') = 'failed' AND f.attempt < 3
    AND f.receipt_no NOT IN (SELECT receipt_no FROM ({DEAD_LETTERS}))
),
top AS (SELECT series, max(seq) AS seq FROM rep WHERE series IS NOT NULL GROUP BY 1)
SELECT due.receipt_no, due.attempt, coalesce(a.outcome, 'failed') AS outcome,
       CASE WHEN a.outcome IS NULL THEN 'network' ELSE a.error_class END AS error_class,
       t.total_item, t.total_tax, greatest(cr.cursor_seq, top.seq) AS cursor_seq
FROM due ASOF LEFT JOIN answers a ON a.receipt_no = due.receipt_no AND due.attempt >= a.attempt
JOIN rep ON rep.receipt_no = due.receipt_no
LEFT JOIN ({RECEIPT_TOTALS}) t ON t.receipt_no = due.receipt_no
LEFT JOIN cr ON cr.series = rep.series LEFT JOIN top ON top.series = rep.series
"""

VOUCHER_SYNC_STREAM_RETRIES = f"""
WITH {_ANSWERS},
due AS (SELECT receipt_no, total_tax, unnest([1, 2, 3]) AS attempts FROM ({RECEIPT_DOCUMENTS})),
posts AS (
  SELECT due.receipt_no, attempts, coalesce(a.outcome, 'failed') AS outcome,
         CASE WHEN a.outcome IS NULL THEN 'network' ELSE a.error_class END AS error_class,
         a.record_id, total_tax
  FROM due ASOF LEFT JOIN answers a
    ON a.receipt_no = due.receipt_no AND due.attempts >= a.attempt
)
SELECT * FROM posts WHERE outcome <> 'failed' OR attempts = 3
QUALIFY row_number() OVER (PARTITION BY receipt_no ORDER BY attempts) = 1
"""

# Every statement above, by the name of the query it states.
BY_QUERY = {
    "representative_headers": REPRESENTATIVE_HEADERS,
    "receipt_number_parts": RECEIPT_NUMBER_PARTS,
    "destination_high_water": DESTINATION_HIGH_WATER,
    "receipt_validation": RECEIPT_VALIDATION,
    "undelivered_receipts": UNDELIVERED_RECEIPTS,
    "incomplete_receipts": INCOMPLETE_RECEIPTS,
    "voucher_lines": VOUCHER_LINES,
    "tax_by_rate": TAX_BY_RATE,
    "receipt_totals": RECEIPT_TOTALS,
    "document_items": DOCUMENT_ITEMS,
    "customer_blocks": CUSTOMER_BLOCKS,
    "loyalty_redemptions": LOYALTY_REDEMPTIONS,
    "voucher_rows": VOUCHER_ROWS,
    "voucher_after_cursor": VOUCHER_AFTER_CURSOR,
    "series_without_cursor": SERIES_WITHOUT_CURSOR,
    "late_receipts": LATE_RECEIPTS,
    "store_daily_sales": STORE_DAILY_SALES,
    "series_sequence_gaps": SERIES_SEQUENCE_GAPS,
    "duplicate_header_rows": DUPLICATE_HEADER_ROWS,
    "resaved_receipt_numbers": RESAVED_RECEIPT_NUMBERS,
    "mobile_validation": MOBILE_VALIDATION,
    "unknown_pay_mode_tenders": UNKNOWN_PAY_MODE_TENDERS,
    "unknown_item_lines": UNKNOWN_ITEM_LINES,
    "header_line_total_mismatch": HEADER_LINE_TOTAL_MISMATCH,
    "item_sales_by_category": ITEM_SALES_BY_CATEGORY,
    "gst_summary_by_store_month": GST_SUMMARY_BY_STORE_MONTH,
    "delivery_lag_by_series": DELIVERY_LAG_BY_SERIES,
    "invoice_measures": INVOICE_MEASURES,
    "invoice_lines_outer": INVOICE_LINES_OUTER,
    "invoice_lines_inner": INVOICE_LINES_INNER,
    "invoices_since": INVOICES_SINCE,
    "invoices_last_day": INVOICES_LAST_DAY,
    "invoices_after_number": INVOICES_AFTER_NUMBER,
    "invoice_coupon_usage": INVOICE_COUPON_USAGE,
    "attempt_log_dedup": ATTEMPT_LOG_DEDUP,
    "retry_queue": RETRY_QUEUE,
    "dead_letters": DEAD_LETTERS,
    "run_outcomes": RUN_OUTCOMES,
    "last_synced_receipt": LAST_SYNCED_RECEIPT,
    "cursor_resolution": CURSOR_RESOLUTION,
    "request_screening": REQUEST_SCREENING,
    "requests_by_kind_day": REQUESTS_BY_KIND_DAY,
    "top_requesting_mobiles": TOP_REQUESTING_MOBILES,
    "request_resubmission_dedup": REQUEST_RESUBMISSION_DEDUP,
    "hsn_tax_summary": HSN_TAX_SUMMARY,
    "delivery_failure_rates_by_day": DELIVERY_FAILURE_RATES_BY_DAY,
    "undelivered_backlog_by_store": UNDELIVERED_BACKLOG_BY_STORE,
    "returns_by_store_month": RETURNS_BY_STORE_MONTH,
    "payment_mix_by_store_day": PAYMENT_MIX_BY_STORE_DAY,
    "tender_split_patterns": TENDER_SPLIT_PATTERNS,
    "top_items_by_store": TOP_ITEMS_BY_STORE,
    "loyalty_redemption_by_store_month": LOYALTY_REDEMPTION_BY_STORE_MONTH,
    "receipt_rejections_by_store_day": RECEIPT_REJECTIONS_BY_STORE_DAY,
    "party_address_fanout": PARTY_ADDRESS_FANOUT,
    "invoice_attributes": INVOICE_ATTRIBUTES,
    "unified_receipts": UNIFIED_RECEIPTS,
    "receipt_tenders": RECEIPT_TENDERS,
    "split_payments": SPLIT_PAYMENTS,
    "voucher_by_number": VOUCHER_BY_NUMBER,
    "invoice_detail_full": INVOICE_DETAIL_FULL,
    "cursor_advance": CURSOR_ADVANCE,
    "sync_statistics": SYNC_STATISTICS,
    "receipt_documents": RECEIPT_DOCUMENTS,
    "invoice_documents": INVOICE_DOCUMENTS,
    "voucher_text_cursor": VOUCHER_TEXT_CURSOR,
    "request_screening_stream": REQUEST_SCREENING_STREAM,
    "voucher_header_stream_dedup": VOUCHER_HEADER_STREAM_DEDUP,
    "voucher_sync_stream": VOUCHER_SYNC_STREAM,
    "invoice_detail_reduced": INVOICE_DETAIL_REDUCED,
    "landed_source_copy": LANDED_SOURCE_COPY,
    "invoice_sync_run": INVOICE_SYNC_RUN,
    "receipt_backfill": RECEIPT_BACKFILL,
    "customer_profile_build": CUSTOMER_PROFILE_BUILD,
    "delivery_reconciliation": DELIVERY_RECONCILIATION,
    "loyalty_redemption_reconciliation": LOYALTY_REDEMPTION_RECONCILIATION,
    "voucher_sync_second_run": VOUCHER_SYNC_SECOND_RUN,
    "voucher_sync_stream_retries": VOUCHER_SYNC_STREAM_RETRIES,
}
