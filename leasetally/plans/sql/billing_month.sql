-- The billing month of 2026-12-31 (reviewed month 2026-11-30) derived in plain SQL over the
-- input tables: staged rows, counts, lines, prior lines, the priced detail and the rounded
-- reviewed detail. Each reference query appends its own SELECT to these definitions.
WITH
na_text(v) AS (
    VALUES (''), ('N/A'), ('n/a'), ('NA'), ('NULL'), ('null'), ('None'), ('nan'), ('NaN'),
           ('#N/A'), ('#NA'), ('<NA>')
),
params AS (SELECT DATE '2026-12-31' AS p, DATE '2026-11-30' AS r),
manifest AS (
    SELECT export_id, path, modified, header, title,
           regexp_extract(path, '[^/]*$') AS fname,
           split_part(string_split(title, ' ')[-1], '.', 1) AS client_key,
           CASE WHEN list_contains(string_split(title, ' '), 'Equipment')
                THEN 'equipment' ELSE 'lease' END AS kind
    FROM lease_exports
),
accepted AS (
    SELECT * FROM manifest
    WHERE title IS NOT NULL AND ends_with(fname, '.xlsx') AND NOT starts_with(fname, '~$')
),
kept AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY client_key, kind ORDER BY modified DESC, path DESC) = 1
),
incomplete AS (
    SELECT export_id, client_key, reason FROM (
        SELECT k.export_id, k.client_key,
               CASE WHEN NOT coalesce(list_contains(k.header, 'Lease Status'), false)
                        THEN 'missing Lease Status'
                    WHEN rc.client_key IS NOT NULL
                         AND NOT coalesce(list_contains(k.header, 'Region'), false)
                        THEN 'missing Region' END AS reason
        FROM kept k LEFT JOIN regional_clients rc ON rc.client_key = k.client_key
        WHERE k.kind = 'lease'
    ) WHERE reason IS NOT NULL
),
sheet AS (
    SELECT k.kind, k.client_key AS source_key, r.export_id, r.row_no, r.contract_id,
           r.contract_name,
           CASE WHEN r.lease_status IN (SELECT v FROM na_text) THEN NULL
                ELSE r.lease_status END AS lease_status,
           CASE WHEN r.region IN (SELECT v FROM na_text) THEN NULL ELSE r.region END AS region
    FROM (SELECT DISTINCT * FROM lease_rows) r
    JOIN kept k ON k.export_id = r.export_id
),
prefix_hits AS (
    SELECT DISTINCT s.export_id, s.row_no, ru.target_key
    FROM sheet s JOIN routing_rules ru ON ru.feed_key = s.source_key
    WHERE s.kind = 'lease' AND ru.match_on IS NOT NULL
      AND len(list_filter(ru.prefixes, lambda x: starts_with(
              CASE ru.match_on WHEN 'contract_name' THEN s.contract_name
                               WHEN 'contract_id' THEN s.contract_id END, x))) > 0
),
remainder AS (
    SELECT s.export_id, s.row_no, ru.feed_key, ru.target_key,
           coalesce(len(list_filter(ru.exclude_name_prefixes,
                                    lambda x: starts_with(s.contract_name, x))) > 0,
                    false) AS excluded
    FROM sheet s JOIN routing_rules ru ON ru.feed_key = s.source_key AND ru.match_on IS NULL
    WHERE s.kind = 'lease'
      AND NOT EXISTS (SELECT 1 FROM prefix_hits h
                      WHERE h.export_id = s.export_id AND h.row_no = s.row_no)
),
routed AS (
    SELECT s.*, s.source_key AS client_key FROM sheet s
    WHERE s.kind <> 'lease' OR s.source_key NOT IN (SELECT feed_key FROM routing_rules)
    UNION
    SELECT s.*, h.target_key AS client_key
    FROM sheet s JOIN prefix_hits h ON h.export_id = s.export_id AND h.row_no = s.row_no
    UNION
    SELECT s.*, m.target_key AS client_key
    FROM sheet s JOIN remainder m ON m.export_id = s.export_id AND m.row_no = s.row_no
    WHERE NOT m.excluded
),
staged AS (
    SELECT params.p AS period, kind, client_key, export_id, row_no, contract_id,
           contract_name, lease_status, region, source_key
    FROM routed, params
),
staged_leases AS (
    SELECT st.*, st.export_id IN (SELECT export_id FROM incomplete) AS rejected
    FROM staged st WHERE st.kind = 'lease'
),
countable AS (
    SELECT st.*, rc.domestic_regions, rc.client_key IS NOT NULL AS is_regional
    FROM staged_leases st LEFT JOIN regional_clients rc ON rc.client_key = st.client_key
    WHERE NOT st.rejected
),
by_status AS (
    SELECT client_key, lease_status, count(*)::BIGINT AS quantity
    FROM countable WHERE NOT is_regional AND lease_status IS NOT NULL
    GROUP BY client_key, lease_status
),
by_region AS (
    SELECT client_key, lease_status, region,
           lease_status || CASE WHEN list_contains(any_value(domestic_regions), region)
                                THEN ' - Domestic' ELSE ' - International' END AS lx_type,
           count(*)::BIGINT AS quantity
    FROM countable
    WHERE is_regional AND lease_status IS NOT NULL AND region IS NOT NULL
    GROUP BY client_key, lease_status, region
),
uncounted AS (
    SELECT client_key, export_id, row_no,
           CASE WHEN lease_status IS NULL THEN 'no status' ELSE 'no region' END AS reason
    FROM countable
    WHERE lease_status IS NULL OR (is_regional AND region IS NULL)
),
names_ok AS (
    SELECT * FROM customer_names
    WHERE client_key IS NOT NULL AND customer IS NOT NULL
      AND client_key NOT IN (SELECT v FROM na_text) AND customer NOT IN (SELECT v FROM na_text)
),
lookup AS (
    SELECT client_key, arg_max(customer, line_no) AS customer FROM names_ok GROUP BY client_key
),
items_na AS (
    SELECT line_no, customer_file_name, description, quantity,
           CASE WHEN customer_file_name IN (SELECT v FROM na_text) THEN NULL
                ELSE customer_file_name END AS k,
           CASE WHEN description IN (SELECT v FROM na_text) THEN NULL ELSE description END AS d,
           CASE WHEN quantity IN (SELECT v FROM na_text) THEN NULL ELSE quantity END AS q
    FROM additional_items
),
items_classified AS (
    SELECT *,
           (k IS NOT NULL)::INT + (d IS NOT NULL)::INT + (q IS NOT NULL)::INT AS present,
           coalesce(regexp_full_match(q, '[+-]?[0-9]+([.][0-9]+)?'), false) AS is_number
    FROM items_na
),
item_lines AS (
    SELECT i.line_no, coalesce(l.customer, i.k) AS customer, params.p AS date,
           i.d AS lx_type, coalesce(l.customer, i.k) || '_' || i.d AS lx_type_code,
           CAST(regexp_extract(i.q, '^([+-]?[0-9]+)', 1) AS BIGINT) AS quantity,
           i.k AS customer_file_name
    FROM items_classified i LEFT JOIN lookup l ON l.client_key = i.k, params
    WHERE i.present = 3 AND i.is_number
),
item_rejects AS (
    SELECT line_no, customer_file_name, description, quantity,
           CASE WHEN present <= 1 THEN 'blank' WHEN present = 2 THEN 'incomplete'
                ELSE 'bad quantity' END AS reason
    FROM items_classified WHERE NOT (present = 3 AND is_number)
),
count_lines AS (
    SELECT l.customer, params.p AS date, c.lx_type,
           l.customer || '_' || c.lx_type || c.suffix AS lx_type_code, c.quantity, c.client_key
    FROM (
        SELECT client_key, lease_status AS lx_type, '' AS suffix, quantity FROM by_status
        UNION ALL
        SELECT client_key, lx_type,
               CASE WHEN ends_with(lx_type, ' - International') THEN ' - ' || region
                    ELSE '' END AS suffix,
               quantity
        FROM by_region
    ) c JOIN lookup l ON l.client_key = c.client_key, params
),
monthly_lines AS (
    SELECT customer, date, lx_type, lx_type_code, quantity FROM item_lines
    UNION ALL
    SELECT customer, date, lx_type, lx_type_code, quantity FROM count_lines
),
prior AS (
    SELECT row_no, lx_type_code,
           CAST(round_even(coalesce(quantity, 0)::DECIMAL(38, 10), 0) AS BIGINT) AS lm_quantity,
           CAST(round_even(coalesce(price, 0)::DECIMAL(38, 10), 4) AS DECIMAL(18, 4)) AS lm_price
    FROM analysis_history
    WHERE period = DATE '2026-11-30' AND lx_type_code IS NOT NULL AND coalesce(quantity, 0) > 0
),
prices AS (
    SELECT lx_type_code, invoice_description,
           CAST(round_even(price::DECIMAL(38, 10), 4) AS DECIMAL(18, 4)) AS price
    FROM price_matrix WHERE lx_type_code IS NOT NULL
),
joined AS (
    SELECT m.date, m.customer, m.lx_type, coalesce(m.lx_type_code, pr.lx_type_code) AS lx_type_code,
           m.quantity, pr.lm_quantity, pr.lm_price
    FROM monthly_lines m FULL OUTER JOIN prior pr ON m.lx_type_code = pr.lx_type_code
),
detail_base AS (
    SELECT j.date, j.customer, j.lx_type, j.lx_type_code, x.invoice_description,
           coalesce(j.quantity, 0)::BIGINT AS quantity,
           coalesce(x.price, 0)::DECIMAL(18, 4) AS price,
           coalesce(j.lm_quantity, 0)::BIGINT AS lm_quantity,
           coalesce(j.lm_price, 0)::DECIMAL(18, 4) AS lm_price
    FROM joined j LEFT JOIN prices x ON x.lx_type_code = j.lx_type_code
),
detail AS (
    SELECT date, customer, lx_type, lx_type_code, invoice_description, quantity, price,
           CAST(quantity * price AS DECIMAL(18, 4)) AS total,
           lm_quantity, lm_price,
           CAST(lm_quantity * lm_price AS DECIMAL(18, 4)) AS lm_total,
           quantity - lm_quantity AS qnty_vs_lm,
           CAST(price - lm_price AS DECIMAL(18, 4)) AS price_vs_lm,
           CAST(quantity * price - lm_quantity * lm_price AS DECIMAL(18, 4)) AS total_vs_lm,
           false AS is_total
    FROM detail_base
),
rounded_history AS (
    SELECT row_no, period, date, customer, lx_type, lx_type_code, invoice_description,
           CAST(round_even(quantity::DECIMAL(38, 10), 0) AS BIGINT) AS quantity,
           CAST(round_even(round_even(price::DECIMAL(38, 10), 4), 2) AS DECIMAL(18, 2)) AS price,
           CAST(round_even(round_even(total::DECIMAL(38, 10), 4), 2) AS DECIMAL(18, 2)) AS total,
           CAST(round_even(lm_quantity::DECIMAL(38, 10), 0) AS BIGINT) AS lm_quantity,
           CAST(round_even(round_even(lm_price::DECIMAL(38, 10), 4), 2) AS DECIMAL(18, 2)) AS lm_price,
           CAST(round_even(round_even(lm_total::DECIMAL(38, 10), 4), 2) AS DECIMAL(18, 2)) AS lm_total,
           CAST(round_even(qnty_vs_lm::DECIMAL(38, 10), 0) AS BIGINT) AS qnty_vs_lm,
           CAST(round_even(round_even(price_vs_lm::DECIMAL(38, 10), 4), 2) AS DECIMAL(18, 2)) AS price_vs_lm,
           CAST(round_even(round_even(total_vs_lm::DECIMAL(38, 10), 4), 2) AS DECIMAL(18, 2)) AS total_vs_lm
    FROM analysis_history
),
summary_by_period_rows AS (
    SELECT period, customer, invoice_description,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           CAST(round_even(CAST(avg(price) AS DECIMAL(38, 6)), 2) AS DECIMAL(18, 2)) AS price,
           coalesce(sum(total), 0)::DECIMAL(18, 2) AS total,
           coalesce(sum(lm_quantity), 0)::BIGINT AS lm_quantity,
           CAST(round_even(CAST(avg(lm_price) AS DECIMAL(38, 6)), 2) AS DECIMAL(18, 2)) AS lm_price,
           coalesce(sum(lm_total), 0)::DECIMAL(18, 2) AS lm_total,
           coalesce(sum(qnty_vs_lm), 0)::BIGINT AS qnty_vs_lm,
           coalesce(sum(price_vs_lm), 0)::DECIMAL(18, 2) AS price_vs_lm,
           coalesce(sum(total_vs_lm), 0)::DECIMAL(18, 2) AS total_vs_lm,
           false AS is_total
    FROM rounded_history
    WHERE customer IS NOT NULL AND invoice_description IS NOT NULL
    GROUP BY period, customer, invoice_description
),
summary_rows AS (
    SELECT * EXCLUDE (period) FROM summary_by_period_rows WHERE period = DATE '2026-11-30'
),
customer_by_period_rows AS (
    SELECT period, customer, sum(total)::DECIMAL(18, 2) AS total,
           sum(lm_total)::DECIMAL(18, 2) AS lm_total,
           sum(total_vs_lm)::DECIMAL(18, 2) AS total_vs_lm, false AS is_total
    FROM summary_by_period_rows GROUP BY period, customer
),
customer_rows AS (
    SELECT * EXCLUDE (period) FROM customer_by_period_rows WHERE period = DATE '2026-11-30'
),
invoice_lines AS (
    SELECT '2611' || substr(replace(customer, ' ', '_'), 1, 5) AS external_id,
           '11/30/2026' AS date, customer, invoice_description,
           'Lease Admin Services' AS memo, quantity, price
    FROM summary_rows WHERE quantity <> 0
)
