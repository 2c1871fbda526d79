-- key_suggestions: appended to billing_month.sql
, unknown AS (
    SELECT client_key FROM countable UNION SELECT customer_file_name FROM item_lines
), plain AS (
    SELECT u.client_key, l.client_key AS known_key, customer,
           levenshtein(regexp_replace(lower(u.client_key), '\s', '', 'g'), regexp_replace(lower(l.client_key), '\s', '', 'g'))::INT AS distance
    FROM unknown u, lookup l WHERE u.client_key NOT IN (SELECT client_key FROM lookup)
)
SELECT * FROM plain WHERE distance <= 2
