WITH d AS (SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes),
o AS (
    SELECT *, CASE WHEN end_date = DATE '9999-12-31' THEN NULL ELSE end_date END AS e,
           lag(region_id) OVER w AS pr, lag(node_id) OVER w AS pn,
           lag(CASE WHEN end_date = DATE '9999-12-31' THEN NULL ELSE end_date END) OVER w AS pe
    FROM d
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date NULLS LAST, region_id, node_id)
),
f AS (
    SELECT *, SUM(CASE WHEN pr = region_id AND pn = node_id AND pe + 1 = start_date THEN 0 ELSE 1 END)
              OVER (PARTITION BY customer_id ORDER BY start_date, end_date NULLS LAST, region_id, node_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_no
    FROM o
),
g AS (
    SELECT customer_id, stay_no, min(region_id) AS region_id, min(node_id) AS node_id,
           min(start_date) AS start_date, arg_max(e, start_date) AS end_date,
           count(*) FILTER (WHERE e IS NULL) AS open_n
    FROM f GROUP BY 1, 2
),
stays AS (
    SELECT customer_id, region_id, node_id, start_date, end_date, (end_date - start_date + 1)::BIGINT AS number_of_days
    FROM g WHERE open_n = 0
)
SELECT count(*)::BIGINT AS number_of_stays,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE ((20 * SUM(number_of_days) + count(*)) // (2 * count(*)))::DOUBLE / 10 END AS avg_days
FROM stays
