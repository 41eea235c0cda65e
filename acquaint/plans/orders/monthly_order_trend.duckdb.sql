WITH priced AS (
    SELECT *, coalesce(try_cast(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2)), 0) AS price
    FROM orders
), months AS (
    SELECT c_mktsegment,
           CAST(date_trunc('month', o_orderdate) AS DATE) AS month_start,
           count(*) AS order_count,
           CAST(sum(price) AS DECIMAL(28, 2)) AS order_value
    FROM priced JOIN customer ON o_custkey = c_custkey
    WHERE o_orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       order_count - lag(order_count) OVER segment AS count_change,
       CAST(order_value - lag(order_value) OVER segment AS DECIMAL(28, 2)) AS value_change
FROM months
WINDOW segment AS (PARTITION BY c_mktsegment ORDER BY month_start)
