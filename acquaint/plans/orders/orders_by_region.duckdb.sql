WITH priced AS (
    SELECT *, coalesce(try_cast(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2)), 0) AS price
    FROM orders
)
SELECT r_name,
       count(*) AS order_count,
       count(DISTINCT o_custkey) AS buyer_count,
       CAST(sum(price) AS DECIMAL(28, 2)) AS order_value
FROM priced
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name
